"""Shortest paths, chain resolution and PageRank over distinct ``source`` to ``target`` edges.

Each iteration is a join and an aggregation. Map-side partial aggregation keeps nodes with a high
in-degree from causing skew. Several iterations run as one job, whose result is checkpointed to
shared storage. This keeps the query plan short, and a lost executor costs at most that one job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import IterationCheckpointer, materialize

ITERATIONS_PER_JOB = 6

# Number of job outputs to union before compacting them into a single checkpoint.
JOBS_PER_PLAN = 16


def resolve_chains(edges: DataFrame, max_hops: int) -> DataFrame:
    """Resolve each ``source`` to the end of its chain, assuming at most one outgoing edge per node.

    Return the final ``target`` and the number of ``hops``. Both are null if the chain has a cycle
    or exceeds ``max_hops``. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    checkpointer = IterationCheckpointer()
    paths = checkpointer.store(edges.select("source", "target", F.lit(1).alias("hops")))
    for _ in range(max_hops.bit_length()):
        next_paths = paths.toDF("target", "next_target", "next_hops")
        paths = checkpointer.store(
            lookup_join(
                paths, next_paths, "target", "left", spread_by=["source"]
            ).select(
                "source",
                F.coalesce("next_target", "target").alias("target"),
                (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            )
        )
    is_resolved = F.col("hops") <= max_hops
    return paths.withColumns(
        {name: F.when(is_resolved, F.col(name)) for name in ("target", "hops")}
    )


def multi_source_bfs(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node``, its ``depth`` and the smallest ``start`` at that distance."""
    edges = materialize(edges.selectExpr("source AS node", "target"))
    visited = frontier = start_nodes.selectExpr("node", "0 AS depth", "node AS start")
    depth, checkpointer = 0, IterationCheckpointer()
    while not frontier.isEmpty():
        visited_targets = visited.selectExpr("node AS target")
        unexplored = lookup_join(
            edges, visited_targets, "target", "left_anti", spread_by=["node"]
        )
        for _ in range(ITERATIONS_PER_JOB):
            frontier = _expand_one_hop(frontier, unexplored)
        new_nodes = materialize(frontier.where(F.col("depth") > depth))
        depth += ITERATIONS_PER_JOB
        visited = visited.union(new_nodes)
        frontier = new_nodes.where(F.col("depth") == depth)
        if depth % (ITERATIONS_PER_JOB * JOBS_PER_PLAN) == 0:
            visited = checkpointer.store(visited)
    return visited


def _expand_one_hop(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes and their neighbours, keeping the minimum ``(depth, start)`` for each.

    Edges run from ``node`` to ``target``.
    """
    return (
        frontier.join(edges, "node", "left")
        .selectExpr("depth", "start", "posexplode(array(node, target)) AS (step, node)")
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.expr("min(struct(depth + step AS depth, start)) AS best"))
        .selectExpr("node", "best.*")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each ``node`` with its ``in_links``, ``out_links`` and PageRank ``score``.

    Every node starts with one unit of residual rank (``pending``). Each iteration adds the residual
    to the node's accumulated rank (``banked``) and pushes a damped copy along its outgoing edges.
    Normalised to sum to 1, the accumulated rank is the PageRank in which dangling nodes distribute
    their rank uniformly. The range of the residuals bounds every score's relative error, so
    iteration stops once all scores are provably within ``tolerance``.

    Rank trapped in closed cycles decays only by ``damping`` per iteration. Each job therefore also
    extrapolates that geometric series, and keeps the result if it leaves a smaller residual
    (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    edges = materialize(edges)
    degrees = materialize(_compute_degrees(nodes, edges))
    weighted_edges = edges.join(
        degrees.selectExpr("node AS source", "out_links"), "source"
    ).select(
        F.col("source").alias("node"),
        "target",
        (damping / F.col("out_links")).alias("share"),
    )
    # A self-loop with a null share carries each node's own state to the next iteration.
    transitions = materialize(
        weighted_edges.union(degrees.selectExpr("node", "node", "NULL"))
    )
    extrapolation_factor = 1 / (1 - damping**ITERATIONS_PER_JOB)

    def extrapolate_residual(factor: float) -> Column:
        return F.col("initial") + factor * (F.col("pending") - F.col("initial"))

    def convergence_stats(factor: float) -> Column:
        residual = extrapolate_residual(factor)
        total_rank = F.sum(F.col("banked") + factor * F.col("gained"))
        residual_bounds = F.min(residual), F.max(residual)
        return F.struct(
            F.sum(F.abs(residual)), *residual_bounds, total_rank, F.lit(factor)
        )

    ranks = degrees.selectExpr("node", "0D AS banked", "1D AS pending")
    checkpointer = IterationCheckpointer()
    while True:
        ranks = checkpointer.store(_propagate_rank(ranks, transitions))
        _, min_residual, max_residual, total_rank, factor = min(
            ranks.agg(
                convergence_stats(1.0), convergence_stats(extrapolation_factor)
            ).first()
        )
        ranks = ranks.select(
            "node",
            (F.col("banked") + factor * F.col("gained")).alias("banked"),
            extrapolate_residual(factor).alias("pending"),
        )
        if total_rank is None or max_residual - min_residual < tolerance * (
            1 - max_residual
        ):
            scores = ranks.select("node", (F.col("banked") / total_rank).alias("score"))
            return degrees.join(scores, "node")


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot([], ["source", "target"], "end", "node")
    return (
        endpoints.unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == "target").alias("in_links"),
            F.count_if(F.col("end") == "source").alias("out_links"),
        )
    )


def _propagate_rank(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one job's iterations, tracking the ``initial`` residual and the rank ``gained`` since."""

    def carry_forward(value: Column) -> Column:
        return F.sum(F.when(F.isnull("share"), value))

    target_node = F.col("target").alias("node")
    aggregates = [
        carry_forward(F.col("banked")).alias("banked"),
        carry_forward(F.col("initial")).alias("initial"),
        carry_forward(F.col("gained") + F.col("pending")).alias("gained"),
        F.sum(F.col("pending") * F.coalesce("share", F.lit(0))).alias("pending"),
    ]
    ranks = ranks.selectExpr("*", "pending AS initial", "0D AS gained")
    for _ in range(ITERATIONS_PER_JOB):
        ranks = ranks.join(transitions, "node").groupBy(target_node).agg(*aggregates)
    return ranks
