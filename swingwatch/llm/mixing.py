"""Mix data sources to target weights by hash-based sampling, using only built-in functions.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for as many full
epochs as fit its target, and documents whose hash is below a threshold are included once more. The
threshold comes from a histogram of word counts bucketed by the hash's leading bits, refining only
the bucket that contains the target. Documents are never sorted or shuffled, and the mix for a
smaller budget is a subset of the mix for any larger one.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingwatch.llm.corpus import (
    WORD_PATTERN,
    repartition_small_corpus,
    valid_utf8_text,
)
from swingwatch.operators.joins import lookup_join
from swingwatch.operators.ordering import with_row_number
from swingwatch.sources.shared import materialize

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12

# Takes one row per ``source`` with its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(sources.source.eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, ordered by name with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        numbered = with_row_number(sources, [F.asc_nulls_last("source")])
        return numbered.withColumn(
            "weight", F.get(F.lit(list(cycle)), cycle_index)
        ).drop("place")

    return add_weights


class Mixture:
    """A sampling plan that mixes ``documents`` by ``source`` for one or more budgets.

    A budget is a multiple of the total word count, allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. A
    source's sampled word count is off target by at most half the document at the threshold.

    Null is treated as a regular source, and null text has zero words. Rows with the same id and
    text share a sampling hash, so they are sampled together as one large document. ``plan`` has one
    row per ``budget`` and ``source``, with ``source_size``, ``target``, ``epochs`` and
    ``threshold``.
    """

    def __init__(
        self,
        documents: DataFrame,
        weighting: Weighting,
        budgets: Sequence[float],
        max_epochs: int = 2,
        seed: int = 0,
    ):
        self._documents = documents
        self._budgets = sorted(set(map(float, budgets)))
        sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
        self._draw = F.shiftrightunsigned(sampling_hash, 64 - SAMPLING_HASH_BITS).alias(
            "draw"
        )
        word_count = (
            F.regexp_count(valid_utf8_text(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        self._sized = materialize(
            repartition_small_corpus(documents).select(
                "doc_id", _null_safe_source_key(), word_count, self._draw
            )
        )
        source_sizes = self._sized.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        sources = weighting(
            materialize(source_sizes).withColumn("source", F.col("origin.source"))
        )
        targets = _compute_targets(sources, self._budgets, max_epochs)
        plan = targets.join(
            _compute_sampling_thresholds(self._sized, targets),
            ["budget", "origin"],
            "left",
        )
        self.plan = materialize(plan.drop("missing").fillna({"threshold": 0}))

    def takings(self, budget: float) -> DataFrame:
        """Return how many times each input row is sampled for ``budget``.

        Columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
        """
        with_copies = self._with_copies(self._sized, budget)
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy and a 1-based ``epoch``."""
        rows = self._documents.select(
            F.struct("*").alias("row"), _null_safe_source_key(), self._draw
        )
        sampled = self._with_copies(rows, budget).where("copies > 0")
        epoch = F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
        row = F.col("row").dropFields("epoch").alias("row")
        return sampled.select(row, epoch).select("row.*", "epoch")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self._budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self._budgets} only"
            )
        plan = self.plan.where(F.col("budget") == budget)
        copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("int")
        return lookup_join(df, plan, "origin", spread_by=["draw"]).withColumn(
            "copies", copies
        )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to use it as a null-safe join key."""
    return F.struct("source").alias("origin")


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute the ``target`` per budget and source, as full ``epochs`` plus ``missing`` words."""
    cap = (F.col("source_size") * max_epochs).cast("double")

    def allocate_budget(budget: float) -> Column:
        target = F.least(
            F.col("weight") * _solve_words_per_weight(sources, budget, cap), cap
        )
        target = F.when(F.col("weight") > 0, target).otherwise(0.0)
        return F.struct(F.lit(budget).alias("budget"), target.alias("target"))

    allocations = F.inline(F.array(*map(allocate_budget, budgets)))
    return sources.select("origin", "source", "source_size", allocations).selectExpr(
        "*",
        "INT(BIGINT(round(target)) DIV greatest(source_size, 1)) AS epochs",
        "BIGINT(round(target)) % greatest(source_size, 1) AS missing",
    )


def _solve_words_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Solve for the words per unit of weight that exhaust the budget (water-filling).

    Each iteration redistributes the excess from capped sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.greatest("weight", F.lit(0.0)))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_estimate = (budget * total_words - capped_words) / uncapped_weight
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's hash threshold that samples closest to its ``missing`` word count."""
    bounds = targets.select("budget", "origin", "missing", F.lit(0).alias("bucket"))
    cumulative_window = Window.partitionBy("budget", "origin").orderBy("bucket")
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        target_buckets = bounds.select("budget", "origin", "missing", "bucket")
        candidates = lookup_join(
            doc_sizes.where("size > 0"), target_buckets, "origin", spread_by=["draw"]
        )
        histogram = (
            candidates.where(
                F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket")
            )
            .groupBy(
                "budget",
                "origin",
                "missing",
                F.shiftright("draw", shift).alias("bucket"),
            )
            .agg(
                *map(
                    F.expr,
                    ["sum(size) AS words", "min(draw) AS low", "max(draw) AS high"],
                )
            )
        )
        preceding_words = F.sum("words").over(cumulative_window) - F.col("words")
        remaining = histogram.withColumn("missing", F.col("missing") - preceding_words)
        bounds = materialize(remaining.where("missing >= 0 AND missing < words"))
        if bounds.where("missing > 0 AND low < high").isEmpty():
            break
    threshold = F.when(F.expr("2 * missing >= words"), F.col("high") + 1).otherwise(
        F.col("low")
    )
    return bounds.select("budget", "origin", threshold.alias("threshold"))
