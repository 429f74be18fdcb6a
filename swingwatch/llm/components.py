"""Connected components over 64-bit node IDs, without collecting a component into one task.

Edges always point from a ``node`` to a smaller ``parent``. Each iteration redirects every edge to
its parent's smallest parent (pointer jumping) and merges the edges in each batch into stars. Rows
are only grouped by the larger endpoint, so the centre of a huge star does not become a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import IterationCheckpointer


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal set linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    Each iteration is checkpointed to shared storage, so losing an executor recomputes at most one.
    """
    checkpointer = IterationCheckpointer()
    edges_df = pending_df = checkpointer.store(edges_df)
    while not pending_df.isEmpty():
        grandparents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "onward")
        )
        edges_by_node = lookup_join(
            edges_df, grandparents_df, "parent", "left", spread_by=["node"]
        ).groupBy("node")
        parents = F.collect_set(F.coalesce("onward", "parent"))
        is_pending = (F.count("onward") > 0) | (F.size(parents) > 1)
        adjacency_df = edges_by_node.agg(
            parents.alias("parents"), is_pending.alias("is_pending")
        )
        merged_df = adjacency_df.mapInArrow(
            _merge_edges, "node long, parent long, is_pending boolean"
        )
        edges_df = checkpointer.store(merged_df)
        pending_df = edges_df.where("is_pending")
    return edges_df.select("node", F.col("parent").alias("root"))


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = np.repeat(
            batch["node"].to_numpy(), batch["parents"].value_lengths().to_numpy()
        )
        edges = build_star_edges(nodes, batch["parents"].flatten().to_numpy())
        yield edges.append_column(
            "is_pending", pa.repeat(pc.any(batch["is_pending"]), len(edges))
        )
