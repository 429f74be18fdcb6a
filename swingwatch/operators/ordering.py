"""Latest-record, top-k, lag and row-number operators for groups of any size.

None of them shuffles all rows of a group into a single task.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName
from swingwatch.operators.partitioning import get_shuffle_partitions
from swingwatch.sources.shared import checkpoint, materialize

# Ranges hash to arbitrary tasks, so many per task are needed to balance the load.
RANGES_PER_TASK = 32
MAX_RANGES = 16_384


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, using partial aggregation before the shuffle.

    ``aggregates`` are computed over all rows of the key, and add or replace columns by name.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    aggregated = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*keys, "latest.*", *aggregates)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number as ``place``.

    Spark plans this as a window group limit, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered as ``place``. Each task keeps only its local top rows."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], *, keep_order: bool = False
) -> DataFrame:
    """Add a global, 1-based row number as ``place``, ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition. Only one count per partition is
    collected, to compute the offsets. Range boundaries are sampled, so the rows are materialized
    before being counted. With ``keep_order`` the result stays sorted by ``place`` and can be
    written without a second sort.
    """
    persist_fn = checkpoint if keep_order else materialize
    numbered = persist_fn(
        df.orderBy(*order_by).withColumns(
            {
                "range_id": F.spark_partition_id(),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        numbered.groupBy("range_id").agg(F.count("*"), F.min("serial")).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, row_count, min_id in partition_stats:
        offsets += [0] * (partition_id - len(offsets)) + [next_row_number - min_id]
        next_row_number += row_count
    offset = F.get(F.lit(np.array(offsets, np.int64)), "range_id")
    return numbered.select((F.col("serial") + offset).alias("place"), *df.columns)


def with_range_bucket(df: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """Bucket a non-null numeric column into an ascending ``range``, using quantiles of ``like``."""
    num_buckets = min(RANGES_PER_TASK * get_shuffle_partitions(df), MAX_RANGES)
    quantiles = like.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="range").transform(df)


def with_previous_event(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's previous event; null for its first.

    ``bucket`` must be non-null and split the ordering into contiguous ranges, such as the hours of
    a timestamp. The lag is first computed within each bucket. Only the first and last event of each
    bucket are then shuffled to one task per key, to fill in the lag across bucket boundaries.
    """
    previous = F.lag(F.struct(*columns))
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy(*order_by)
    lagged = events.withColumn("stretch", bucket).withColumns(
        {
            "previous": previous.over(bucket_window),
            "is_last": F.lead("stretch").over(bucket_window).isNull(),
        }
    )
    is_interior = F.isnotnull("previous") & ~F.col("is_last")
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("stretch"))
    ).orderBy(*order_by)
    filled = lagged.withColumn(
        "previous", F.coalesce("previous", previous.over(boundary_window))
    )
    return filled.drop("stretch", "is_last")
