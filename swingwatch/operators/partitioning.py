"""Partitioning helpers for decisions that Spark cannot make from shuffle size alone."""

from pyspark.sql import DataFrame

from swingwatch.functions import ColumnOrName


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame, size_factor: int = 1) -> bool:
    """Return whether the estimated size times ``size_factor`` is within the broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        size_factor * estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, ahead of a compute-heavy step.

    Without an explicit count, adaptive query execution would coalesce the partitions by input size.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores. Leave large ones as is."""
    if not can_broadcast(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
