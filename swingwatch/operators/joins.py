"""Skew-resistant star joins and lookup joins.

No broadcast hints are used. Spark broadcasts a lookup whose estimated size is below its threshold.
A larger lookup is shuffled, and each hot key is salted across as many tasks as its rows need.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.operators.partitioning import can_broadcast, get_shuffle_partitions
from swingwatch.sources.shared import materialize

# Hot keys are detected by sampling, which affects only partitioning and never the result. A key
# sampled fewer than MIN_SAMPLE_COUNT times may be noise.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 3

# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 4

# Approximate ratio of a key-only table's broadcast size to its compressed size on disk.
KEY_SIZE_FACTOR = 16


class Dimension(NamedTuple):
    """A dimension table and its join key, which has the same name in the fact table.

    All other columns are added to the facts.
    """

    rows: DataFrame
    key: str


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join a DataFrame that may be skewed on ``key`` to a lookup table.

    If the lookup is too large to broadcast, rows with hot keys are salted with a hash of
    ``spread_by``, and only those keys' lookup rows are replicated per salt. Detecting hot keys
    takes an extra scan of the key column. Pass ``origin`` to scan a cheaper source than ``df``.
    """
    if can_broadcast(lookup):
        return df.join(lookup, key, how)
    # Hashes depend on the data type, so cast the key to the common type of both sides.
    key_type = df.select(key).union(lookup.select(key)).schema[0].dataType
    key_hash = F.xxhash64(F.col(key).cast(key_type))
    num_salts = _salt_count((df if origin is None else origin).select(key), key_hash)
    salt_col = _unique_column_name("salt", df, lookup)
    # The partition ID separates even exact duplicates and, unlike a random salt, is stable across
    # task retries.
    salted = df.withColumn(
        salt_col, F.pmod(F.hash(*spread_by, F.spark_partition_id()), num_salts)
    )
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no existing column, ignoring case."""
    existing = {column.lower() for df in dfs for column in df.columns}
    while name in existing:
        name += "_"
    return name


def _salt_count(keys: DataFrame, key_hash: Column) -> Column:
    """Return the salt count that splits each key into buckets well below the average task size."""
    num_buckets = SALTS_PER_TASK * get_shuffle_partitions(keys)
    sample_counts = keys.sample(SAMPLE_FRACTION, seed=0).rollup(key_hash).count()
    # The rollup's grand total has a null key. Fewer than ``num_buckets`` keys can exceed a bucket.
    top_counts = dict(sample_counts.orderBy(F.desc("count")).take(num_buckets + 1))
    total = top_counts.pop(None, 0)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in top_counts.items():
        if count >= MIN_SAMPLE_COUNT and count * num_buckets > total:
            hashes_by_salt_count[
                1 << (count * num_buckets // total).bit_length()
            ].append(hash_value)
    cases = (
        F.when(key_hash.isin(hashes), n) for n, hashes in hashes_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def star_join(
    facts: DataFrame, dimensions: Sequence[Dimension], semi: bool = False
) -> DataFrame:
    """Join the fact table to each dimension in turn.

    Facts with a null or unknown key are dropped, even for a key-only dimension, and duplicate
    dimension keys duplicate the fact. With ``semi``, key-only dimensions never duplicate facts.

    A key-only dimension leaves most facts unchanged. If it is too large to broadcast, the facts are
    joined only to the few keys that are missing from it or duplicated, which avoids shuffling them.
    """
    joined = facts
    keys = [key for _, key in dimensions]
    for dim_df, key in dimensions:
        if dim_df.columns == [key] and not can_broadcast(dim_df):
            anomalous_keys = materialize(
                _find_missing_or_duplicate_keys(
                    facts, dim_df.distinct() if semi else dim_df, key
                )
            )
            counted = lookup_join(
                joined, anomalous_keys, key, "left", spread_by=keys, origin=facts
            )
            copies = F.explode(
                F.array_repeat(F.lit(0), F.coalesce("matches", F.lit(1)))
            )
            joined = (
                counted.where(F.isnotnull(key))
                .select("*", copies)
                .select(joined.columns)
            )
        else:
            how = "left_semi" if semi and dim_df.columns == [key] else "inner"
            joined = lookup_join(joined, dim_df, key, how, spread_by=keys, origin=facts)
    return joined


def _find_missing_or_duplicate_keys(
    facts: DataFrame, dim_df: DataFrame, key: str
) -> DataFrame:
    """Return fact keys missing from or duplicated in the dimension, with a count of ``matches``."""
    fact_keys = facts.select(key, F.lit(False).alias("is_listed")).where(
        F.isnotnull(key)
    )
    grouped = fact_keys.union(dim_df.select(key, F.lit(True))).groupBy(key)
    match_count = F.count_if("is_listed").cast("int").alias("matches")
    key_counts = grouped.agg(match_count, F.every("is_listed").alias("is_unused"))
    return key_counts.where("matches != 1 AND NOT is_unused").drop("is_unused")


def with_unknown_keys(
    facts: DataFrame, dimensions: Sequence[Dimension], output_col: str
) -> DataFrame:
    """Add a sorted, comma-separated list of each fact's null or unknown foreign key columns.

    If a dimension is too large to broadcast, the facts are joined to its missing keys instead. The
    facts are shuffled only if those keys are also too large to broadcast.
    """
    joined = facts
    keys = sorted(key for _, key in dimensions)
    is_unknown = {}
    for dim_df, key in dimensions:
        match_col = f"met_{key}"
        lookup = dim_df.select(key).distinct().withColumn(match_col, F.lit(True))
        if can_broadcast(lookup, KEY_SIZE_FACTOR):
            is_unknown[key] = F.isnull(match_col)
        else:
            missing_keys = _find_missing_or_duplicate_keys(facts, dim_df, key).where(
                "matches = 0"
            )
            lookup = materialize(missing_keys.select(key)).withColumn(
                match_col, F.lit(True)
            )
            is_unknown[key] = F.isnull(key) | F.isnotnull(match_col)
        joined = lookup_join(joined, lookup, key, "left", spread_by=keys, origin=facts)
    unknown_keys = F.concat_ws(",", *(F.when(is_unknown[key], key) for key in keys))
    return joined.select(*facts.columns, unknown_keys.alias(output_col))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join on ``keys``, treating nulls as equal."""
    right_names = {key: f"other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(right_names[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )
