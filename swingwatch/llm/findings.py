"""Join sparse findings back to their rows, avoiding a shuffle for most rows without findings."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import materialize

# Maximum number of 64-bit cells in the Bloom filter, so that it can always be broadcast.
MAX_CELLS = 1 << 20


def join_findings(
    rows: DataFrame, key: Column, findings: DataFrame, *, salted: bool = False
) -> DataFrame:
    """Left join ``findings``, which has one row per ``key``, replacing columns of the same name.

    Set ``salted`` for skewed keys. Detecting the hot keys evaluates the key one more time.
    """
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in findings.drop("key").schema
    }
    join_key = temp_column_name()
    keyed = rows.withColumn(join_key, key).drop(*null_columns)
    findings = materialize(findings.withColumnRenamed("key", join_key))
    candidates, unmatched = split_by_bloom_filter(
        keyed, F.xxhash64(join_key), findings.select(F.xxhash64(join_key))
    )
    if salted:
        joined = lookup_join(
            candidates, findings, join_key, "left", spread_by=[join_key]
        )
    else:
        joined = candidates.join(findings, join_key, "left")
    return joined.drop(join_key).union(
        unmatched.drop(join_key).withColumns(null_columns)
    )


def exclude_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key does not appear in the ``key`` column of ``keys``."""
    # Avoid an anti join: Catalyst would push it below the Bloom filter and shuffle all rows.
    flag_col = temp_column_name()
    excluded_keys = keys.select("key", F.lit(True).alias(flag_col)).distinct()
    return (
        join_findings(rows, key, excluded_keys).where(F.isnull(flag_col)).drop(flag_col)
    )


def split_by_bloom_filter(
    rows: DataFrame, hash_value: Column, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``hash_value`` may be in ``members`` and all the others.

    ``members`` has a single column of hashes. There are no false negatives, but false positives
    become increasingly common with tens of millions of members.
    """

    def cell_index(hashed: Column) -> Column:
        return F.shiftright(hashed, 6).bitwiseAND(MAX_CELLS - 1)

    def bit_mask(hashed: Column) -> Column:
        return F.call_function(
            "shiftleft", F.expr("1L"), hashed.bitwiseAND(63).cast("int")
        )

    member = F.col("member")
    cell_col = temp_column_name()
    bits_col = temp_column_name()
    by_cell = members.toDF("member").groupBy(cell_index(member).alias(cell_col))
    bloom_filter = by_cell.agg(F.bit_or(bit_mask(member)).alias(bits_col))
    probed = rows.join(
        F.broadcast(bloom_filter), cell_index(hash_value) == F.col(cell_col), "left"
    )
    might_contain = F.col(bits_col).bitwiseAND(bit_mask(hash_value)) != 0
    unmatched = probed.where(F.isnull(bits_col) | ~might_contain)
    return probed.where(might_contain).drop(cell_col, bits_col), unmatched.drop(
        cell_col, bits_col
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"
