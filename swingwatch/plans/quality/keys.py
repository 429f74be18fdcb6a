"""Checks for dimension keys that cause the star join to drop or duplicate fact rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.measures import to_money, total
from swingwatch.operators.joins import with_unknown_keys
from swingwatch.plans.warehouse import Warehouse
from swingwatch.sources.shared import resolve_output_folder
from swingwatch.sources.stored import StoredTable, check_row_count
from swingwatch.sources.tables import Source


def claim_quarantine(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Quarantine the fact rows that reports silently drop, listing their unmatched foreign keys.

    Writes the ``quarantine`` and ``clean`` partitions of the output table in one pass each. They
    replace the previous output only if their combined row count matches the fact table. Returns
    the quarantined rows.
    """
    warehouse = Warehouse.open(spark, source)
    checked_df = with_unknown_keys(
        warehouse.facts, [*warehouse.dimensions.values()], "bad_keys"
    )
    is_clean = F.col("bad_keys") == ""
    path = resolve_output_folder(spark, output, "claim_quarantine")
    table = StoredTable(spark, path, "verdict")
    table.replace_by_parts(
        {
            "quarantine": checked_df.where(~is_clean),
            "clean": checked_df.where(is_clean),
        },
        check=lambda df: check_row_count(path, df.count(), warehouse.facts.count()),
    )
    quarantined_df = table.read(["quarantine"])
    return quarantined_df.select(
        "claimkey", "loadedat", "claimcount", "cmallowed", "bad_keys"
    )


def dimension_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the fact rows that each dimension join would drop or duplicate on its own.

    The fact table is scanned once and pre-aggregated by dimension and key before the shuffle.
    Dimension rows are unioned into the same aggregation, so a hot key reduces to a single row.
    """
    warehouse = Warehouse.open(spark, source)
    dim_names, dimensions = zip(*warehouse.dimensions.items())
    foreign_keys = F.posexplode(F.array(*(key for _, key in dimensions))).alias(
        "number", "key"
    )
    key_dfs = [
        warehouse.facts.select(foreign_keys, F.lit(True).alias("is_fact"), "cmallowed"),
        *(
            dim_df.select(F.lit(dim_index), key, F.lit(False), F.lit(None))
            for dim_index, (dim_df, key) in enumerate(dimensions)
        ),
        # Uncounted placeholder rows keep every dimension in the audit even if tables are empty.
        spark.range(len(dim_names), numPartitions=1).selectExpr(
            "int(id)", "NULL", "NULL", "NULL"
        ),
    ]
    key_counts_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("number", "key")
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.count_if(~F.col("is_fact")).alias("members"),
            F.sum("cmallowed").alias("charges"),
        )
    )
    is_unmatched = F.col("members") == 0
    is_duplicate = F.col("members") > 1

    def count_facts_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("facts")))

    return key_counts_df.groupBy(
        F.get(F.lit(list(dim_names)), "number").alias("dimension")
    ).agg(
        F.sum("members").alias("dim_rows"),
        F.count_if(is_duplicate).alias("repeated_keys"),
        F.count_if(~is_unmatched & (F.col("facts") == 0)).alias("unused_keys"),
        count_facts_where(F.isnull("key")).alias("null_key_facts"),
        count_facts_where(F.isnotnull("key") & is_unmatched).alias("orphan_facts"),
        count_facts_where(is_duplicate).alias("multiplied_facts"),
        to_money(F.sum(F.when(is_unmatched, F.col("charges")))).alias("lost_charges"),
    )
