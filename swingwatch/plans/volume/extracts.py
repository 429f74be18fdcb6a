"""Warehouse extracts: a per-table snapshot and a denormalised data mart."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.concurrency import run_concurrently
from swingwatch.functions.measures import MONEY_TYPE, to_money, total
from swingwatch.operators.alerts import assign_segment
from swingwatch.plans.warehouse import CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.sources.schemas import FACT_TABLE, SCHEMAS, STAR_TABLES
from swingwatch.sources.shared import resolve_output_folder
from swingwatch.sources.stored import check_row_count, publish
from swingwatch.sources.tables import FolderSource, Source, read_table
from swingwatch.sources.versions import get_current_version_folder, new_version


def claim_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the fact table from any source, conformed to the declared schema that all jobs use."""
    return read_table(spark, source, FACT_TABLE)


def labelled_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact rows that match all ten dimensions, enriched with reporting labels."""
    return assign_segment(Warehouse.open(spark, source).claims().rows()).select(
        "claimkey",
        *CLIENT_PRODUCT_KEYS,
        "product_group",
        "segment",
        "eligibility",
        "day",
        "week_id",
        "month_id",
        F.col("claimcount").alias("claim_count"),
        F.col("cmallowed").alias("allowed_amount"),
    )


def claims_mart(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Overwrite the drill-down mart with the labelled claims, partitioned by month."""
    path = resolve_output_folder(spark, output, "claims_mart")
    return publish(labelled_claims(spark, source), path, partition_by="month_id")


def warehouse_snapshot(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Snapshot the eleven star schema tables to Parquet and return the snapshot's control totals.

    Each run writes the tables and their ``control_totals`` to a new version folder. That folder
    becomes the current snapshot only after every row count matches its source. Until then, or if
    the run is interrupted, ``open_snapshot`` returns the previous snapshot.
    """
    source_dfs = run_concurrently(
        spark, lambda table: read_table(spark, source, table), STAR_TABLES
    )
    dfs_by_table = dict(zip(STAR_TABLES, source_dfs))
    with new_version(
        spark, resolve_output_folder(spark, output, "warehouse_snapshot")
    ) as folder:
        snapshot = FolderSource(folder)

        def copy_table(table: str) -> int:
            dfs_by_table[table].write.parquet(snapshot.location(table))
            return dfs_by_table[table].count()

        source_counts = dict(
            zip(STAR_TABLES, run_concurrently(spark, copy_table, STAR_TABLES))
        )
        totals_dfs = [
            _compute_control_totals(spark, snapshot, table) for table in STAR_TABLES
        ]
        reduce(DataFrame.union, totals_dfs).write.parquet(
            snapshot.location("control_totals")
        )
        control_totals_df = snapshot.read(spark, "control_totals")
        for row in control_totals_df.collect():
            check_row_count(
                row.table_name, row.row_count, source_counts[row.table_name]
            )
    return control_totals_df


def open_snapshot(spark: SparkSession, path: str) -> FolderSource:
    """Return the latest completed snapshot under ``path`` as a source for any claim job."""
    return FolderSource(get_current_version_folder(spark, path))


def _compute_control_totals(
    spark: SparkSession, snapshot: FolderSource, table: str
) -> DataFrame:
    columns = SCHEMAS[table].names
    df = spark.read.schema(SCHEMAS[table]).parquet(snapshot.location(table))
    is_fact = table == FACT_TABLE
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(columns[0]).alias("key_count"),
        total(sum(F.isnull(name).cast("int") for name in columns)).alias("null_cells"),
        (total("claimcount") if is_fact else F.lit(None).cast("bigint")).alias(
            "claims"
        ),
        (
            to_money(F.sum("cmallowed")) if is_fact else F.lit(None).cast(MONEY_TYPE)
        ).alias("charges"),
    )
