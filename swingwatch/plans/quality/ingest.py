"""Ingest delimited text exports of the claims fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.measures import to_money, total
from swingwatch.sources.delimited import parse_lines
from swingwatch.sources.feeds import MAX_FILE_AGE_OPTIONS, Feed
from swingwatch.sources.schemas import FACT_TABLE, SCHEMAS
from swingwatch.sources.shared import resolve_output_folder
from swingwatch.sources.stored import ProgressMarker, StoredTable


def ingest_claim_files(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV claim files and quarantine malformed lines.

    Valid rows are appended to ``fact_claim`` in the output folder. Malformed lines are appended
    unchanged to ``quarantine`` with their file path. Each file is loaded exactly once across runs.
    Returns control totals for both tables, with loaded rows grouped by received date.
    """
    path = resolve_output_folder(spark, output, "ingest_claim_files")
    fact_table, quarantine_table = (
        StoredTable(spark, f"{path}/{name}") for name in (FACT_TABLE, "quarantine")
    )

    def process_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        parsed_df = parse_lines(batch_df, SCHEMAS[FACT_TABLE])
        fact_table.append(
            parsed_df.where("is_valid").select(SCHEMAS[FACT_TABLE].names), marker
        )
        quarantine_table.append(
            parsed_df.where("NOT is_valid").select("file", "line"), marker
        )

    raw_df = spark.readStream.options(**MAX_FILE_AGE_OPTIONS).text(source)
    lines_df = raw_df.selectExpr("_metadata.file_path AS file", "value AS line")
    Feed(source).follow(lines_df, process_batch, path)
    by_day = fact_table.read().groupBy("dimdatereceivedkey")
    totals_df = by_day.agg(
        F.count("*").alias("line_count"),
        total("claimcount").alias("claims"),
        to_money(F.sum("cmallowed")).alias("charges"),
    )
    quarantine_count_df = quarantine_table.read().selectExpr(
        "'quarantined' AS outcome", "count(*) AS line_count"
    )
    return totals_df.select(F.lit("loaded").alias("outcome"), "*").unionByName(
        quarantine_count_df, allowMissingColumns=True
    )
