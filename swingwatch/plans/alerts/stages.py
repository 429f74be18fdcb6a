"""Intermediate stages of the alert pipeline, for tracing a reported value to its source claims."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.dates import month_id, run_rate_factor
from swingwatch.operators.alerts import filter_swings
from swingwatch.operators.joins import Dimension, star_join
from swingwatch.operators.periods import with_previous, with_projection
from swingwatch.plans.alerts.reports import (
    monthly_alerts,
    project_to_month_end,
    project_running_month,
)
from swingwatch.plans.volume.series import (
    with_previous_month,
    aggregate_by_month,
    load_window_claims,
)
from swingwatch.plans.warehouse import MEASURES, CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import DEFAULT_RUN_DATE
from swingwatch.sources.tables import Source

# Dimensions that are joined only to filter fact rows and add no columns to the reports.
FILTER_ONLY_DIMENSIONS = (
    "dim_discount_method",
    "dim_service_type_category",
    "dim_network",
    "dim_claim_type",
    "dim_claim_status",
    "dim_provider",
)
_DETAIL_COLUMNS = (
    "claimkey",
    *CLIENT_PRODUCT_KEYS,
    "eligibility",
    "day",
    "claimcount",
    "cmallowed",
)


def facts_with_known_codes(
    spark: SparkSession, source: Source, *, semi: bool = False
) -> DataFrame:
    """Return facts that match all six filter-only dimensions. ``semi`` prevents join fan-out."""
    warehouse = Warehouse.open(spark, source)
    dimensions = [warehouse.dimensions[name] for name in FILTER_ONLY_DIMENSIONS]
    key_only_dimensions = [
        Dimension(dim_df.select(join_key), join_key) for dim_df, join_key in dimensions
    ]
    return star_join(warehouse.facts, key_only_dimensions, semi).select(
        warehouse.facts.columns
    )


def eligible_claim_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the joined claim rows that count toward volume, across all dates."""
    return (
        Warehouse.open(spark, source).eligible_claims().rows().select(*_DETAIL_COLUMNS)
    )


def window_claim_rows(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the joined claim rows received in the trailing window, regardless of eligibility."""
    return (
        Warehouse.open(spark, source)
        .trailing(run_date)
        .claims()
        .rows()
        .select(*_DETAIL_COLUMNS)
    )


def product_group_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product group and claim row count for each product name variant."""
    keys = ["product", "product_group"]
    return (
        Warehouse.open(spark, source).claims().totals(*keys).select(*keys, "fact_rows")
    )


def receipt_months(spark: SparkSession, source: Source) -> DataFrame:
    """Count claim rows by warehouse-assigned month and calendar month of the receipt date."""
    keys = ["month_id", "calendar_month_id"]
    claims = (
        Warehouse.open(spark, source)
        .claims()
        .with_columns(calendar_month_id=month_id("day"))
    )
    return claims.totals(*keys).select(*keys, "fact_rows")


def receipt_day_factors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the claim row count and run-rate factor for each receipt date."""
    daily_df = Warehouse.open(spark, source).claims().totals("day")
    return daily_df.select("day", "fact_rows", run_rate_factor("day").alias("factor"))


def monthly_totals(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate claims and charges by client, product and month over the trailing window."""
    return aggregate_by_month(load_window_claims(spark, source, run_date))


def previous_months(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return monthly totals with the previous active month's ID and totals."""
    monthly_df = monthly_totals(spark, source, run_date=run_date)
    return with_previous(
        monthly_df, CLIENT_PRODUCT_KEYS, ["month_id"], ["month_id", *MEASURES]
    )


def monthly_differences(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return monthly totals with their actual deltas from the previous active month, unsorted."""
    return with_previous_month(monthly_totals(spark, source, run_date=run_date))


def projected_months(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return monthly totals scaled by the run date's run-rate factor, including past months."""
    return with_projection(
        monthly_totals(spark, source, run_date=run_date), MEASURES, run_date
    )


def monthly_changes(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the relative change from the previous active month to each projected month."""
    return project_to_month_end(
        monthly_differences(spark, source, run_date=run_date), run_date
    )


def running_month_changes(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the current month's changes before the threshold filter is applied."""
    return project_running_month(
        monthly_totals(spark, source, run_date=run_date), run_date
    )


def swings_of_any_month(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the changes that reach the threshold, before filtering to the current month."""
    return filter_swings(monthly_changes(spark, source, run_date=run_date))


def routed_alerts(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the monthly alerts routed to a line of business (non-null ``segment``)."""
    return monthly_alerts(spark, source, run_date=run_date).where(
        F.isnotnull("segment")
    )
