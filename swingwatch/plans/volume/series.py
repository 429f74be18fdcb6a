"""Monthly, daily and weekly volume over the trailing window. All alerts build on these series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swingwatch.functions.products import product_group
from swingwatch.operators.periods import (
    to_chart_series,
    weekly_totals,
    with_delta,
    with_previous,
)
from swingwatch.plans.warehouse import MEASURES, CLIENT_PRODUCT_KEYS, Claims, Warehouse
from swingwatch.run_dates import DEFAULT_RUN_DATE, WINDOW_DAYS
from swingwatch.sources.shared import resolve_output_folder
from swingwatch.sources.stored import publish
from swingwatch.sources.tables import Source


def load_window_claims(
    spark: SparkSession, source: Source, run_date: date, window_days: int = WINDOW_DAYS
) -> Claims:
    """Load the eligible claims received in the trailing window."""
    return (
        Warehouse.open(spark, source).trailing(run_date, window_days).eligible_claims()
    )


def aggregate_by_month(claims: Claims) -> DataFrame:
    """Sum claims and charges by client, product and month."""
    keys = [*CLIENT_PRODUCT_KEYS, "month_id"]
    return claims.totals(*keys).select(*keys, *MEASURES)


def aggregate_by_day(claims: Claims) -> DataFrame:
    """Sum claims and charges by client, product and day, with the product group, month and week."""
    period_cols = ["month_id", "week_id", "day"]
    product_group_col = product_group().alias("product_group")
    return claims.totals(*CLIENT_PRODUCT_KEYS, *period_cols).select(
        *CLIENT_PRODUCT_KEYS, product_group_col, *period_cols, *MEASURES
    )


def with_previous_month(
    monthly_df: DataFrame, keys: Sequence[str] = CLIENT_PRODUCT_KEYS
) -> DataFrame:
    """Add the previous active month's measures and the deltas from them, per key."""
    return with_delta(with_previous(monthly_df, keys, ["month_id"], MEASURES), MEASURES)


def with_previous_day(daily_df: DataFrame) -> DataFrame:
    """Add the previous active day's measures and the deltas from them, per client and product."""
    return with_delta(
        with_previous(daily_df, CLIENT_PRODUCT_KEYS, ["month_id", "day"], MEASURES),
        MEASURES,
    )


def monthly_volume(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compare monthly claims and charges per client and product with the previous active month.

    Rows are sorted by client, product and month. Months without claims are omitted, and the
    earliest month covers only the days inside the window.
    """
    claims = load_window_claims(spark, source, run_date, window_days)
    return with_previous_month(aggregate_by_month(claims)).orderBy(
        *CLIENT_PRODUCT_KEYS, "month_id"
    )


def daily_volume(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compare daily claims and charges per client and product with the previous active day."""
    return with_previous_day(
        aggregate_by_day(load_window_claims(spark, source, run_date, window_days))
    )


def weekly_volume(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Sum claims and charges by week over the trailing window, across all clients and products."""
    claims = load_window_claims(spark, source, run_date, window_days)
    return weekly_totals(claims.totals("week_id"), MEASURES)


def weekly_series(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return weekly volume as one chart series per measure, each sorted by week."""
    weekly_df = weekly_volume(spark, source, run_date=run_date, window_days=window_days)
    return to_chart_series(weekly_df, "week_id", MEASURES).orderBy("series", "week_id")


def weekly_trend_series(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the weekly chart series for a dashboard, overwriting the previous run's output."""
    series_df = weekly_series(spark, source, run_date=run_date, window_days=window_days)
    path = resolve_output_folder(spark, output, "weekly_trend_series")
    return publish(
        series_df, path, order_by=["series", "week_id"], file_format=file_format
    )
