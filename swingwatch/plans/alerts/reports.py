"""Monthly, daily and weekly alerts and their reports.

Only charges trigger alerts. The change in claim count is informational.

When ``output`` is set, a report also writes its rows to ``<output>/current.<file_format>``.
Readers of that path only ever see the latest complete report.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.concurrency import run_concurrently
from swingwatch.functions.measures import SWING_THRESHOLD, is_swing
from swingwatch.operators.alerts import (
    assign_segment,
    filter_swings,
    reconcile_flag_counts,
    write_sections,
)
from swingwatch.operators.periods import (
    filter_current_month,
    sum_by_keys,
    weekly_totals,
    with_change,
    with_previous,
    with_projection,
)
from swingwatch.plans.volume.series import (
    with_previous_day,
    with_previous_month,
    aggregate_by_day,
    aggregate_by_month,
    load_window_claims,
)
from swingwatch.plans.warehouse import MEASURES, CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import DEFAULT_RUN_DATE, WINDOW_DAYS, last_week_end
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.sheets import write_sheet
from swingwatch.sources.stored import publish
from swingwatch.sources.tables import Source
from swingwatch.sources.versions import new_version


def project_to_month_end(df: DataFrame, run_date: date) -> DataFrame:
    """Project both measures to month end and add the relative change from the previous values."""
    return with_change(with_projection(df, MEASURES, run_date), MEASURES)


def project_running_month(
    monthly_df: DataFrame, run_date: date, keys: Sequence[str] = CLIENT_PRODUCT_KEYS
) -> DataFrame:
    """Project the current month's totals per key and compare with the previous active month."""
    return filter_current_month(
        project_to_month_end(with_previous_month(monthly_df, keys), run_date), run_date
    )


def compute_monthly_flags(
    monthly_df: DataFrame, run_date: date, threshold: float = SWING_THRESHOLD
) -> DataFrame:
    """Return client-product pairs whose projected current-month change reaches the threshold."""
    return filter_swings(
        project_running_month(monthly_df, run_date), threshold=threshold
    )


def compute_daily_flags(
    daily_df: DataFrame, run_date: date, threshold: float = SWING_THRESHOLD
) -> DataFrame:
    """Return days whose projected change from the previous active day reaches the threshold."""
    return filter_swings(
        project_to_month_end(with_previous_day(daily_df), run_date), threshold=threshold
    )


def month_end_projection(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return the month-end projection for each client and product, whether flagged or not."""
    monthly_df = aggregate_by_month(
        load_window_claims(spark, source, run_date, window_days)
    )
    return assign_segment(project_running_month(monthly_df, run_date)).select(
        *CLIENT_PRODUCT_KEYS,
        "segment",
        *(
            name + suffix
            for suffix in ("", "_prev", "_projected", "_change")
            for name in MEASURES
        ),
        is_swing("charges_change", threshold).alias("flagged"),
    )


def monthly_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return client-product pairs with a projected month-over-month swing, sorted by key.

    The baseline is the latest earlier month with claims anywhere in the window. Pairs with no
    baseline or no claims this month are never flagged; ``silent_and_new_pairs`` lists those.
    """
    monthly_df = aggregate_by_month(
        load_window_claims(spark, source, run_date, window_days)
    )
    return assign_segment(
        compute_monthly_flags(monthly_df, run_date, threshold)
    ).orderBy(*CLIENT_PRODUCT_KEYS)


def monthly_alert_report(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the monthly report, with one section for all alerts and one per line of business.

    Fully overwrites the previous report. Returns the new report read back from storage.
    """
    monthly_df = aggregate_by_month(
        load_window_claims(spark, source, run_date, window_days)
    )
    flags_df = compute_monthly_flags(monthly_df, run_date, threshold)
    path = resolve_output_folder(spark, output, "monthly_alert_report")
    sections_df = write_sections(
        flags_df, path, CLIENT_PRODUCT_KEYS, file_format=file_format
    )
    _write_current_report(sections_df, output, CLIENT_PRODUCT_KEYS, file_format)
    return sections_df


def daily_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return days in the window whose projected charges swing from the pair's previous active day.

    Every day is scaled by the run date's run-rate factor, so early in a month even a flat series
    is flagged. Use ``day_over_day_alerts`` to compare unscaled values.
    """
    daily_df = aggregate_by_day(
        load_window_claims(spark, source, run_date, window_days)
    )
    return assign_segment(compute_daily_flags(daily_df, run_date, threshold))


def daily_alert_report(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the daily alerts by line of business, along with weekly totals across all days.

    The ``sections`` and ``weekly_totals`` datasets replace the previous run's output in a single
    commit. Claims are scanned once. Returns the sections read back from storage.
    """
    daily_df = materialize(
        aggregate_by_day(load_window_claims(spark, source, run_date, window_days))
    )
    weekly_df = weekly_totals(daily_df, MEASURES)
    flags_df = compute_daily_flags(daily_df, run_date, threshold)
    with new_version(
        spark, resolve_output_folder(spark, output, "daily_alert_report")
    ) as version_dir:
        writers = [
            partial(
                publish, weekly_df, f"{version_dir}/weekly_totals", order_by=["week_id"]
            ),
            partial(
                write_sections,
                flags_df,
                f"{version_dir}/sections",
                [*CLIENT_PRODUCT_KEYS, "day"],
            ),
        ]
        _, sections_df = run_concurrently(
            spark, lambda write: write(file_format=file_format), writers
        )
    _write_current_report(
        sections_df, output, [*CLIENT_PRODUCT_KEYS, "day"], file_format
    )
    return sections_df


def day_over_day_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return days whose actual, unscaled charges swing from the pair's previous active day."""
    daily_df = load_window_claims(spark, source, run_date, window_days).totals(
        *CLIENT_PRODUCT_KEYS, "day"
    )
    return assign_segment(
        _find_actual_swings(daily_df, CLIENT_PRODUCT_KEYS, "day", threshold)
    ).select(
        *CLIENT_PRODUCT_KEYS,
        "segment",
        "day",
        "day_prev",
        "charges",
        "charges_prev",
        "charges_change",
    )


def weekly_alerts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return all complete weeks with a swing in charges, per client and product group."""
    in_complete_week = (F.col("day") <= last_week_end(run_date)) & F.isnotnull(
        "week_id"
    )
    claims = Warehouse.open(spark, source).received(in_complete_week).eligible_claims()
    keys = ["client", "product_group"]
    swings_df = _find_actual_swings(
        claims.totals(*keys, "week_id"), keys, "week_id", threshold
    )
    return swings_df.withColumnRenamed("week_id_prev", "week_prev").select(
        *keys, "week_id", "week_prev", "charges", "charges_prev", "charges_change"
    )


def segment_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Reconcile flag counts per line of business against the monthly and daily report totals."""
    daily_df = aggregate_by_day(
        load_window_claims(spark, source, run_date, window_days)
    )
    monthly_df = sum_by_keys(daily_df, [*CLIENT_PRODUCT_KEYS, "month_id"], MEASURES)
    monthly_counts_df = reconcile_flag_counts(
        compute_monthly_flags(monthly_df, run_date, threshold)
    )
    daily_counts_df = reconcile_flag_counts(
        compute_daily_flags(daily_df, run_date, threshold)
    )
    return monthly_counts_df.select(F.lit("monthly").alias("report"), "*").unionByName(
        daily_counts_df.withColumn("report", F.lit("daily"))
    )


def _write_current_report(
    sections_df: DataFrame,
    output: str | None,
    order_by: Sequence[str],
    file_format: str,
) -> None:
    if output is not None:
        path = f"{output}/current.{file_format}"
        write_sheet(sections_df, path, ["section", *order_by], file_format)


def _find_actual_swings(
    totals_df: DataFrame, keys: Sequence[str], period_col: str, threshold: float
) -> DataFrame:
    lagged_df = with_previous(totals_df, keys, [period_col], [period_col, "charges"])
    return filter_swings(
        with_change(lagged_df, ["charges"], projected=False), threshold=threshold
    )
