"""Export alert reports as standalone sheets that can be read without this library."""

from datetime import date, timedelta
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.concurrency import run_concurrently
from swingwatch.functions.measures import SWING_THRESHOLD, total
from swingwatch.functions.products import SEGMENTS, segment
from swingwatch.operators.periods import sum_by_keys
from swingwatch.plans.alerts.reports import compute_daily_flags, compute_monthly_flags
from swingwatch.plans.volume.series import aggregate_by_day, load_window_claims
from swingwatch.plans.warehouse import MEASURES, CLIENT_PRODUCT_KEYS
from swingwatch.run_dates import DEFAULT_RUN_DATE, WINDOW_DAYS, date_range, window_start
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.sheets import write_sheet
from swingwatch.sources.tables import Source

# The sheet containing all flags. The other sheets are named after their line of business.
MAIN_SHEET = "Sheet1"

# Maps each report to the sort keys for its sheets.
SORT_KEYS = {"monthly": CLIENT_PRODUCT_KEYS, "daily": (*CLIENT_PRODUCT_KEYS, "day")}


def alert_report_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    earlier_runs: int = 1,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Write the monthly and daily alerts as sheets at ``<output>/<report>/<sheet>``.

    First runs the export for the ``earlier_runs`` days before the run date, with each run
    overwriting the previous one. Returns control totals for the final contents of all eight paths.
    """
    path = resolve_output_folder(spark, output, "alert_report_export")
    claims = load_window_claims(spark, source, run_date, window_days + earlier_runs)
    daily_df = materialize(aggregate_by_day(claims))
    for export_date in date_range(run_date - timedelta(earlier_runs), run_date):
        window_df = daily_df.where(
            F.col("day").between(window_start(export_date, window_days), export_date)
        )
        exported_df = _export_sheets(window_df, path, export_date, threshold)
    return _compute_control_totals(exported_df)


def _export_sheets(
    daily_df: DataFrame, path: str, run_date: date, threshold: float
) -> DataFrame:
    """Write all sheets and return the rows read back, tagged with ``report`` and ``sheet``."""
    monthly_df = sum_by_keys(daily_df, [*CLIENT_PRODUCT_KEYS, "month_id"], MEASURES)
    reports = {
        "monthly": compute_monthly_flags(monthly_df, run_date, threshold),
        "daily": compute_daily_flags(daily_df, run_date, threshold),
    }
    materialized_dfs = run_concurrently(
        daily_df.sparkSession, materialize, list(reports.values())
    )
    sheet_filters = {MAIN_SHEET: F.lit(True)} | {
        name: segment("product") == name for name in SEGMENTS
    }

    def write_report(report: str, flags_df: DataFrame) -> DataFrame:
        exported_df = write_sheet(
            flags_df, f"{path}/{report}", SORT_KEYS[report], split=sheet_filters
        )
        return exported_df.select(
            F.lit(report).alias("report"),
            "sheet",
            "client",
            "charges_change",
            *MEASURES,
        )

    return reduce(DataFrame.union, map(write_report, reports, materialized_dfs))


def _compute_control_totals(exported_df: DataFrame) -> DataFrame:
    """Return one row of control totals per sheet, with zeros for empty sheets."""
    agg_exprs = {
        "flags": F.count("*"),
        "clients": F.isnotnull("client").cast("int"),
        "null_clients": F.count_if(F.isnull("client")),
        "infinite_changes": F.count_if(F.abs("charges_change") == float("inf")),
        "claims": F.sum("claims"),
        "charges": F.sum("charges"),
    }
    client_totals_df = exported_df.groupBy("report", "sheet", "client").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )

    def aggregate_sheet(report: str, sheet: str) -> Column:
        in_sheet = (F.col("report") == report) & (F.col("sheet") == sheet)
        totals = (
            total(F.when(in_sheet, F.col(name))).alias(name) for name in agg_exprs
        )
        return F.struct(
            F.lit(report).alias("report"), F.lit(sheet).alias("sheet"), *totals
        )

    sheet_totals = [
        aggregate_sheet(*sheet_key)
        for sheet_key in product(SORT_KEYS, [MAIN_SHEET, *SEGMENTS])
    ]
    return client_totals_df.agg(F.array(sheet_totals).alias("sheets")).select(
        F.inline("sheets")
    )
