"""Accuracy metrics and coverage gaps for monthly alerts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import days_in_month, utc_midnight
from swingwatch.functions.measures import (
    MONEY_TYPE,
    SWING_THRESHOLD,
    is_swing,
    to_money,
    ratio,
    relative_change,
)
from swingwatch.functions.products import product_group
from swingwatch.plans.alerts.reports import project_running_month
from swingwatch.plans.volume.series import load_window_claims
from swingwatch.plans.warehouse import CLIENT_PRODUCT_KEYS, Claims, Warehouse
from swingwatch.run_dates import (
    DEFAULT_RUN_DATE,
    WINDOW_DAYS,
    history_start,
    month_end,
    month_start,
)
from swingwatch.sources.tables import Source

# Days 1 through 28 exist in every month.
MIN_DAYS_IN_MONTH = 28

THRESHOLDS_PCT = range(5, 101, 5)


def complete_months(spark: SparkSession, source: Source, run_date: date) -> Claims:
    """Load eligible claims for complete months since the start of last year, adding ``month``."""
    warehouse = Warehouse.open(spark, source)
    claims = warehouse.between(
        history_start(run_date), month_end(run_date, -1)
    ).eligible_claims()
    return claims.with_columns(month=F.trunc("day", "month"))


def cutoff_factor(cutoff_day: int) -> Column:
    """Return the run-rate factor for ``month`` as of ``cutoff_day``, capped at its last day."""
    return days_in_month("month") / F.least(days_in_month("month"), F.lit(cutoff_day))


def previous_month_value(column: str) -> Column:
    """Return a client-product pair's prior calendar month value, or null if it had no claims."""
    window = Window.partitionBy(*CLIENT_PRODUCT_KEYS).orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return F.when(is_consecutive, F.lag(column).over(window))


def alerts_as_loaded(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Compare alerts as of the end of the run date with alerts that include late-arriving claims.

    An alert is ``confirmed`` if it appears in both, ``withdrawn`` if late-arriving claims cleared
    it, and ``missed`` if it appears only once they are included.
    """
    is_on_time = F.col("loadedat") < utc_midnight(run_date + timedelta(1))
    claims = load_window_claims(spark, source, run_date, window_days).with_columns(
        on_time=is_on_time
    )
    views = F.array_compact(F.array(F.when(F.col("on_time"), "known"), F.lit("final")))
    monthly_df = (
        claims.totals(*CLIENT_PRODUCT_KEYS, "month_id", "on_time")
        .repartition(*CLIENT_PRODUCT_KEYS)
        .withColumn("view", F.explode(views))
        .groupBy(*CLIENT_PRODUCT_KEYS, "view", "month_id")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("charges").cast(MONEY_TYPE).alias("charges"),
        )
    )

    def get_view_value(view: str, column: str) -> Column:
        return F.max(F.when(F.col("view") == view, F.col(column)))

    comparison_df = (
        project_running_month(monthly_df, run_date, [*CLIENT_PRODUCT_KEYS, "view"])
        .groupBy(*CLIENT_PRODUCT_KEYS)
        .agg(
            get_view_value("known", "charges").alias("known_charges"),
            get_view_value("final", "charges").alias("final_charges"),
            get_view_value("known", "charges_change").alias("known_change"),
            get_view_value("final", "charges_change").alias("final_change"),
        )
    )
    is_known_swing = is_swing("known_change", threshold)
    is_final_swing = is_swing("final_change", threshold)
    alert_status = (
        F.when(is_known_swing & is_final_swing, "confirmed")
        .when(is_known_swing, "withdrawn")
        .otherwise("missed")
    )
    return comparison_df.where(is_known_swing | is_final_swing).select(
        *CLIENT_PRODUCT_KEYS,
        alert_status.alias("verdict"),
        *comparison_df.drop(*CLIENT_PRODUCT_KEYS).columns,
    )


def silent_and_new_pairs(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return inactive and new client-product pairs, which monthly alerts cannot flag.

    ``claims`` and ``charges`` are the totals for the pair's last active month.
    """
    daily_df = load_window_claims(spark, source, run_date, window_days).totals(
        *CLIENT_PRODUCT_KEYS, "day"
    )
    last_active_month = F.trunc(
        F.max("day").over(Window.partitionBy(*CLIENT_PRODUCT_KEYS)), "month"
    )
    in_last_active_month = F.col("day") >= F.col("last_month")
    pairs_df = (
        daily_df.withColumn("last_month", last_active_month)
        .groupBy(*CLIENT_PRODUCT_KEYS)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.date_diff(F.lit(run_date), F.max("day")).alias("idle_days"),
            F.coalesce(
                F.sum(F.when(in_last_active_month, F.col("claims"))), F.lit(0)
            ).alias("claims"),
            to_money(F.sum(F.when(in_last_active_month, F.col("charges")))).alias(
                "charges"
            ),
        )
    )
    is_inactive = F.col("last_day") < month_start(run_date)
    is_new = F.col("first_day") >= month_start(run_date)
    return pairs_df.where(is_inactive | is_new).select(
        *CLIENT_PRODUCT_KEYS,
        F.when(is_new, "new").otherwise("silent").alias("kind"),
        *pairs_df.drop(*CLIENT_PRODUCT_KEYS).columns,
    )


def projection_backtest(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backtest the month-end projection on past months, by product group and day of month.

    A case is one month of one client-product pair. ``abs_error`` and ``bias`` are the total
    absolute and signed errors across all cases, as a fraction of their actual charges.
    """
    daily_df = complete_months(spark, source, run_date).totals(
        *CLIENT_PRODUCT_KEYS, "month", "day"
    )
    month_window = Window.partitionBy(*CLIENT_PRODUCT_KEYS, "month")
    ordered_window = month_window.orderBy("day")
    charges_cents = F.rint(to_money("charges").cast("double") * 100)
    # The month-to-date total is constant between active days, so one row covers each interval.
    intervals_df = daily_df.select(
        product_group().alias("product_group"),
        F.dayofmonth("day").alias("active_day"),
        days_in_month("month").alias("length"),
        F.sum(charges_cents).over(ordered_window).alias("so_far"),
        F.sum(charges_cents).over(month_window).alias("actual"),
        F.when(F.row_number().over(ordered_window) == 1, 1)
        .otherwise(F.dayofmonth("day"))
        .alias("start"),
        F.least(
            F.dayofmonth(F.lead("day").over(ordered_window)) - 1,
            F.lit(MIN_DAYS_IN_MONTH),
        ).alias("end"),
    )
    cutoffs_df = intervals_df.where(F.col("start") <= MIN_DAYS_IN_MONTH).withColumn(
        "cutoff_day", F.explode(F.sequence("start", "end"))
    )
    month_to_date = F.when(
        F.col("cutoff_day") >= F.col("active_day"), F.col("so_far")
    ).otherwise(0)
    # Use cents scaled by the cutoff day so errors and actuals stay integral and avoid rounding.
    scaled_actual = F.col("actual") * F.col("cutoff_day")
    scaled_error = month_to_date * F.col("length") - scaled_actual
    return cutoffs_df.groupBy("product_group", "cutoff_day").agg(
        F.count("*").alias("cases"),
        ratio(F.sum(F.abs(scaled_error)), F.sum(F.abs(scaled_actual))).alias(
            "abs_error"
        ),
        ratio(F.sum(scaled_error), F.sum(F.abs(scaled_actual))).alias("bias"),
    )


def threshold_sweep(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Compute historical precision and recall of monthly alerts for thresholds from 5% to 100%.

    Each past month is evaluated as of the run date's day of month. An alert is a true positive if
    the complete month differs from the previous calendar month by at least ``threshold``.
    """
    charges_to_cutoff = F.when(
        F.dayofmonth("day") <= run_date.day, to_money("cmallowed")
    )
    monthly_df = complete_months(spark, source, run_date).totals(
        *CLIENT_PRODUCT_KEYS, "month", early=charges_to_cutoff
    )
    cases_df = monthly_df.withColumn("previous", previous_month_value("charges")).where(
        F.isnotnull("early") & (F.col("previous") > 0)
    )
    projected_charges = F.col("early").cast("double") * cutoff_factor(run_date.day)
    labeled_df = cases_df.select(
        F.abs(relative_change(projected_charges, "previous")).alias("early_change"),
        is_swing(relative_change(to_money("charges"), "previous"), threshold).alias(
            "is_real"
        ),
    )

    def count_outcomes(threshold_pct: int) -> Column:
        is_flagged = F.col("early_change") >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_flagged & F.col("is_real")).alias("confirmed"),
            F.count_if(~is_flagged & F.col("is_real")).alias("missed"),
        )

    sweep_df = labeled_df.agg(
        F.array(*map(count_outcomes, THRESHOLDS_PCT)).alias("sweep")
    )
    return sweep_df.select(F.inline("sweep")).withColumns(
        {
            "precision_rate": ratio("confirmed", "flagged"),
            "recall_rate": ratio("confirmed", F.col("confirmed") + F.col("missed")),
        }
    )
