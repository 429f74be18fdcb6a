"""Smoothing, trend fitting, and outlier and level shift detection for daily time series.

All jobs start from daily aggregates, so each series has at most one row per calendar day,
regardless of the client's claim volume. Days without claims count as 0.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.measures import to_money, ratio
from swingwatch.operators.periods import fill_gaps, with_trailing_sums
from swingwatch.plans.volume.series import load_window_claims
from swingwatch.plans.warehouse import MEASURES, CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import (
    DEFAULT_RUN_DATE,
    WINDOW_DAYS,
    history_start,
    window_start,
)
from swingwatch.sources.tables import Source

# Fitted values within this tolerance of zero are treated as floating-point error.
EPSILON = 1e-9


def rolling_daily_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling 7- and 28-calendar-day volume per client and product for each active day."""
    claims = Warehouse.open(spark, source).eligible_claims().where(F.isnotnull("day"))
    daily_df = claims.totals(*CLIENT_PRODUCT_KEYS, "day").withColumn(
        "active_days", F.lit(1)
    )
    return with_trailing_sums(
        daily_df, CLIENT_PRODUCT_KEYS, [*MEASURES, "active_days"], spans=[7, 28]
    ).select(
        *CLIENT_PRODUCT_KEYS,
        "day",
        "claims_7d",
        "charges_7d",
        "claims_28d",
        "charges_28d",
        F.col("active_days_28d").cast("int"),
    )


def smoothed_daily_volume(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    weight: float = 0.1,
) -> DataFrame:
    """Exponentially smooth each client's daily claim count, starting from its first active day.

    ``weight`` is the smoothing factor (alpha). ``expected`` is the previous day's smoothed count.
    """
    daily_df = load_window_claims(spark, source, run_date, window_days).totals(
        "client", "day"
    )
    series_df = (
        fill_gaps(daily_df, ["client"], "day", ["claims"], last=run_date)
        .groupBy("client")
        .agg(F.sort_array(F.collect_list(F.struct("day", "claims"))).alias("days"))
    )

    def append_smoothed(acc: Column, claim_count: Column) -> Column:
        level = weight * claim_count + (1 - weight) * F.try_element_at(acc, F.lit(-1))
        return F.array_append(acc, F.coalesce(level, claim_count))

    smoothed = F.aggregate(
        "days.claims", F.array().cast("array<double>"), append_smoothed
    )
    expected = F.slice(
        F.array_prepend("smoothed", F.lit(None).cast("double")), 1, F.size("days")
    )
    return (
        series_df.withColumn("smoothed", smoothed)
        .select(
            "client", "days.day", "days.claims", expected.alias("expected"), "smoothed"
        )
        .select(
            "client", F.inline(F.arrays_zip("day", "claims", "expected", "smoothed"))
        )
    )


def volume_trend_lines(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Fit a least-squares line to daily charges per client and product to detect gradual drift.

    ``intercept`` is the fitted value on the window's first day and ``slope`` is the change per day.
    The formulas account for days without claims, so no gap filling is needed.
    """
    num_days = window_days + 1
    x_mean = window_days / 2
    ss_x = num_days * (num_days**2 - 1) / 12
    x = F.date_diff("day", F.lit(window_start(run_date, window_days)))
    y = to_money("charges")
    stats_df = (
        load_window_claims(spark, source, run_date, window_days)
        .totals(*CLIENT_PRODUCT_KEYS, "day")
        .groupBy(*CLIENT_PRODUCT_KEYS)
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.sum(y).cast("double").alias("y_sum"),
            F.var_pop(y).alias("active_variance"),
            (F.min(y) == F.max(y)).alias("active_days_equal"),
            # 2 * (x - x_mean) is an integer, which keeps this sum exact.
            (
                F.sum(y * (2 * x - window_days).cast("decimal(6,0)")).cast("double") / 2
            ).alias("xy"),
        )
    )
    active_days = F.col("active_days")
    y_sum = F.col("y_sum")
    variance = F.when(F.col("active_days_equal"), 0).otherwise(F.col("active_variance"))
    ss_y = variance * active_days + y_sum * y_sum * (num_days - active_days) / (
        active_days * num_days
    )
    slope = ratio("xy", F.lit(ss_x))
    return stats_df.select(
        *CLIENT_PRODUCT_KEYS,
        "active_days",
        _snap_to_zero(slope).alias("slope"),
        _snap_to_zero(y_sum / num_days - slope * x_mean).alias("intercept"),
        _snap_to_zero(ratio(slope * F.col("xy"), ss_y)).alias("r_squared"),
    )


def weekday_outliers(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    weeks: int = 8,
    min_score: float = 5.0,
) -> DataFrame:
    """Find days on which a client's claim count is an outlier for that weekday.

    Days without claims are scored too. The baseline is the median for the same weekday over the
    previous ``weeks``. The score is the deviation from the baseline divided by the median absolute
    deviation (MAD), which has a lower bound of one claim.
    """
    scoring_start = window_start(run_date, window_days)
    daily_df = _daily_client_counts(
        spark, source, scoring_start - timedelta(weeks=weeks), run_date
    )
    client_window = Window.partitionBy("client").orderBy("day")
    lagged_counts = F.array(
        *(F.lag("claims", 7 * week).over(client_window) for week in range(1, weeks + 1))
    )
    abs_deviations = [
        F.abs(F.get("earlier", week) - F.col("baseline")) for week in range(weeks)
    ]
    score = (F.col("claims") - F.col("baseline")) / F.greatest("spread", F.lit(1))
    return (
        daily_df.withColumn("earlier", lagged_counts)
        .where(F.col("day") >= scoring_start)
        .withColumn("earlier", _sort_array_once(F.col("earlier")))
        .withColumn("baseline", _median_of_sorted("earlier", weeks))
        # The divisor is at least 1, so most days can be filtered out before computing the MAD.
        .where(F.abs(F.col("claims") - F.col("baseline")) >= min_score)
        .withColumn("distances", _sort_array_once(F.array(*abs_deviations)))
        .withColumn("spread", _median_of_sorted("distances", weeks))
        .select("client", "day", "claims", "baseline", "spread", score.alias("score"))
        .where(F.abs("score") >= min_score)
    )


def volume_level_shifts(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    min_days: int = 28,
) -> DataFrame:
    """Find the strongest change point in each client's daily claim count.

    Splits the series since the start of the previous year into two segments of at least
    ``min_days`` each, maximising the variance explained by their means. Ties go to the earliest
    split.
    """
    start_date = history_start(run_date)
    num_days = (run_date - start_date).days + 1
    client_window = Window.partitionBy("client").orderBy("day")
    splits_df = _daily_client_counts(spark, source, start_date, run_date).select(
        "client",
        (F.date_diff("day", F.lit(start_date)) + 1).alias("days_before"),
        F.sum("claims").over(client_window).alias("before"),
        F.sum("claims").over(Window.partitionBy("client")).alias("whole"),
    )
    days_before = F.col("days_before")
    days_after = num_days - F.col("days_before")
    # A split's score is scaled_diff^2 / size_product. Floating-point error would break ties
    # arbitrarily, so the top candidates are re-ranked by exact integer quotient, then remainder.
    scaled_diff = days_before * F.col("whole") - num_days * F.col("before")
    size_product = days_before * days_after
    approx_score = scaled_diff.cast("double") * scaled_diff / size_product
    squared_diff = scaled_diff.cast("decimal(19,0)") * scaled_diff
    remainder = squared_diff % size_product
    rank_key = F.struct(
        (squared_diff - remainder) / size_product,
        ratio(remainder, size_product),
        -days_before,
    )
    split = F.struct(
        F.date_add(F.lit(start_date), days_before).alias("shift_day"),
        ratio("before", days_before).alias("mean_before"),
        ratio(F.col("whole") - F.col("before"), days_after).alias("mean_after"),
    )
    return (
        splits_df.where(days_before.between(min_days, num_days - min_days))
        .withColumn("strongest", F.max(approx_score).over(Window.partitionBy("client")))
        .where(approx_score >= F.col("strongest") * (1 - EPSILON))
        .groupBy("client")
        .agg(F.max_by(split, rank_key).alias("split"))
        .select("client", "split.*")
    )


def _daily_client_counts(
    spark: SparkSession, source: Source, start_date: date, end_date: date
) -> DataFrame:
    claims = (
        Warehouse.open(spark, source).between(start_date, end_date).eligible_claims()
    )
    return fill_gaps(
        claims.totals("client", "day"),
        ["client"],
        "day",
        ["claims"],
        end_date,
        start_date,
    )


def _sort_array_once(values: Column) -> Column:
    """Sort an array inside a generator so Spark does not inline the sort into every filter."""
    return F.explode(F.array(F.sort_array(values)))


def _median_of_sorted(array_col: str, size: int) -> Column:
    return (F.get(array_col, (size - 1) // 2) + F.get(array_col, size // 2)) / 2


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)
