"""Daily anomaly scores for each client, relative to that client's own history.

All windows run over totals per day and service category, so a client's partition size is bounded
by the number of days times the number of categories.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from swingwatch.functions.measures import to_money, ratio
from swingwatch.operators.partitioning import spread
from swingwatch.operators.periods import fill_gaps, with_trailing_sums
from swingwatch.plans.warehouse import Claims, Warehouse
from swingwatch.run_dates import DEFAULT_RUN_DATE, WINDOW_DAYS, window_start
from swingwatch.sources.tables import Source

ANOMALY_COMPONENTS = ("count", "price", "mix")

# Number of preceding days that set the baseline for a day's expected claim count.
BASELINE_DAYS = 28

# Prices are compared on a log scale, with a minimum standard deviation of 0.1.
MIN_PRICE_VARIANCE = 0.1**2


def volume_anomaly_scores(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute an anomaly score per client and day in the trailing window, including empty days.

    Each day's baseline is estimated from all the client's preceding days. Three components are
    measured in standard deviations: claim count against the recent level and weekday, charges per
    claim against typical prices for the day's services, and service mix against the historical mix.
    ``score`` is the Euclidean norm of the components, and ``main_cause`` the largest in magnitude.
    """
    warehouse = Warehouse.open(spark, source).received(F.col("day") <= run_date)
    active_days_df = _compute_price_and_mix_deviations(warehouse.eligible_claims())
    measures = ["claims", "charges", "price_surprise", "mix_surprise"]
    daily_df = _with_count_deviation(
        fill_gaps(active_days_df, ["client"], "day", measures, run_date)
    )

    def standardize(component: str) -> Column:
        """Divide a deviation by the client's historical RMS, floored at the 1 expected by chance."""
        deviation = F.col(f"{component}_surprise")
        observed_deviation = (
            deviation if component == "count" else F.when(F.col("observed"), deviation)
        )
        rms = F.sqrt(
            F.avg(observed_deviation * observed_deviation).over(
                _preceding_days_window("client")
            )
        )
        return F.round(deviation / F.greatest(rms, F.lit(1.0)), 6)

    scores = {
        f"{component}_score": standardize(component) for component in ANOMALY_COMPONENTS
    }
    causes = [
        F.struct(F.abs(score).alias("size"), F.lit(component).alias("aspect"))
        for component, score in zip(ANOMALY_COMPONENTS, scores)
    ]
    return (
        daily_df.withColumns(scores)
        .where(F.col("day") >= window_start(run_date, window_days))
        .select(
            "client",
            "day",
            "claims",
            "expected_claims",
            "charges",
            *scores,
            F.sqrt(sum(F.col(score) ** 2 for score in scores)).alias("score"),
            F.greatest(*causes)["aspect"].alias("main_cause"),
        )
    )


def _compute_price_and_mix_deviations(claims: Claims) -> DataFrame:
    """Compute the volume, price deviation and service mix deviation per client and active day."""
    is_priced = (F.col("cmallowed") > 0) & (F.col("claimcount") > 0)
    log_price = F.when(is_priced, F.ln(ratio("cmallowed", "claimcount")))
    sum_exprs = {
        "prices": is_priced.cast("int"),
        "logs": log_price,
        "squares": log_price * log_price,
    }
    service_totals_df = claims.totals(
        "client", "day", "servicetypecategory", **sum_exprs
    )
    row_count = F.col("fact_rows")
    price_count = F.col("prices")
    client_window = _preceding_days_window("client")
    service_window = _preceding_days_window("client", "servicetypecategory")
    # Additive smoothing: a pseudocount of 0.5 gives unseen services a small, nonzero probability.
    smoothed_count = F.coalesce(F.sum(row_count).over(service_window), F.lit(0)) + 0.5
    baseline_df = spread(service_totals_df, "client").withColumns(
        {
            "mean": ratio(
                F.sum("logs").over(service_window),
                F.sum(price_count).over(service_window),
            ),
            "mean_square": ratio(
                F.sum("squares").over(service_window),
                F.sum(price_count).over(service_window),
            ),
            "share": smoothed_count / (F.sum(row_count).over(client_window) + 0.5),
        }
    )
    variance = F.greatest(
        F.col("mean_square") - F.col("mean") ** 2, F.lit(MIN_PRICE_VARIANCE)
    )
    residual_sum = F.sum(F.col("logs") - price_count * F.col("mean"))
    price_deviation = ratio(residual_sum, F.sqrt(F.sum(price_count * variance)))
    # G statistic of the day's service mix against the historical shares. Random variation
    # contributes about 2 per observed service.
    g_statistic = 2 * (
        F.sum(row_count * F.ln(row_count / F.col("share")))
        - F.sum(row_count) * F.ln(F.sum(row_count))
    )
    mix_deviation = F.sqrt(F.abs(2 * g_statistic)) - F.sqrt(4 * F.count("*"))
    return baseline_df.groupBy("client", "day").agg(
        F.sum("claims").alias("claims"),
        to_money(F.sum("charges")).alias("charges"),
        price_deviation.alias("price_surprise"),
        F.greatest(mix_deviation, F.lit(0.0)).alias("mix_surprise"),
    )


def _with_count_deviation(daily_df: DataFrame) -> DataFrame:
    count = F.greatest("claims", F.lit(0))
    # A client's first week has no history, so fall back to the actual count (zero deviation).
    weekday_mean = F.coalesce(
        F.avg(count).over(_preceding_days_window("client", F.weekday("day"))), count
    )
    counts_df = daily_df.withColumns({"count": count, "usual": weekday_mean})
    trailing_df = with_trailing_sums(
        counts_df, ["client"], ["count", "usual"], [BASELINE_DAYS + 1]
    )

    def sum_preceding_days(col_name: str) -> Column:
        """Sum the preceding days, adding 1 to shrink low-volume clients toward the weekday mean."""
        return F.col(f"{col_name}_{BASELINE_DAYS + 1}d") - F.col(col_name) + 1

    expected = (
        F.col("usual") * sum_preceding_days("count") / sum_preceding_days("usual")
    )
    # Variance stabilization: 2 * sqrt of a Poisson count has a variance of about 1 for any mean.
    deviation = 2 * (F.sqrt(count + 1) - F.sqrt(expected + 1))
    return trailing_df.withColumns(
        {"expected_claims": expected, "count_surprise": deviation}
    )


def _preceding_days_window(*keys: Column | str) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(F.unix_date("day"))
    return window.rangeBetween(Window.unboundedPreceding, -1)
