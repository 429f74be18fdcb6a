"""Daily claim count forecasts based on weekly and monthly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.measures import ratio
from swingwatch.operators.periods import fill_gaps
from swingwatch.plans.warehouse import Warehouse
from swingwatch.run_dates import DEFAULT_RUN_DATE, history_start
from swingwatch.sources.tables import Source

# The current level of a series is estimated from its last four weeks.
BASELINE_DAYS = 28

# Volume rises around month boundaries, so this many days at either end get their own factor.
MONTH_BOUNDARY_DAYS = 5


def daily_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each product group's daily claim count over the horizon ending on the run date.

    Only days before the horizon are used for training. The forecast is the group's latest level
    times its weekday and month-phase factors. Pass a future run date to forecast future days.
    """
    start_date = history_start(run_date)
    training_end = run_date - timedelta(horizon_days)
    claims = (
        Warehouse.open(spark, source).between(start_date, run_date).eligible_claims()
    )
    daily_df = claims.totals("product_group", "day")
    is_training = F.col("day") <= training_end
    is_baseline = is_training & (F.col("day") > training_end - timedelta(BASELINE_DAYS))
    month_phase = (
        F.when(F.dayofmonth("day") <= MONTH_BOUNDARY_DAYS, "start")
        .when(F.date_diff(F.last_day("day"), "day") < MONTH_BOUNDARY_DAYS, "end")
        .otherwise("middle")
    )

    def rescale_forecast(fit_condition: Column, *partition_cols: Column) -> Column:
        """Scale each partition's forecast to match actual claims where ``fit_condition`` holds."""
        window = Window.partitionBy("product_group", *partition_cols)
        actual = F.sum(F.when(fit_condition, F.greatest("claims", F.lit(0)))).over(
            window
        )
        fitted = F.sum(F.when(fit_condition, F.col("forecast"))).over(window)
        return F.col("forecast") * F.coalesce(ratio(actual, fitted), F.lit(1.0))

    return (
        fill_gaps(daily_df, ["product_group"], "day", ["claims"], last=run_date)
        .withColumn("forecast", F.lit(1.0))
        .withColumn("forecast", rescale_forecast(is_training, F.weekday("day")))
        .withColumn("forecast", rescale_forecast(is_training, month_phase))
        .withColumn("forecast", rescale_forecast(is_baseline))
        .withColumn(
            "is_trained",
            F.bool_or(is_training).over(Window.partitionBy("product_group")),
        )
        .where(F.col("is_trained") & ~is_training)
        .selectExpr(
            "product_group", "day", "claims AS actual", "round(forecast, 6) AS forecast"
        )
    )
