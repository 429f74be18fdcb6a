"""Completeness and timeliness of reported claim volume."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import in_trailing_window, utc_date, utc_midnight
from swingwatch.functions.measures import (
    SWING_THRESHOLD,
    is_swing,
    to_money,
    ratio,
    total,
)
from swingwatch.plans.alerts.reports import project_to_month_end
from swingwatch.plans.volume.series import with_previous_month
from swingwatch.plans.warehouse import (
    MEASURES,
    CLIENT_PRODUCT_KEYS,
    Claims,
    Warehouse,
    is_eligible,
)
from swingwatch.run_dates import (
    DEFAULT_RUN_DATE,
    WINDOW_DAYS,
    month_number,
    window_start,
)
from swingwatch.sources.tables import Source

FUNNEL_STAGES = ("raw", "joined", "eligible", "window", "running_month", "flagged")


def volume_funnel(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return the volume remaining after each pipeline stage, from raw facts to monthly alerts.

    The star schema is joined once, and each group is tagged with the last stage it reaches.
    """
    stage_numbers = {
        stage: position for position, stage in enumerate(FUNNEL_STAGES, start=1)
    }
    warehouse = Warehouse.open(spark, source)
    filter_stage = (
        F.when(~is_eligible(), stage_numbers["joined"])
        .when(in_trailing_window("day", run_date, window_days), stage_numbers["window"])
        .otherwise(stage_numbers["eligible"])
    )
    claims = warehouse.claims().with_columns(reached=filter_stage)
    monthly = claims.totals(*CLIENT_PRODUCT_KEYS, "reached", "month_id")
    is_current_month = (F.col("reached") == stage_numbers["window"]) & (
        F.col("month_id") == month_number(run_date)
    )
    last_stage = (
        F.when(
            is_current_month & is_swing("charges_change", threshold),
            stage_numbers["flagged"],
        )
        .when(is_current_month, stage_numbers["running_month"])
        .otherwise(F.col("reached"))
    )
    joined = project_to_month_end(
        with_previous_month(monthly, [*CLIENT_PRODUCT_KEYS, "reached"]), run_date
    ).select(last_stage.alias("reached"), "fact_rows", "claims", "charges")
    raw = warehouse.facts.selectExpr(
        "1 AS fact_rows", "claimcount AS claims", "cmallowed AS charges"
    )

    def aggregate_stage(stage: str, in_stage: Column) -> Column:
        return F.struct(
            F.lit(stage_numbers[stage]).alias("stage_no"),
            F.lit(stage).alias("stage"),
            total(F.when(in_stage, F.col("fact_rows"))).alias("fact_rows"),
            total(F.when(in_stage, F.col("claims"))).alias("claims"),
            to_money(F.sum(F.when(in_stage, F.col("charges")))).alias("charges"),
        )

    downstream_aggs = [
        aggregate_stage(stage, F.col("reached") >= stage_numbers[stage])
        for stage in FUNNEL_STAGES[1:]
    ]
    raw_totals = raw.agg(F.array(aggregate_stage("raw", F.lit(True))).alias("stages"))
    return raw_totals.union(joined.agg(F.array(*downstream_aggs))).select(
        F.inline("stages")
    )


def late_arrival_triangle(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's incremental and cumulative volume by days from receipt to load.

    ``completeness`` at a given lag estimates the fraction of a recent month loaded so far.
    """
    claims = Warehouse.open(spark, source).eligible_claims().where(F.isnotnull("day"))
    claims_with_lag = claims.with_columns(
        lag_days=F.date_diff(utc_date("loadedat"), "day")
    )
    month_window = Window.partitionBy("month_id")
    cumulative_window = month_window.orderBy("lag_days")
    row_count = F.sum("fact_rows")
    return claims_with_lag.totals("month_id", "lag_days").select(
        "month_id",
        "lag_days",
        "fact_rows",
        to_money("charges").alias("charges"),
        row_count.over(cumulative_window).alias("cumulative_rows"),
        to_money(F.sum("charges").over(cumulative_window)).alias("cumulative_charges"),
        ratio(row_count.over(cumulative_window), row_count.over(month_window)).alias(
            "completeness"
        ),
    )


def unloaded_volume_estimate(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the window's monthly totals as of the run date, and their estimated final values.

    Each day is scaled up using the completeness of pre-window days at the same age, so load lag
    is not mistaken for a drop in volume. Claims loaded after the run date are ignored.
    """
    warehouse = Warehouse.open(spark, source)
    is_loaded = F.col("loadedat") < utc_midnight(run_date + timedelta(1))
    snapshot = warehouse.with_facts(warehouse.facts.where(is_loaded))
    history = snapshot.received(
        F.col("day") < window_start(run_date, window_days)
    ).eligible_claims()
    completeness = F.get(
        F.lit(_loaded_shares_by_age(history, window_days)),
        F.date_diff(F.lit(run_date), "day"),
    )
    daily = (
        snapshot.trailing(run_date, window_days)
        .eligible_claims()
        .totals(*CLIENT_PRODUCT_KEYS, "month_id", "day")
    )
    return daily.groupBy(*CLIENT_PRODUCT_KEYS, "month_id").agg(
        total("claims").alias("claims"),
        to_money(F.sum("charges")).alias("charges"),
        *(
            total(ratio(measure, completeness)).alias(f"{measure}_expected")
            for measure in MEASURES
        ),
    )


def _loaded_shares_by_age(history: Claims, max_age_days: int) -> list[float]:
    """Return the fraction of rows loaded by each age up to ``max_age_days``, or 1 if none were."""
    lag = F.date_diff(utc_date("loadedat"), "day")
    age = F.least(F.greatest(lag, F.lit(0)), F.lit(max_age_days + 1))
    counts_by_age = dict(
        history.with_columns(age=age).totals("age").select("age", "fact_rows").collect()
    )
    *cumulative_counts, total_rows = accumulate(
        counts_by_age.get(age, 0) for age in range(max_age_days + 2)
    )
    return [count / total_rows if count else 1.0 for count in cumulative_counts]
