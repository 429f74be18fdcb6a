"""Month-to-date comparisons and projections that avoid weekend bias."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.dates import run_rate_factor
from swingwatch.functions.measures import to_money, ratio, relative_change
from swingwatch.plans.warehouse import CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import (
    DEFAULT_RUN_DATE,
    date_range,
    month_end,
    month_start,
    add_months,
)
from swingwatch.sources.tables import Source


def same_period_comparison(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare month-to-date charges with the same period last month and last year.

    Returns one row per client and product, using actuals only. A period without claims counts as
    0, so a client-product pair that has become inactive shows a relative change of -1.
    """
    is_current, is_last_month, is_last_year = (
        F.col("day").between(
            month_start(run_date, offset), add_months(run_date, offset)
        )
        for offset in (0, -1, -12)
    )
    claims = (
        Warehouse.open(spark, source)
        .received(is_current | is_last_month | is_last_year)
        .eligible_claims()
    )
    totals_df = claims.totals(
        *CLIENT_PRODUCT_KEYS,
        now=F.when(is_current, F.col("cmallowed")),
        last_month=F.when(is_last_month, F.col("cmallowed")),
        last_year=F.when(is_last_year, F.col("cmallowed")),
    )
    return totals_df.select(
        *CLIENT_PRODUCT_KEYS,
        to_money("now").alias("charges"),
        to_money("last_month").alias("charges_last_month"),
        to_money("last_year").alias("charges_last_year"),
        relative_change(to_money("now"), to_money("last_month")).alias("month_change"),
        relative_change(to_money("now"), to_money("last_year")).alias("year_change"),
    )


def weekday_weighted_projection(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weeks: int = 12
) -> DataFrame:
    """Project month-end charges per client and product, weighting the remaining days by weekday.

    A weekday's weight is the product group's claim row count on that weekday over the ``weeks``
    before the month. Groups with no weight on the elapsed days fall back to the plain run rate.
    """
    warehouse = Warehouse.open(spark, source)
    start_date = month_start(run_date)
    history = warehouse.between(
        start_date - timedelta(weeks=weeks), start_date - timedelta(1)
    )
    weights_df = history.eligible_claims().totals(
        "product_group",
        whole=_weekday_count(start_date, month_end(run_date)),
        elapsed=_weekday_count(start_date, run_date),
    )
    factors_df = weights_df.select(
        "product_group", ratio("whole", "elapsed").alias("factor")
    )
    mtd_df = (
        warehouse.between(start_date, run_date)
        .eligible_claims()
        .totals(*CLIENT_PRODUCT_KEYS, "product_group")
    )
    factor = F.coalesce("factor", run_rate_factor(F.lit(run_date)))
    # Safe to broadcast: there is one row per product group, and only three groups.
    return mtd_df.join(F.broadcast(factors_df), "product_group", "left").select(
        *CLIENT_PRODUCT_KEYS,
        "product_group",
        "charges",
        factor.alias("factor"),
        (F.col("charges").cast("double") * factor).alias("charges_projected"),
    )


def _weekday_count(start_date: date, end_date: date) -> Column:
    """Count how often the weekday of ``day`` occurs in the inclusive date range."""
    counts = Counter(day.weekday() for day in date_range(start_date, end_date))
    return F.get(F.lit([counts[weekday] for weekday in range(7)]), F.weekday("day"))
