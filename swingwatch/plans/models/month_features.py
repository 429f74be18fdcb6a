"""Month-to-date features for each client-product pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import days_in_month, month_id
from swingwatch.functions.measures import to_money
from swingwatch.plans.alerts.reliability import cutoff_factor, previous_month_value
from swingwatch.plans.warehouse import CLIENT_PRODUCT_KEYS, Claims

# A pair's baseline claim rate covers the month to date plus this many preceding months.
RECENT_MONTHS = 3

# Time is measured in working days; a Saturday or Sunday counts as this fraction of one.
WEEKEND_WEIGHT = 0.2
WORKING_DAYS_PER_MONTH = (5 + 2 * WEEKEND_WEIGHT) * 365 / 7 / 12


def build_month_features(claims: Claims, cutoff_day: int) -> DataFrame:
    """Build features for each pair and month that had claims by the cutoff day.

    Only ``actual`` uses data from after the cutoff. ``early`` is the month-to-date charges,
    ``previous`` the previous calendar month's charges and ``price`` the pair's mean amount per row.
    The three ``at_`` columns estimate the remaining charges, and ``noise`` is the scale of their
    random variation.
    """
    is_within_cutoff = F.dayofmonth("day") <= cutoff_day
    monthly_df = claims.with_columns(month=F.trunc("day", "month")).totals(
        *CLIENT_PRODUCT_KEYS,
        "month",
        early=F.when(is_within_cutoff, F.col("cmallowed")),
        early_rows=is_within_cutoff.cast("int"),
    )
    month_index = F.year("month") * 12 + F.month("month")
    pair_window = Window.partitionBy(*CLIENT_PRODUCT_KEYS).orderBy(month_index)
    history_window = pair_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = pair_window.rangeBetween(-RECENT_MONTHS, -1)
    history_df = monthly_df.select(
        *CLIENT_PRODUCT_KEYS,
        "month",
        to_money("charges").alias("actual"),
        previous_month_value("charges").alias("previous"),
        to_money("early").cast("double").alias("early"),
        "early_rows",
        to_money(F.sum("charges").over(history_window))
        .cast("double")
        .alias("past_charges"),
        F.sum("fact_rows").over(history_window).alias("past_rows"),
        F.sum("fact_rows").over(recent_window).alias("recent_rows"),
        F.least(
            month_index - F.min(month_index).over(pair_window), F.lit(RECENT_MONTHS)
        ).alias("recent_months"),
        _count_working_days(F.least(days_in_month("month"), F.lit(cutoff_day))).alias(
            "elapsed"
        ),
        _count_working_days(days_in_month("month")).alias("length"),
    ).fillna(0, ["past_rows", "recent_rows"])

    mtd_charges = F.col("early")
    mtd_rows = F.col("early_rows")
    elapsed_days = F.col("elapsed")
    remaining_days = F.col("length") - elapsed_days
    mean_price = (F.col("past_charges") + mtd_charges) / (F.col("past_rows") + mtd_rows)
    recent_days = F.col("recent_months") * WORKING_DAYS_PER_MONTH + elapsed_days
    expected_remaining_rows = (
        (F.col("recent_rows") + mtd_rows) / recent_days * remaining_days
    )
    return history_df.where(mtd_rows > 0).select(
        *CLIENT_PRODUCT_KEYS,
        month_id("month").alias("month_id"),
        "actual",
        "previous",
        "early",
        (mtd_charges * cutoff_factor(cutoff_day)).alias("run_rate"),
        mean_price.alias("price"),
        (mtd_charges / elapsed_days * remaining_days).alias("at_month_charges"),
        (mtd_rows / elapsed_days * remaining_days * mean_price).alias("at_month_pace"),
        (expected_remaining_rows * mean_price).alias("at_usual_pace"),
        (F.sqrt(expected_remaining_rows) * F.abs(mean_price)).alias("noise"),
    )


def _count_working_days(num_days: Column) -> Column:
    """Count the weighted working days in the first ``num_days`` days of ``month``."""
    # Counting from the Monday on or before the 1st, every seventh day is a Sunday.
    weekday_offset = F.weekday("month")
    sundays = F.floor((weekday_offset + num_days) / 7)
    saturdays = F.floor((weekday_offset + num_days + 1) / 7) - F.floor(
        (weekday_offset + 1) / 7
    )
    return num_days - (1 - WEEKEND_WEIGHT) * (saturdays + sundays)
