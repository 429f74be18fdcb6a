"""Compute monthly alerts for a range of run dates in a single pass over the claims."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import run_rate_factor
from swingwatch.functions.measures import MONEY_TYPE, SWING_THRESHOLD, relative_change
from swingwatch.operators.alerts import filter_swings
from swingwatch.operators.partitioning import get_shuffle_partitions, spread
from swingwatch.plans.warehouse import CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import (
    DEFAULT_RUN_DATE,
    WINDOW_DAYS,
    date_range,
    month_start,
    window_start,
)
from swingwatch.sources.shared import resolve_output_folder
from swingwatch.sources.stored import StoredTable
from swingwatch.sources.tables import Source


def flags_by_run_date(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return the monthly report's flags for each run date from ``start_date`` through ``end_date``.

    Claims are aggregated by day once. Each client-product-month row then holds up to 31 daily
    totals plus those of earlier months, which is all the data that month's run dates need. Sums are
    computed only on dates when a day enters or leaves the window, and are forward-filled between
    them. The cost therefore scales with the output size, not with run dates times claims.
    """
    if start_date > end_date:
        raise ValueError(
            f"the first run date, {start_date}, lies after the last, {end_date}"
        )
    claims = warehouse.between(
        window_start(start_date, window_days), end_date
    ).eligible_claims()
    first_of_month = F.try_to_date(F.col("month_id").cast("string"), "yyyyMM")
    monthly_df = (
        _build_monthly_history(claims.totals(*CLIENT_PRODUCT_KEYS, "month_id", "day"))
        .where(first_of_month.between(month_start(start_date), end_date))
        .withColumn("start", F.greatest(first_of_month, F.lit(start_date)))
        .withColumn("end", F.least(F.last_day(first_of_month), F.lit(end_date)))
        .withColumn("turns", _window_change_dates(window_days))
    )

    def build_interval(valid_from: Column, index: Column) -> Column:
        valid_to = F.coalesce(F.get("turns", index + 1) - 1, F.col("end"))
        max_offset = F.date_diff(valid_to, valid_from).alias("more_days")
        return F.struct(
            valid_from.alias("since"),
            max_offset,
            *_charges_as_of(valid_from, window_days),
        )

    snapshots_df = (
        monthly_df.select(
            *CLIENT_PRODUCT_KEYS, F.inline(F.transform("turns", build_interval))
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "more_days")))
        .select(
            F.date_add("since", "offset").alias("run_date"),
            *CLIENT_PRODUCT_KEYS,
            "charges",
            "charges_prev",
        )
    )
    projected_charges = F.col("charges").cast("double") * run_rate_factor("run_date")
    changes_df = snapshots_df.withColumn(
        "charges_change", relative_change(projected_charges, "charges_prev")
    )
    return filter_swings(changes_df, threshold=threshold)


def _build_monthly_history(daily_df: DataFrame) -> DataFrame:
    """Summarize each client-product ``month`` and collect its ``earlier`` months, latest first."""
    month_summary = F.struct(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("charges").cast(MONEY_TYPE).alias("charges"),
        F.collect_list(F.struct("day", "charges")).alias("days"),
    )
    monthly_df = (
        spread(daily_df, *CLIENT_PRODUCT_KEYS)
        .groupBy(*CLIENT_PRODUCT_KEYS, "month_id")
        .agg(month_summary.alias("month"))
    )
    window = Window.partitionBy(*CLIENT_PRODUCT_KEYS).orderBy("month_id")
    earlier_months = F.collect_list("month").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return monthly_df.withColumn("earlier", F.reverse(earlier_months))


def _window_change_dates(window_days: int) -> Column:
    """Return ``start`` and each date up to ``end`` when an active day enters or exits the window."""
    entry_dates = F.concat("month.days", F.flatten("earlier.days"))["day"]
    exit_dates = F.transform(entry_dates, lambda day: day + (window_days + 1))
    change_dates = F.concat(F.array("start"), entry_dates, exit_dates)
    dates_in_range = F.filter(
        change_dates, lambda day: day.between(F.col("start"), F.col("end"))
    )
    return F.sort_array(F.array_distinct(dates_in_range))


def _charges_as_of(run_date: Column, window_days: int) -> tuple[Column, Column]:
    """Return charges in the run date's window for ``month`` and the latest ``earlier`` month."""

    def in_window(day: Column) -> Column:
        return day.between(run_date - window_days, run_date)

    def has_claims_in_window(month: Column) -> Column:
        has_active_day = F.exists(
            month["days"], lambda daily_total: in_window(daily_total["day"])
        )
        return (month["last_day"] >= run_date - window_days) & has_active_day

    def add_if_in_window(acc: Column, daily_total: Column) -> Column:
        null_safe_sum = F.coalesce(
            (acc + daily_total["charges"]).cast(MONEY_TYPE), acc, daily_total["charges"]
        )
        return F.when(in_window(daily_total["day"]), null_safe_sum).otherwise(acc)

    def sum_window_charges(month: Column) -> Column:
        is_fully_in_window = in_window(month["first_day"]) & in_window(
            month["last_day"]
        )
        partial_sum = F.aggregate(
            month["days"], F.lit(None).cast(MONEY_TYPE), add_if_in_window
        )
        return F.when(is_fully_in_window, month["charges"]).otherwise(partial_sum)

    previous_charges = F.transform(
        F.slice(F.filter("earlier", has_claims_in_window), 1, 1), sum_window_charges
    )
    return sum_window_charges(F.col("month")).alias("charges"), F.get(
        previous_charges, 0
    ).alias("charges_prev")


def monthly_alert_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    first_run_date: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Backfill the monthly alert history table for a range of run dates.

    The range ends on ``run_date`` and by default starts on January 1 of that year. All partitions
    in the range are overwritten atomically, including those that no longer have flags; other
    partitions are unchanged. Returns the rows in the range.
    """
    start_date = first_run_date or date(run_date.year, 1, 1)
    warehouse = Warehouse.open(spark, source)
    run_dates = date_range(start_date, run_date)
    flags_df = flags_by_run_date(
        warehouse, start_date, run_date, window_days, threshold
    )
    # Run date partitions are similar in size, so salt each across the same number of write tasks.
    salt = F.pmod(
        F.xxhash64(*CLIENT_PRODUCT_KEYS),
        F.lit(math.ceil(get_shuffle_partitions(flags_df) / len(run_dates))),
    )
    path = resolve_output_folder(spark, output, "monthly_alert_backfill")
    history_table = StoredTable(spark, path, "run_date", rebalance=False)
    history_table.replace_partitions(spread(flags_df, "run_date", salt), run_dates)
    return history_table.read(run_dates)


def alert_episodes(
    spark: SparkSession,
    source: Source,
    *,
    first_run_date: date | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return the duration and peak change of each alert episode, year to date by default.

    An episode is a sequence of consecutive run dates on which a client-product pair is flagged in
    the same direction.
    """
    start_date = first_run_date or date(run_date.year, 1, 1)
    warehouse = Warehouse.open(spark, source)
    flags_df = flags_by_run_date(
        warehouse, start_date, run_date, window_days, threshold
    )
    direction = F.when(F.col("charges_change") > 0, "up").otherwise("down")
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    row_number = F.row_number().over(
        Window.partitionBy(*CLIENT_PRODUCT_KEYS, "direction").orderBy("run_date")
    )
    episodes_df = (
        flags_df.withColumn("direction", direction)
        .withColumn("episode", F.date_sub("run_date", row_number))
        .groupBy(*CLIENT_PRODUCT_KEYS, "direction", "episode")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").cast("int").alias("run_days"),
            F.max_by("charges_change", F.abs("charges_change")).alias("peak_change"),
        )
    )
    is_ongoing = (F.col("last_date") == run_date).alias("ongoing")
    return episodes_df.select(
        *CLIENT_PRODUCT_KEYS,
        "first_date",
        "last_date",
        "direction",
        "run_days",
        "peak_change",
        is_ongoing,
    )
