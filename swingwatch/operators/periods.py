"""Time series in long format: one row per series and period.

These window functions run on aggregated data, so the size of a window partition is bounded by the
number of periods, not by event volume. For raw events, use ``swingwatch.operators.ordering``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import month_id, run_rate_factor
from swingwatch.functions.measures import MONEY_TYPE, relative_change
from swingwatch.operators.partitioning import spread

# Maps each calendar unit to its date difference and date addition functions.
_CALENDAR_UNITS = {
    "day": (F.date_diff, F.date_add),
    "month": (F.months_between, F.add_months),
}


def sum_by_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per key. The sum is null if all values are null."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in _infer_sum_types(df, measures).items()
    ]
    return df.groupBy(*keys).agg(*sums)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_prev`` from the previous row of each series, regardless of gaps in time."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {f"{name}_prev": F.lag(name).over(window) for name in columns}
    )


def with_delta(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_diff``, the actual value minus the previous value."""
    sum_types = _infer_sum_types(df, measures)
    return df.withColumns(
        {
            f"{name}_diff": (F.col(name) - F.col(f"{name}_prev")).cast(sum_types[name])
            for name in sum_types
        }
    )


def with_projection(
    df: DataFrame, measures: Sequence[str], run_date: date
) -> DataFrame:
    """Add ``<measure>_projected``, applying the run date's run-rate factor to every period."""
    factor = run_rate_factor(F.lit(run_date))
    return df.withColumns(
        {f"{name}_projected": F.col(name).cast("double") * factor for name in measures}
    )


def with_change(
    df: DataFrame, measures: Sequence[str], projected: bool = True
) -> DataFrame:
    """Add ``<measure>_change``, the relative change from previous to projected or actual value."""
    suffix = "_projected" if projected else ""
    return df.withColumns(
        {
            f"{name}_change": relative_change(name + suffix, f"{name}_prev")
            for name in measures
        }
    )


def filter_current_month(
    df: DataFrame, run_date: date, month_col: str = "month_id"
) -> DataFrame:
    """Filter to the run date's month. Add lagged values first, as this drops earlier months."""
    return df.where(F.col(month_col) == month_id(F.lit(run_date)))


def weekly_totals(
    df: DataFrame, measures: Sequence[str], week_col: str = "week_id"
) -> DataFrame:
    """Sum the measures across all series per non-null week. Null sums become 0."""
    return sum_by_keys(df.where(F.isnotnull(week_col)), [week_col], measures).fillna(
        0, measures
    )


def to_chart_series(
    totals_df: DataFrame, period_col: str, measures: Sequence[str]
) -> DataFrame:
    """Unpivot for a line chart: one ``series`` per measure, with periods numbered by ``point``."""
    wide_df = totals_df.select(
        period_col, *(F.col(name).cast("double") for name in measures)
    )
    point_number = F.row_number().over(Window.partitionBy("series").orderBy(period_col))
    long_df = wide_df.unpivot(period_col, list(measures), "series", "value")
    return long_df.select("series", period_col, point_number.alias("point"), "value")


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    measures: Sequence[str],
    last: date,
    first: date | None = None,
    unit: str = "day",
) -> DataFrame:
    """Fill gaps so each series has a row for every ``day`` or ``month`` through ``last``.

    ``period_col`` must hold dates between ``first`` and ``last``; for months, the first of the
    month. Each series starts at ``first`` if given, otherwise at its earliest row. Missing measures
    become 0, and ``observed`` is true for original rows and false for generated rows.
    """
    diff_fn, add_fn = _CALENDAR_UNITS[unit]
    window = Window.partitionBy(*keys).orderBy(period_col)
    start_offset = F.lit(0)
    if first is not None:
        start_offset = F.when(
            F.row_number().over(window) == 1, diff_fn(F.lit(first), period_col)
        ).otherwise(0)
    end_offset = F.coalesce(
        diff_fn(F.lead(period_col).over(window), period_col) - 1,
        diff_fn(F.lit(last), period_col),
    )
    offsets = F.sequence(start_offset.cast("int"), end_offset.cast("int"))
    offsets_df = spread(df, *keys).withColumn("offsets", offsets)
    is_observed = F.col("offset") == 0
    return offsets_df.withColumn("offset", F.explode("offsets")).select(
        *keys,
        add_fn(period_col, "offset").alias(period_col),
        is_observed.alias("observed"),
        *(
            F.coalesce(F.when(is_observed, F.col(name)), F.lit(0)).alias(name)
            for name in measures
        ),
    )


def with_trailing_sums(
    daily_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    spans: Sequence[int],
) -> DataFrame:
    """Add ``<measure>_<span>d``, the rolling sum over ``span`` calendar days ending on ``day``.

    Each sum is the difference of two cumulative sums, which costs O(1) per row, whereas Spark
    recomputes a sliding frame for every row. The result is exact for integers and decimals.
    """
    sum_types = _infer_sum_types(daily_df, measures)
    window = Window.partitionBy(*keys).orderBy("day_number")

    def cumulative_sum(name: str, days_ago: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return F.coalesce(F.sum(name).over(frame), F.lit(0)).cast(sum_types[name])

    trailing_sums = {
        f"{name}_{span}d": (cumulative_sum(name, 0) - cumulative_sum(name, span)).cast(
            sum_types[name]
        )
        for span in spans
        for name in measures
    }
    return (
        daily_df.withColumn("day_number", F.unix_date("day"))
        .withColumns(trailing_sums)
        .drop("day_number")
    )


def _infer_sum_types(df: DataFrame, measures: Sequence[str]) -> dict[str, str]:
    type_mapping = {"decimal": MONEY_TYPE, "double": "double", "float": "double"}
    return {
        name: type_mapping.get(df.schema[name].dataType.typeName(), "bigint")
        for name in measures
    }
