"""A register that tracks whether each monthly alert is new, continuing or cleared."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.measures import SWING_THRESHOLD
from swingwatch.plans.alerts.history import flags_by_run_date
from swingwatch.plans.warehouse import CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import DEFAULT_RUN_DATE, WINDOW_DAYS, date_range
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.stored import ProgressMarker, StoredTable
from swingwatch.sources.tables import Source

_RUN_DATE_KEY = "run date"


def merge_run_flags(register: StoredTable, flags_df: DataFrame, run_date: date) -> None:
    """Merge one run's flags into the register. No-op unless the run is later than the last one."""
    entries_df = flags_df.select(
        *CLIENT_PRODUCT_KEYS,
        F.lit(None).cast("string").alias("state"),
        F.lit(run_date).alias("first_flagged"),
        F.lit(run_date).alias("last_flagged"),
        F.lit(1).alias("runs_flagged"),
        F.col("charges_change").alias("last_change"),
    )
    if register.exists():
        entries_df = entries_df.unionByName(register.read())
    state = (
        F.when(F.max("last_flagged") < run_date, "cleared")
        .when(F.bool_or(F.col("state") != "cleared"), "continuing")
        .otherwise("new")
    )
    merged_df = entries_df.groupBy(*CLIENT_PRODUCT_KEYS).agg(
        state.alias("state"),
        F.min("first_flagged").alias("first_flagged"),
        F.max("last_flagged").alias("last_flagged"),
        F.sum("runs_flagged").cast("int").alias("runs_flagged"),
        F.max_by("last_change", "last_flagged").alias("last_change"),
    )
    register.replace(
        merged_df, mark=ProgressMarker(_RUN_DATE_KEY, run_date.toordinal())
    )


def alert_register_merge(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    initial_runs: int = 7,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Update the monthly alert register through the run date, merging daily runs in order.

    An existing register resumes after its last completed run. A new one is backfilled with the
    ``initial_runs`` days ending on the run date.
    """
    register = StoredTable(
        spark, resolve_output_folder(spark, output, "alert_register_merge")
    )
    last_run_ordinal = register.position(_RUN_DATE_KEY)
    start_date = (
        date.fromordinal(last_run_ordinal + 1)
        if last_run_ordinal
        else run_date - timedelta(initial_runs - 1)
    )
    if start_date <= run_date:
        warehouse = Warehouse.open(spark, source)
        flags_df = materialize(
            flags_by_run_date(warehouse, start_date, run_date, window_days, threshold)
        )
        for day in date_range(start_date, run_date):
            merge_run_flags(register, flags_df.where(F.col("run_date") == day), day)
    return register.read()
