"""Streaming alerts, totals, deduplication and load gap detection for claims."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import (
    MICROSECOND,
    in_trailing_window,
    month_id,
    time_bucket_start,
    utc_month,
)
from swingwatch.functions.measures import SWING_THRESHOLD
from swingwatch.operators.joins import null_safe_join
from swingwatch.operators.periods import sum_by_keys
from swingwatch.plans.alerts.reports import compute_monthly_flags
from swingwatch.plans.warehouse import MEASURES, CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import (
    DEFAULT_RUN_DATE,
    WINDOW_DAYS,
    date_range,
    month_number,
    window_start,
)
from swingwatch.sources.feeds import Feed
from swingwatch.sources.schemas import FACT_TABLE
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.stored import ProgressMarker, StoredTable
from swingwatch.sources.tables import Source
from swingwatch.sources.versions import resolve_settings_version

CLAIM_VERSION_KEYS = ("claimkey", "loadedat")
PASSTHROUGH_COLUMNS = (
    "dimdatereceivedkey",
    "dimclientkey",
    "dimproductkey",
    "claimcount",
    "cmallowed",
)


def stream_monthly_alerts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    feed: Feed = Feed(),
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Maintain the monthly ``alerts`` for a run date, raising and clearing them as claims arrive.

    Daily totals are stored for all dates, so the job can resume with a different run date, window
    or threshold, in which case it first recomputes all alerts. Each batch re-evaluates only the
    client-product pairs it affects.
    """
    keys = ["month", *CLIENT_PRODUCT_KEYS, "month_id", "day"]
    path = resolve_output_folder(spark, output, "stream_monthly_alerts")
    totals = StoredTable(spark, f"{path}/daily_totals", "month")
    alerts = StoredTable(spark, f"{path}/alerts")
    warehouse = Warehouse.open(spark, source)
    in_window = in_trailing_window("day", run_date, window_days)
    months = set(
        map(month_number, date_range(window_start(run_date, window_days), run_date))
    )

    def compute_alerts(daily_totals: DataFrame) -> DataFrame:
        monthly_totals = sum_by_keys(
            daily_totals.where(in_window), [*CLIENT_PRODUCT_KEYS, "month_id"], MEASURES
        )
        flagged = compute_monthly_flags(monthly_totals, run_date, threshold)
        return flagged.select(
            *CLIENT_PRODUCT_KEYS, "charges", "charges_prev", "charges_change"
        )

    def process_batch(facts: DataFrame, mark: ProgressMarker) -> None:
        if alerts.has_reached(mark):
            return
        claims = warehouse.with_facts(facts).eligible_claims().where(F.isnotnull("day"))
        batch_totals = (
            claims.with_columns(month=month_id("day"))
            .totals(*keys)
            .select(*keys, *MEASURES)
        )
        batch_totals = materialize(batch_totals)
        totals.merge(
            batch_totals, keys, lambda df: sum_by_keys(df, keys, MEASURES), mark
        )
        affected_keys = (
            batch_totals.where(in_window).select(*CLIENT_PRODUCT_KEYS).distinct()
        )
        updated = compute_alerts(
            null_safe_join(
                totals.read(months), affected_keys, CLIENT_PRODUCT_KEYS, "left_semi"
            )
        )
        if alerts.exists():
            updated = updated.union(
                null_safe_join(
                    alerts.read(), affected_keys, CLIENT_PRODUCT_KEYS, "left_anti"
                )
            )
        alerts.replace(updated, mark=mark)

    settings_version = resolve_settings_version(
        spark, path, run_date=run_date, days=window_days, threshold=threshold
    )
    if totals.exists() and settings_version > 1:
        alerts.replace(
            compute_alerts(totals.read(months)),
            mark=ProgressMarker("settings", settings_version),
        )
    feed.follow(feed.read(spark, source, FACT_TABLE, path), process_batch, path)
    return alerts.read()


def stream_weekly_totals(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain ``weekly_totals`` by product group and the week each claim was received."""
    keys = ["week_id", "product_group"]
    sum_columns = ["fact_rows", *MEASURES]
    path = resolve_output_folder(spark, output, "stream_weekly_totals")
    table = StoredTable(spark, f"{path}/weekly_totals")
    warehouse = Warehouse.open(spark, source)

    def process_batch(facts: DataFrame, mark: ProgressMarker) -> None:
        claims = (
            warehouse.with_facts(facts).eligible_claims().where(F.isnotnull("week_id"))
        )
        batch_totals = (
            claims.totals(*keys).select(*keys, *sum_columns).fillna(0, sum_columns)
        )
        table.merge(
            batch_totals, keys, lambda df: sum_by_keys(df, keys, sum_columns), mark
        )

    feed.follow(feed.read(spark, source, FACT_TABLE, path), process_batch, path)
    return table.read()


def stream_claim_dedup(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Append each claim version to ``versions`` exactly once, however late its duplicates arrive.

    Duplicates share a load timestamp, so each batch is deduplicated against only the partitions
    for its own load months rather than the full history.
    """
    path = resolve_output_folder(spark, output, "stream_claim_dedup")
    versions = StoredTable(spark, f"{path}/versions", "load_month")
    facts = feed.read(spark, source, FACT_TABLE, path)
    claims = facts.select(
        *CLAIM_VERSION_KEYS,
        *PASSTHROUGH_COLUMNS,
        utc_month("loadedat").alias("load_month"),
    )
    feed.follow(
        claims, lambda df, mark: versions.append_new(df, CLAIM_VERSION_KEYS, mark), path
    )
    return versions.read().drop("load_month")


def stream_feed_silences(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    feed: Feed = Feed(),
    max_quiet_hours: int = 168,
) -> DataFrame:
    """Maintain the ``silences`` table of per-account load gaps longer than ``max_quiet_hours``.

    A gap still open as of the latest load across all accounts has a null ``resumed_at``. The only
    state needed is each account's activity sessions, which the gaps separate. Late rows can still
    extend or merge sessions. Each session records when the next one starts, so a batch recomputes
    only its own accounts and gaps are found with a simple filter. ``max_quiet_hours`` cannot be
    changed once the job has started.
    """
    quiet = timedelta(hours=max_quiet_hours)
    path = resolve_output_folder(spark, output, "stream_feed_silences")
    sessions = StoredTable(spark, f"{path}/spells_of_{max_quiet_hours}_hours")
    gaps = StoredTable(spark, f"{path}/silences")
    if gaps.exists() and not sessions.exists():
        raise ValueError(f"the job in {path} has begun with another max_quiet_hours")

    def process_batch(facts: DataFrame, mark: ProgressMarker) -> None:
        # Time buckets are too short to hide a gap, and reduce even the busiest account to a few rows.
        loads = facts.where(F.isnotnull("dimclientkey"))
        buckets = loads.groupBy(
            "dimclientkey", time_bucket_start("loadedat", quiet)
        ).agg(
            F.min("loadedat").alias("first_load"), F.max("loadedat").alias("last_load")
        )
        sessions.merge(
            _sessionize_loads(buckets, quiet),
            ["dimclientkey"],
            partial(_sessionize_loads, quiet=quiet),
            mark,
        )
        gaps.replace(_find_load_gaps(sessions.read(), quiet), mark=mark)

    feed.follow(feed.read(spark, source, FACT_TABLE, path), process_batch, path)
    return gaps.read()


def _sessionize_loads(stretches: DataFrame, quiet: timedelta) -> DataFrame:
    """Merge each account's load intervals into sessions separated by gaps longer than ``quiet``.

    Intervals may overlap. ``resumed_at`` is the first load of the account's next session, or null
    for its last session.
    """
    account_window = Window.partitionBy("dimclientkey").orderBy(
        "first_load", "last_load"
    )
    previous_end = F.max("last_load").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_load") - F.unix_micros(previous_end)
    return (
        stretches.withColumn("resumes", gap_micros > quiet // MICROSECOND)
        .withColumn("spell", F.count_if("resumes").over(account_window))
        .groupBy("dimclientkey", "spell")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .withColumn("resumed_at", F.lead("first_load").over(account_window))
        .drop("spell")
    )


def _find_load_gaps(sessions: DataFrame, quiet: timedelta) -> DataFrame:
    latest_load = sessions.agg(F.max("last_load")).scalar()
    gaps = sessions.select(
        "dimclientkey", F.col("last_load").alias("silent_since"), "resumed_at"
    )
    gap_micros = F.unix_micros(F.coalesce("resumed_at", latest_load)) - F.unix_micros(
        "silent_since"
    )
    return gaps.where(gap_micros > quiet // MICROSECOND)
