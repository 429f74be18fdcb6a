"""Daily totals and latest claim versions, updated incrementally from warehouse loads."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import midnight_micros, month_id, utc_month
from swingwatch.functions.measures import MONEY_TYPE
from swingwatch.operators.ordering import latest_per_key
from swingwatch.plans.warehouse import CLIENT_PRODUCT_KEYS, Warehouse
from swingwatch.run_dates import DEFAULT_RUN_DATE, month_start
from swingwatch.sources.deliveries import get_pending_deliveries
from swingwatch.sources.schemas import FACT_TABLE
from swingwatch.sources.shared import (
    materialize,
    resolve_output_folder,
    read_partition,
    unsorted_writes,
)
from swingwatch.sources.stored import ProgressMarker, StoredTable
from swingwatch.sources.tables import Source

# By default, load the history as one batch and the current month in ten-day batches.
DEFAULT_CUTOFFS = tuple(
    month_start(DEFAULT_RUN_DATE) + timedelta(days) for days in (0, 10, 20)
)

# With the default cutoffs, merge the latest batch before its predecessor so it is available sooner.
DEFAULT_BATCH_ORDER = (1, 2, 4, 3)

# A task keeps one file open per batch up to this limit, then falls back to sorting its rows.
MAX_OPEN_BATCHES = 8

# The ``start`` and ``end`` of a batch, as passed to ``filter_by_load_time``.
TimeRange = tuple[int | None, int | None]


def filter_by_load_time(
    facts_df: DataFrame, start: int | None, end: int | None
) -> DataFrame:
    """Return the facts loaded in ``[start, end)``, in epoch microseconds. None means unbounded."""
    if start is not None:
        facts_df = facts_df.where(F.col("loadedat") >= F.timestamp_micros(F.lit(start)))
    if end is not None:
        facts_df = facts_df.where(F.col("loadedat") < F.timestamp_micros(F.lit(end)))
    return facts_df


def daily_volume_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    cuts: Sequence[date] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Upsert new claims, including late arrivals, into the daily totals per client and product.

    Data added since the last run is applied in batches, split at ``cuts``. The table stores a
    watermark, so no claim is counted twice even if the cutoffs change. Each batch rewrites only the
    affected month partitions. Any source change other than new files triggers a full refresh.
    """
    keys = [*CLIENT_PRODUCT_KEYS, "day", "month_id"]
    warehouse = Warehouse.open(spark, source)
    table = StoredTable(
        spark, resolve_output_folder(spark, output, "daily_volume_upsert"), "month_id"
    )

    def combine_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*keys).agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("claims").alias("claims"),
            F.sum("charges").cast(MONEY_TYPE).alias("charges"),
            F.max("last_loaded").alias("last_loaded"),
        )

    def compute_daily_totals(facts_df: DataFrame) -> DataFrame:
        claims = (
            warehouse.with_facts(facts_df).eligible_claims().where(F.isnotnull("day"))
        )
        return claims.with_columns(month_id=month_id("day")).totals(*keys)

    for delivery in get_pending_deliveries(spark, source, FACT_TABLE, table):
        if delivery.starts_over:
            table.replace(compute_daily_totals(delivery.rows), mark=delivery.mark())
            continue
        watermark = delivery.reached(table)
        pending_cutoffs = [
            cutoff
            for cutoff in _to_epoch_micros(cuts)
            if watermark is None or cutoff > watermark
        ]
        for start, end in pairwise([watermark, *pending_cutoffs, None]):
            batch_df = filter_by_load_time(delivery.rows, start, end)
            if end is None or not batch_df.isEmpty():
                table.merge(
                    compute_daily_totals(batch_df),
                    keys,
                    combine_totals,
                    delivery.mark(end),
                )
    return table.read().drop("month_id")


def upsert_claim_versions(
    table: StoredTable,
    facts_df: DataFrame,
    marker: ProgressMarker,
    affected_months: Sequence | None = None,
) -> None:
    """Upsert facts into the table of latest claim versions. Deliveries may arrive in any order.

    ``affected_months``, if known, lists every month partition that already contains these claims.
    """

    def get_latest_versions(df: DataFrame) -> DataFrame:
        first_loaded = F.min("first_loaded")
        latest_df = latest_per_key(
            df, ["claimkey"], ["loadedat"], first_loaded=first_loaded
        )
        return latest_df.withColumn("load_month", utc_month("loadedat"))

    versions_df = facts_df.withColumn("first_loaded", F.col("loadedat"))
    table.merge(
        get_latest_versions(versions_df),
        ["claimkey"],
        get_latest_versions,
        marker,
        touched=affected_months,
    )


def latest_claim_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    cuts: Sequence[date] = DEFAULT_CUTOFFS,
    order: Sequence[int] = DEFAULT_BATCH_ORDER,
) -> DataFrame:
    """Maintain a table with the latest version and first load time of every claim.

    Data added since the last run is applied in batches, split at ``cuts`` and numbered from 1.
    Batches listed in ``order`` are merged first. An older version never overwrites a newer one, so
    the result is independent of the order. The table is partitioned by load month, and each batch
    rewrites only the partitions whose claims it updates. A single table scan finds those
    partitions for all batches.
    """
    table = StoredTable(
        spark, resolve_output_folder(spark, output, "latest_claim_upsert"), "load_month"
    )
    time_ranges = dict(
        enumerate(pairwise([None, *_to_epoch_micros(cuts), None]), start=1)
    )
    merge_order = dict.fromkeys([*order, *time_ranges])
    *leading_ranges, last_range = (
        time_ranges[batch_id] for batch_id in merge_order if batch_id in time_ranges
    )
    for delivery in get_pending_deliveries(spark, source, FACT_TABLE, table):
        markers = {
            (start, end): ProgressMarker(f"{start} to {end}", delivery.number)
            for start, end in leading_ranges
        }
        markers[last_range] = delivery.mark()
        pending = [
            time_range
            for time_range, marker in markers.items()
            if not table.has_reached(marker)
        ]
        # The initial load has no existing rows to update, so it skips staging.
        while pending and not table.exists():
            time_range = pending.pop(0)
            batch_df = filter_by_load_time(delivery.rows, *time_range)
            if time_range == last_range or not batch_df.isEmpty():
                upsert_claim_versions(table, batch_df, markers[time_range])
        if pending:
            _merge_batches_sequentially(
                table,
                delivery.rows,
                {time_range: markers[time_range] for time_range in pending},
            )
    return table.read().drop("load_month")


def _merge_batches_sequentially(
    table: StoredTable, facts_df: DataFrame, markers: Mapping[TimeRange, ProgressMarker]
) -> None:
    """Merge and commit each batch in order, skipping empty batches other than the last."""
    staged_df = _stage_batches(facts_df, list(markers))
    months_by_batch = _find_affected_months(table, staged_df)
    for batch_index, marker in enumerate(markers.values(), start=1):
        if batch_index in months_by_batch or batch_index == len(markers):
            batch_df = read_partition(staged_df, "turn", batch_index)
            upsert_claim_versions(
                table, batch_df, marker, months_by_batch.get(batch_index, [])
            )


def _stage_batches(facts_df: DataFrame, time_ranges: Sequence[TimeRange]) -> DataFrame:
    """Stage all time ranges in one pass, partitioned by ``turn``, the 1-based batch index."""
    starts, ends = zip(*time_ranges)
    min_start = None if None in starts else min(starts)
    max_end = None if None in ends else max(ends)
    loaded_micros = F.unix_micros("loadedat")
    index_exprs = []
    for batch_index, (start, end) in enumerate(time_ranges, start=1):
        at_or_after_start = F.lit(True) if start is None else loaded_micros >= start
        before_end = F.lit(True) if end is None else loaded_micros < end
        index_exprs.append(F.when(at_or_after_start & before_end, batch_index))
    indexed_df = filter_by_load_time(facts_df, min_start, max_end).withColumn(
        "turn", F.coalesce(*index_exprs)
    )
    with unsorted_writes(facts_df.sparkSession, MAX_OPEN_BATCHES):
        return materialize(indexed_df.where(F.isnotnull("turn")), "turn")


def _find_affected_months(table: StoredTable, staged_df: DataFrame) -> dict[int, list]:
    """Map each non-empty batch to the month partitions that will contain its claims at merge time.

    A claim is in the partition of its latest version so far, whether that version is already
    stored or comes from an earlier batch.
    """
    load_month = utc_month("loadedat").alias("load_month")
    incoming_df = staged_df.select("claimkey", load_month, "turn").distinct()
    existing_df = table.read_matching(incoming_df, ["claimkey"]).withColumn(
        "turn", F.lit(0)
    )
    claim_window = Window.partitionBy("claimkey").orderBy("turn")
    preceding_window = claim_window.rangeBetween(Window.unboundedPreceding, -1)
    partitions_df = incoming_df.union(existing_df.select(incoming_df.columns)).select(
        "turn",
        F.count("*").over(preceding_window) > 0,
        F.max("load_month").over(preceding_window),
    )
    months_by_batch = {}
    for batch_index, claim_exists, existing_month in (
        partitions_df.where("turn > 0").distinct().collect()
    ):
        months_by_batch.setdefault(batch_index, [])
        if claim_exists:
            months_by_batch[batch_index].append(existing_month)
    return months_by_batch


def _to_epoch_micros(cuts: Sequence[date]) -> list[int]:
    return sorted(set(map(midnight_micros, cuts)))
