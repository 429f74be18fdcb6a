"""Incremental and streaming jobs produce the same rows regardless of restarts and input batching."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from swingwatch.plans.incremental.claims import daily_volume_upsert, latest_claim_upsert
from swingwatch.plans.incremental.page_scores import page_score_upsert
from swingwatch.plans.incremental.register import alert_register_merge
from swingwatch.sources.feeds import Feed
from swingwatch.sources.schemas import FACT_TABLE, RESPONSES_TABLE, STAR_TABLES
from swingwatch.sources.stored import StoredTable
from swingwatch.streaming import claims, pages
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    Claim,
    make_list_page,
    read_rows,
    make_stats_page,
    parse_utc,
    write_claims,
    write_rows,
    write_tables,
)

# A commit in each job's second batch to crash at (the later one if the batch writes two tables).
CRASH_POINTS = {
    daily_volume_upsert: 3,
    latest_claim_upsert: 3,
    alert_register_merge: 2,
    page_score_upsert: 3,
    claims.stream_weekly_totals: 4,
    claims.stream_claim_dedup: 4,
    claims.stream_monthly_alerts: 7,
    claims.stream_feed_silences: 6,
    pages.stream_popularity_ranking: 6,
    pages.stream_fetch_health: 6,
}


@pytest.mark.parametrize("job", [daily_volume_upsert, latest_claim_upsert])
def test_rerun_with_different_cutoffs_ingests_only_new_loads(
    spark, awkward, tmp_path, job
):
    snapshot = {table: read_rows(awkward, table) for table in STAR_TABLES}
    snapshot[FACT_TABLE] = [
        fact for fact in snapshot[FACT_TABLE] if fact[-1] <= parse_utc("2024-06-05")
    ]
    job(
        spark,
        write_tables(tmp_path / "earlier", snapshot),
        output=tmp_path / "out",
        cuts=[],
    )
    result_df = job(spark, awkward, output=tmp_path / "out", cuts=[date(2024, 1, 1)])
    assert_matches_sql(result_df, awkward, job.__name__)


def test_changing_cutoffs_after_out_of_order_batch_loses_no_claims(
    spark, awkward, tmp_path
):
    with stopped_at_commit(3):
        latest_claim_upsert(
            spark, awkward, output=tmp_path, cuts=[date(2024, 6, 1)], order=[2, 1]
        )
    result_df = latest_claim_upsert(
        spark, awkward, output=tmp_path, cuts=[date(2024, 1, 1)]
    )
    assert_matches_sql(result_df, awkward, "latest_claim_upsert")


def test_alert_register_backfills_missed_runs(spark, awkward, tmp_path):
    initial_df = alert_register_merge(
        spark, awkward, output=tmp_path, run_date=date(2024, 6, 14), initial_runs=1
    )
    assert set(rows(initial_df, "state", "runs_flagged")) == {("new", 1)}
    backfilled_df = alert_register_merge(
        spark, awkward, output=tmp_path, initial_runs=1
    )
    assert_matches_sql(backfilled_df, awkward, "alert_register_merge")


def test_multi_file_table_is_replayed_in_place(spark, awkward, tmp_path):
    facts = read_rows(awkward, FACT_TABLE)
    for part in range(6):
        write_rows(
            tmp_path / f"{FACT_TABLE}.parquet" / f"{part}.parquet",
            FACT_TABLE,
            facts[part::6],
        )
    result_df = claims.stream_claim_dedup(spark, str(tmp_path), output=tmp_path / "out")
    assert_matches_sql(result_df, awkward, "stream_claim_dedup")
    assert StoredTable(spark, tmp_path / "out" / "versions").position("replay") == 2
    assert not (tmp_path / "out" / "replay").exists()


def test_stream_with_trigger_interval_keeps_ingesting_files(spark, awkward, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_rows(tmp_path / "late.parquet", FACT_TABLE, read_rows(awkward, FACT_TABLE))
    options = {
        "output": tmp_path,
        "feed": Feed(str(tmp_path / "inbox"), interval="1 second"),
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(claims.stream_claim_dedup, spark, awkward, **options)

        def wait_for(condition):
            deadline = time.monotonic() + 120
            while not (condition() or future.done() or time.monotonic() > deadline):
                time.sleep(0.1)

        wait_for(
            lambda: any(
                "Waiting" in stream.status["message"] for stream in spark.streams.active
            )
        )
        (tmp_path / "late.parquet").rename(tmp_path / "inbox" / "late.parquet")
        (query,) = spark.streams.active
        wait_for(
            lambda: any(progress.numInputRows for progress in query.recentProgress)
        )
        query.stop()
    assert_matches_sql(future.result(), awkward, "stream_claim_dedup")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new inbox file and runs a job.

    Each file's modification time is set a year earlier than the previous file's.
    """

    def write_and_run(job, source, table, new_rows):
        inbox = tmp_path / "inbox"
        file_index = len(list(inbox.glob("*")))
        write_rows(inbox / f"{file_index}.parquet", table, new_rows)
        mtime = parse_utc(f"{2024 - file_index}-01-01").timestamp()
        os.utime(inbox / f"{file_index}.parquet", (mtime, mtime))
        return job(spark, source, output=tmp_path / "out", feed=Feed(str(inbox)))

    return write_and_run


def test_stream_resumes_from_inbox_after_replay(spark, awkward, deliver, tmp_path):
    responses = read_rows(awkward, RESPONSES_TABLE)
    job = pages.stream_fetch_health
    history = write_tables(tmp_path / "history", {RESPONSES_TABLE: responses[:300]})
    job(spark, history, output=tmp_path / "out")
    assert_matches_sql(
        deliver(job, history, RESPONSES_TABLE, responses[200:]), awkward, job.__name__
    )


def test_later_claims_retract_alert(deliver, tmp_path):
    amounts = {"2024-05-10": 300, "2024-06-03": 100, "2024-06-04": 100}
    source = write_claims(
        tmp_path / "star", [Claim(None, None, *item) for item in amounts.items()]
    )
    facts = read_rows(source, FACT_TABLE)
    job = claims.stream_monthly_alerts
    assert rows(deliver(job, source, FACT_TABLE, facts[:2])) == [
        (None, None, 100, 300, -0.5)
    ]
    assert rows(deliver(job, source, FACT_TABLE, facts[2:])) == []


def test_late_loads_shorten_then_remove_feed_gap(deliver, tmp_path):
    days = ["2024-01-01", "2024-01-22", "2024-01-08", "2024-01-15"]
    source = write_claims(
        tmp_path / "star", [Claim("A", None, day, 1, loaded=day) for day in days]
    )
    facts = read_rows(source, FACT_TABLE)
    job = claims.stream_feed_silences
    assert rows(deliver(job, source, FACT_TABLE, facts[:2])) == [
        (1, parse_utc(days[0]), parse_utc(days[1]))
    ]
    assert rows(deliver(job, source, FACT_TABLE, facts[2:3])) == [
        (1, parse_utc(days[2]), parse_utc(days[1]))
    ]
    assert rows(deliver(job, source, FACT_TABLE, facts[3:])) == []


def test_client_absent_from_batch_keeps_closed_gap_and_opens_new_gap(deliver, tmp_path):
    loads = [
        ("A", "2024-01-01"),
        ("A", "2024-01-10"),
        ("B", "2024-01-17"),
        ("B", "2024-01-18"),
    ]
    input_claims = [Claim(client, None, day, 1, loaded=day) for client, day in loads]
    source = write_claims(tmp_path / "star", input_claims)
    facts = read_rows(source, FACT_TABLE)
    job = claims.stream_feed_silences
    closed_gap = (1, parse_utc("2024-01-01"), parse_utc("2024-01-10"))
    open_gap = (1, parse_utc("2024-01-10"), None)
    assert_same_rows(deliver(job, source, FACT_TABLE, facts[:3]), [closed_gap])
    assert_same_rows(
        deliver(job, source, FACT_TABLE, facts[3:]), [closed_gap, open_gap]
    )


def test_ranking_handles_list_and_stats_pages_in_any_order(deliver, empty):
    def ingest_and_rank(*responses):
        new_rows = [response.row(0) for response in responses]
        return sorted(
            rows(
                deliver(
                    pages.stream_popularity_ranking, empty, RESPONSES_TABLE, new_rows
                )
            )
        )

    assert (
        ingest_and_rank(
            make_stats_page("Ada", 9, id=5), make_stats_page("Emmy", 7, id=6)
        )
        == []
    )
    initial = ingest_and_rank(
        make_list_page("a", "Ada", "Emmy", id=2), make_stats_page("Ada", 1, id=3)
    )
    assert initial == [(1, "Ada", 9, 0), (2, "Emmy", 7, 0)]
    updated = ingest_and_rank(
        make_list_page("a", "Emmy", id=8), make_stats_page("Emmy", 7, status=503, id=9)
    )
    assert updated == [(1, "Emmy", -1, 1)]
