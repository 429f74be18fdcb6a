"""Tests that an incremental run after new source data arrives matches a full recomputation."""

from datetime import date

import pytest

from swingwatch.plans.alerts.reports import monthly_alerts
from swingwatch.plans.incremental.claims import daily_volume_upsert, latest_claim_upsert
from swingwatch.plans.incremental.page_scores import page_score_upsert
from swingwatch.sources.deliveries import sync_deliveries
from swingwatch.sources.feeds import SourceChangedError
from swingwatch.sources.schemas import FACT_TABLE, FACT_FOREIGN_KEYS, RESPONSES_TABLE
from swingwatch.sources.stored import StoredTable
from swingwatch.sources.tables import FolderSource, JdbcSource, read_table
from swingwatch.streaming import claims, pages
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plain_pages import PlainLog
from tests.support.stops import stopped_at_commit
from tests.support.tables import read_rows, write_rows, write_tables

JOBS = [
    daily_volume_upsert,
    latest_claim_upsert,
    page_score_upsert,
    claims.stream_weekly_totals,
    claims.stream_monthly_alerts,
    claims.stream_feed_silences,
    pages.stream_popularity_ranking,
    pages.stream_fetch_health,
]
FILE_COUNTS = [1, 3, 4]
CASES = [
    *zip(JOBS, FILE_COUNTS * 3),
    *((claims.stream_claim_dedup, n) for n in FILE_COUNTS),
]


class GrowingSource:
    """A source seeded with every other row. The rest arrive late, in the same time and ID ranges."""

    def __init__(self, whole: str, base_dir, files: int):
        self.path = base_dir / "a source"
        self._whole = whole
        write_tables(
            self.path, {table: read_rows(whole, table) for table in FACT_FOREIGN_KEYS}
        )
        for file_index in range(files):
            self.write(str(file_index), slice(2 * file_index, None, 2 * files))

    def write(self, name: str, row_slice: slice = slice(1, None, 2)) -> None:
        for table in (FACT_TABLE, RESPONSES_TABLE):
            file = self.path / f"{table}.parquet" / f"{name}.parquet"
            write_rows(file, table, read_rows(self._whole, table)[row_slice])


def assert_matches_reference(result_df, source_dir: str, job) -> None:
    if hasattr(PlainLog, job.__name__):
        assert_same_rows(result_df, getattr(PlainLog(source_dir), job.__name__)())
    else:
        assert_matches_sql(result_df, source_dir, job.__name__)


@pytest.mark.parametrize("job", [daily_volume_upsert, claims.stream_weekly_totals])
def test_rewritten_file_is_not_double_counted(spark, awkward, tmp_path, job):
    source = GrowingSource(awkward, tmp_path, 1)
    job(spark, source.path, output=tmp_path / "out")
    source.write("0", slice(None))
    assert_matches_reference(
        job(spark, source.path, output=tmp_path / "out"), awkward, job
    )


@pytest.mark.parametrize(
    "job, commit", [(daily_volume_upsert, 3), (claims.stream_weekly_totals, 2)]
)
def test_interrupted_job_processes_new_files_on_restart(
    spark, awkward, tmp_path, job, commit
):
    source = GrowingSource(awkward, tmp_path, 1)
    with stopped_at_commit(commit):
        job(spark, source.path, output=tmp_path / "out")
    source.write("late")
    assert_matches_reference(
        job(spark, source.path, output=tmp_path / "out"), awkward, job
    )


def test_stream_raises_when_files_read_in_place_are_modified(spark, awkward, tmp_path):
    source = GrowingSource(awkward, tmp_path, 4)
    claims.stream_claim_dedup(spark, source.path, output=tmp_path / "out")
    source.write("0")
    with pytest.raises(SourceChangedError):
        claims.stream_claim_dedup(spark, source.path, output=tmp_path / "out")


@pytest.mark.parametrize("kind", ["orc", "stored", "database"])
def test_appended_rows_are_detected_for_every_source_type(
    spark, awkward, tmp_path, kind
):
    # Derby ships with Spark and runs embedded here: in memory, inside this JVM, with no open port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:growing;create=true"
    orc = FolderSource(str(tmp_path), "orc")
    source, append_batch = {
        "orc": (orc, lambda df: df.write.orc(orc.location(FACT_TABLE), "append")),
        "stored": (tmp_path, StoredTable(spark, tmp_path / FACT_TABLE).append),
        "database": (
            JdbcSource(url),
            lambda df: df.write.jdbc(url, FACT_TABLE, "append"),
        ),
    }[kind]
    facts_df = read_table(spark, awkward, FACT_TABLE)
    batches = facts_df.where("claimkey % 2 = 0"), facts_df.where("claimkey % 2 != 0")
    for batch_df in batches:
        append_batch(batch_df)
        sync_deliveries(spark, source, FACT_TABLE, tmp_path / "out")
    deliveries = sync_deliveries(spark, source, FACT_TABLE, tmp_path / "out")
    assert [delivery.starts_over for delivery in deliveries] == (
        [True] if kind == "database" else [False, False]
    )
    for delivery, expected_df in zip(
        deliveries, [facts_df] if kind == "database" else batches
    ):
        assert_same_rows(delivery.rows, expected_df)


def test_streaming_alerts_reflect_run_date_and_threshold_changes(
    spark, awkward, tmp_path
):
    for options in [
        {"run_date": date(2024, 5, 31)},
        {"run_date": date(2024, 6, 19)},
        {"run_date": date(2024, 6, 20), "threshold": 0.6},
        {"run_date": date(2024, 5, 31)},
    ]:
        alerts_df = claims.stream_monthly_alerts(
            spark, awkward, output=tmp_path, **options
        )
        assert_same_rows(
            alerts_df,
            monthly_alerts(spark, awkward, **options).select(alerts_df.columns),
        )


def test_stream_feed_silences_rejects_changed_max_quiet_hours(spark, empty, tmp_path):
    claims.stream_feed_silences(spark, empty, output=tmp_path)
    with pytest.raises(ValueError, match="max_quiet_hours"):
        claims.stream_feed_silences(spark, empty, output=tmp_path, max_quiet_hours=24)
