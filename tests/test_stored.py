from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from swingwatch.operators.periods import sum_by_keys
from swingwatch.sources.stored import (
    IncompleteWriteError,
    ProgressMarker,
    StoredTable,
    check_row_count,
)
from tests.support.compare import assert_same_rows, get_final_plan, settings

INITIAL_ROWS = [("a", 1, 10), ("b", 2, 20), (None, None, 30)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "key string, part int, amount bigint"
    )


@pytest.fixture
def table(spark, frame, tmp_path):
    table = StoredTable(spark, tmp_path / "a table", "part")
    table.replace(frame(INITIAL_ROWS))
    return table


def test_read_requires_only_table_path(spark, table):
    stored_df = StoredTable(spark, table.path).read()
    assert_same_rows(stored_df, INITIAL_ROWS)
    assert "PartitionFilters: [isnotnull(part" in get_final_plan(
        stored_df.where("part = 1")
    )


def test_reading_uncommitted_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_empty_table_preserves_schema(table, frame):
    table.replace(frame([]))
    assert table.read().dtypes == frame([]).dtypes
    assert table.read().isEmpty()


def test_replace_partitions_clears_partitions_without_new_rows(table, frame):
    table.replace_partitions(frame([("c", 1, 5)]), [1, None])
    assert_same_rows(table.read(), [("c", 1, 5), ("b", 2, 20)])


def test_failed_write_or_validation_preserves_existing_rows(table, frame):
    with pytest.raises(PySparkException):
        table.replace(
            frame(INITIAL_ROWS).withColumn(
                "amount", F.raise_error("stop").cast("bigint")
            )
        )
    with pytest.raises(IncompleteWriteError):
        table.replace(
            frame(INITIAL_ROWS[:1]),
            check=lambda df: check_row_count("t", df.count(), 3),
        )
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_replace_by_parts_is_atomic(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "size")
    ids_df = spark.range(3)
    table.replace_by_parts(
        {"small": ids_df.where("id < 2"), "large": ids_df.where("id = 2")}
    )
    partitions = {"small": ids_df.where("id = 0"), "large": ids_df.where("id > 2")}
    with pytest.raises(IncompleteWriteError):
        table.replace_by_parts(
            partitions, check=lambda df: check_row_count("t", df.count(), 3)
        )
    assert_same_rows(table.read(), [(0, "small"), (1, "small"), (2, "large")])
    table.replace_by_parts(partitions)
    assert_same_rows(table.read(), [(0, "small")])
    assert table.read(["large"]).isEmpty()


def test_merge_is_idempotent_and_preserves_unaffected_partitions(table, frame):
    keys = ["key", "part"]
    (unaffected_folder,) = (
        folder for folder in table.current_folders() if folder.endswith("part=2")
    )
    for _ in range(2):
        updates_df = frame([("c", 1, 1), (None, None, 2), ("d", 3, 3)])
        table.merge(
            updates_df,
            keys,
            lambda df: sum_by_keys(df, keys, ["amount"]),
            ProgressMarker("n", 0),
        )
    assert_same_rows(
        table.read(), [*INITIAL_ROWS[:2], ("c", 1, 1), (None, None, 32), ("d", 3, 3)]
    )
    assert unaffected_folder in table.current_folders()


def test_concurrent_write_conflict_fails_later_commit(spark, table, frame):
    def commit_competing_write(_):
        StoredTable(spark, table.path, "part").replace(frame(INITIAL_ROWS[:1]))

    with pytest.raises(FileExistsError):
        table.replace(frame(INITIAL_ROWS[1:]), check=commit_competing_write)
    assert_same_rows(table.read(), INITIAL_ROWS[:1])


def test_superseded_files_are_listed_for_retention_but_not_deleted(table, frame):
    notes_path = Path(table.path) / "notes.txt"
    notes_path.write_text("someone else's file")
    old_folders = table.current_folders()
    table.replace_partitions(frame(INITIAL_ROWS[:1]), [1])
    assert table.unused_folders() == [
        folder for folder in old_folders if folder.endswith("part=1")
    ]
    write_folders = {str(Path(folder).parent) for folder in table.current_folders()}
    table.replace(frame(INITIAL_ROWS))
    assert set(table.unused_folders()) == write_folders
    assert notes_path.exists() and all(Path(folder).exists() for folder in old_folders)


def test_compaction_preserves_rows_and_progress_markers(spark, table, frame):
    for batch_id in range(6):
        table.append(frame([("a", 1, batch_id)]), ProgressMarker("batch", batch_id))
    StoredTable(spark, table.path).compact()
    reopened = StoredTable(spark, table.path)
    assert len(reopened.current_folders()) == 3 and reopened.position("batch") == 5
    assert_same_rows(
        reopened.read(), INITIAL_ROWS + [("a", 1, batch_id) for batch_id in range(6)]
    )


def test_append_rejects_mismatched_partitioning(spark, table, frame):
    with pytest.raises(ValueError, match="another layout"):
        StoredTable(spark, table.path).append(frame(INITIAL_ROWS))


def test_run_deletes_only_its_own_superseded_batches(spark, table, frame):
    previous_run_folders = table.current_folders()
    keys = ["key", "part"]
    reopened = StoredTable(spark, table.path, "part")
    for batch_id in range(6):
        updates_df = frame([("a", 1, 1), ("c", 3 + batch_id, 1)])
        marker = ProgressMarker("n", batch_id)
        reopened.merge(
            updates_df, keys, lambda df: sum_by_keys(df, keys, ["amount"]), marker
        )
    assert_same_rows(reopened.read([1, 3]), [("a", 1, 16), ("c", 3, 1)])
    assert all(Path(folder).exists() for folder in previous_run_folders)
    assert len(list(Path(table.path).glob("*/part=1"))) == 3


def test_small_merge_does_not_read_or_write_unaffected_partitions(table, frame):
    keys = ["key", "part"]
    (unaffected_folder,) = (
        folder for folder in table.current_folders() if folder.endswith("part=2")
    )
    for file in Path(unaffected_folder).glob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    updates_df = frame([("a", 1, 1)])
    table.merge(
        updates_df,
        keys,
        lambda df: sum_by_keys(df, keys, ["amount"]),
        ProgressMarker("n", 0),
    )
    assert_same_rows(table.read_last_write(), [("a", 1, 11)])
    assert unaffected_folder in table.current_folders()


def test_small_merge_combines_updates_only_with_matching_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    row_counts = []
    table.replace(
        spark.range(100_000).selectExpr("xxhash64(id) AS key", "1L AS amount")
    )

    def record_count_and_sum(df):
        row_counts.append(df.count())
        return sum_by_keys(df, ["key"], ["amount"])

    updates_df = spark.range(-1, 1).selectExpr("xxhash64(id) AS key", "5L AS amount")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        table.merge(updates_df, ["key"], record_count_and_sum, ProgressMarker("n", 0))
    assert row_counts == [3]
    assert_same_rows(
        table.read().groupBy("amount").count(), [(1, 99_999), (5, 1), (6, 1)]
    )
