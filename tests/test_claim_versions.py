"""Tests for the latest-claim upsert: source scans and edge-case handling."""

from datetime import date

import pytest

from swingwatch.operators.partitioning import estimate_size_bytes
from swingwatch.plans.incremental.claims import latest_claim_upsert
from swingwatch.sources.schemas import FACT_TABLE
from swingwatch.sources.shared import materialize, read_partition
from swingwatch.sources.stored import StoredTable
from tests.support.compare import assert_same_rows, executed_plans, settings
from tests.support.stops import stopped_at_commit
from tests.support.tables import parse_utc, write_rows

COLUMNS = ["claimkey", "claimcount", "loadedat", "first_loaded"]
CUTOFF_DATES = [date(2024, month, 1) for month in (3, 5, 7)]
JAN, FEB, MAR, APR, MAY, JUN, JUL = (
    parse_utc(f"2024-0{month}-01") for month in range(1, 8)
)

# Synthetic claim versions as (claim key, claim count, load timestamp).
VERSIONS = [
    *[(1, 1, JAN), (1, 2, MAR), (1, 3, APR), (1, 4, MAY), (1, None, JUL)],
    *[(2, 1, MAR), (2, 2, JUN), (2, 2, JUN)],
    *[(None, 1, JAN), (None, 2, MAY)],
    *[(3, 1, FEB), (4, 1, None)],
]
EXPECTED_LATEST = [
    (1, None, JUL, JAN),
    (2, 2, JUN, MAR),
    (None, 2, MAY, JAN),
    (3, 1, FEB, FEB),
]


def write_claim_versions(directory, file_stem: str, versions: list[tuple]) -> str:
    facts = [
        (key, *[1] * 10, count, None, loaded_at) for key, count, loaded_at in versions
    ]
    write_rows(
        directory / f"{FACT_TABLE}.parquet" / f"{file_stem}.parquet", FACT_TABLE, facts
    )
    return str(directory)


def test_later_batches_share_one_source_scan_and_one_semi_join(spark, tmp_path):
    source = write_claim_versions(tmp_path, "all", VERSIONS)
    with executed_plans(spark) as plans:
        latest_df = latest_claim_upsert(
            spark, source, output=tmp_path / "out", cuts=CUTOFF_DATES
        )
    assert_same_rows(latest_df.select(COLUMNS), EXPECTED_LATEST)
    assert sum(f"{FACT_TABLE}.parquet" in plan for plan in plans) == 3
    assert sum("LeftSemi" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "order, threshold", [([4, 3, 2, 1], "10m"), ([2, 1, 4, 3], "-1")]
)
def test_upsert_matches_claims_moved_between_month_partitions(
    spark, tmp_path, order, threshold
):
    source = write_claim_versions(tmp_path, "all", VERSIONS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        latest_df = latest_claim_upsert(spark, source, cuts=CUTOFF_DATES, order=order)
    assert_same_rows(latest_df.select(COLUMNS), EXPECTED_LATEST)


def test_each_batch_commits_without_rewriting_unaffected_partitions(spark, tmp_path):
    source = write_claim_versions(tmp_path, "all", VERSIONS)
    table = StoredTable(spark, tmp_path / "out")
    with stopped_at_commit(4):
        latest_claim_upsert(spark, source, output=table.path, cuts=CUTOFF_DATES)
    after_two_batches = [
        (1, 3, APR, JAN),
        (2, 1, MAR, MAR),
        (None, 1, JAN, JAN),
        (3, 1, FEB, FEB),
    ]
    assert_same_rows(table.read().select(COLUMNS), after_two_batches)
    (february_partition,) = (
        path for path in table.current_folders() if path.endswith("=202402")
    )
    latest_df = latest_claim_upsert(spark, source, output=table.path, cuts=CUTOFF_DATES)
    assert_same_rows(latest_df.select(COLUMNS), EXPECTED_LATEST)
    assert february_partition in table.current_folders()


def test_upsert_without_cutoffs_keeps_null_timestamp_version_until_superseded(
    spark, tmp_path
):
    batches = {
        "a": [(1, 1, None), (2, 1, JAN)],
        "b": [(1, 2, FEB), (3, 1, None)],
        "c": [],
    }
    for file_stem, versions in batches.items():
        source = write_claim_versions(tmp_path, file_stem, versions)
        latest_df = latest_claim_upsert(spark, source, output=tmp_path / "out", cuts=[])
    expected = [(1, 2, FEB, FEB), (2, 1, JAN, JAN), (3, 1, None, None)]
    assert_same_rows(latest_df.select(COLUMNS), expected)


def test_size_estimate_reflects_only_selected_partition(spark):
    skewed_df = spark.range(50_000).selectExpr("id", "IF(id = 0, 1, 11) AS turn")
    materialized_df = materialize(skewed_df, "turn")
    assert_same_rows(read_partition(materialized_df, "turn", 1), [(0,)])
    assert 20 * estimate_size_bytes(
        read_partition(materialized_df, "turn", 1)
    ) < estimate_size_bytes(materialized_df)
    assert read_partition(materialized_df, "turn", 2).isEmpty()
