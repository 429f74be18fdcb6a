import csv
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from swingwatch.plans.alerts.export import alert_report_export
from swingwatch.plans.alerts.reports import (
    daily_alert_report,
    monthly_alert_report,
    monthly_alerts,
)
from swingwatch.sources import sheets
from tests.support.compare import (
    assert_same_rows,
    executed_plans,
    get_final_plan,
    rows,
    settings,
)
from tests.support.stops import stopped_at_commit
from tests.support.tables import Claim, write_claims

SHEET_SCHEMA = "place int, client string, change double"


def read_csv_rows(path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    clients = [
        None,
        "",
        " a ",
        'x,"y"',
        '""',
        "a\nb",
        "a\r\nb",
        "\\",
        "É𐐅",
        "#N/A",
        "'#N/A",
        "#x",
    ]
    changes = [None, math.inf, -math.inf, 0.1 + 0.2] * 3
    input_rows = list(zip(range(12), clients, changes))
    sheet_df = sheets.write_sheet(
        spark.createDataFrame(input_rows, SHEET_SCHEMA), str(tmp_path), ["place"]
    )
    assert rows(sheet_df) == input_rows


def test_overwrite_with_fewer_rows_leaves_no_stale_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sheets, "ROWS_PER_FILE", 2)
    (tmp_path / "_notes.txt").write_text("someone else's file")
    for count in (7, 3, 0):
        assert (
            sheets.write_sheet(spark.range(count), str(tmp_path), ["id"]).count()
            == count
        )
        parts = [read_csv_rows(part) for part in sorted(tmp_path.glob("part-*.csv"))]
        assert all(part[0] == ["id"] for part in parts)
        assert [int(value) for part in parts for (value,) in part[1:]] == list(
            range(count)
        )
    assert (tmp_path / "_notes.txt").exists()


def test_split_sheets_are_sorted_and_have_no_stale_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sheets, "ROWS_PER_FILE", 4)
    sheet_filters = {
        "all": F.lit(True),
        "odd": F.col("id") % 2 == 1,
        "high": F.col("id") >= 15,
    }
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for count in (20, 9):
        descending_df = spark.range(count - 1, -1, -1)
        with settings(spark, multi_partition_conf):
            written_df = sheets.write_sheet(
                descending_df, str(tmp_path), ["id"], split=sheet_filters
            )
        expected = {
            "all": range(count),
            "odd": range(1, count, 2),
            "high": range(15, count),
        }
        assert_same_rows(
            written_df,
            [(key, sheet) for sheet in sheet_filters for key in expected[sheet]],
        )
        for sheet in sheet_filters:
            parts = [
                read_csv_rows(part)
                for part in sorted((tmp_path / sheet).glob("part-*.csv"))
            ]
            assert parts and all(part[0] == ["id"] and len(part) <= 5 for part in parts)
            assert [int(value) for part in parts for (value,) in part[1:]] == list(
                expected[sheet]
            )
    assert {folder.name for folder in tmp_path.iterdir()} == set(sheet_filters)


def test_export_sorts_and_scans_each_report_once_for_all_sheets(spark, sample):
    with executed_plans(spark) as plans:
        totals_df = alert_report_export(spark, sample, earlier_runs=0)
    write_plans = [
        plan.partition("== Initial Plan ==")[0]
        for plan in plans
        if "rangepartition" in plan
    ]
    assert [plan.count("Sort (") for plan in write_plans] == [1, 1]
    assert get_final_plan(totals_df).count("FileScan csv") == 2


def test_export_routes_edge_case_labels_and_duplicate_claims_to_sheets(spark, tmp_path):
    pairs = [
        (None, "Dental"),
        ("", "Dental"),
        ("#N/A", "Dental"),
        ("a\nb", None),
        ("", "dental"),
    ]
    claims = [Claim(*pair, "2024-05-10", 0) for pair in pairs]
    claims += [
        Claim(*pair, "2024-06-10", 5, count=None, key=99) for pair in pairs[:1] * 2
    ]
    claims += [Claim(*pair, "2024-06-10", 5, count=None) for pair in pairs[1:]]
    source = write_claims(tmp_path, claims)
    totals_df = alert_report_export(
        spark, source, output=tmp_path / "the sheets", earlier_runs=0
    )
    expected = {
        "Sheet1": (5, 3, 1, 5, 0, 30),
        "Medical": (0,) * 6,
        "Dental": (3, 2, 1, 3, 0, 20),
        "WC": (0,) * 6,
    }
    assert rows(totals_df) == [
        (report, sheet, *expected[sheet])
        for report in ("monthly", "daily")
        for sheet in expected
    ]
    assert [dtype for _, dtype in totals_df.dtypes[2:]] == [
        *["bigint"] * 5,
        "decimal(38,2)",
    ]


def test_current_report_is_readable_with_plain_csv_reader(spark, sample, tmp_path):
    alert_report_export(spark, sample, output=tmp_path)
    expected = rows(monthly_alerts(spark, sample), "client", "product")
    header, *data_rows = read_csv_rows(
        tmp_path / "monthly" / "Sheet1" / "part-00000.csv"
    )
    labels = [
        tuple(None if cell == "#N/A" else cell for cell in row[:2]) for row in data_rows
    ]
    assert header[:2] == ["client", "product"] and labels == expected


def test_export_writes_empty_sheets(spark, empty, tmp_path):
    totals_df = alert_report_export(spark, empty, output=tmp_path, earlier_runs=0)
    assert_same_rows(totals_df.drop("report", "sheet"), [(0,) * 6] * 8)
    assert [len(read_csv_rows(sheet)) for sheet in tmp_path.glob("*/*/*.csv")] == [
        1
    ] * 8


@pytest.mark.parametrize("report", [monthly_alert_report, daily_alert_report])
def test_current_report_reflects_last_successful_run(spark, awkward, tmp_path, report):
    report(spark, awkward, output=tmp_path, run_date=date(2024, 5, 10))
    latest_rows = rows(report(spark, awkward, output=tmp_path))
    with stopped_at_commit(1):
        report(spark, awkward, output=tmp_path, threshold=5)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/current.parquet"), latest_rows)
