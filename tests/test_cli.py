from datetime import date

import pytest

from swingwatch import cli
from swingwatch.catalog import all_jobs
from swingwatch.plans.alerts.reports import monthly_alert_report
from swingwatch.sources.stored import StoredTable
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.tables import (
    STATS_BASE_URL,
    Response,
    make_list_page,
    write_responses,
)


def test_report_accepts_run_date_source_and_output(spark, sample, tmp_path):
    path_args = ["--source", sample, "--output", str(tmp_path)]
    cli.main(
        [
            "monthly_alert_report",
            *path_args,
            "--run-date",
            "2024-02-29",
            "--threshold",
            "0.5",
        ]
    )
    expected_df = monthly_alert_report(
        spark, sample, run_date=date(2024, 2, 29), threshold=0.5
    )
    assert set(rows(expected_df, "month_id")) == {(202402,)}
    assert_same_rows(StoredTable(spark, tmp_path).read(), expected_df)


def test_query_result_is_written_to_output(spark, tmp_path):
    pages = [
        make_list_page("a", "Ada", "Carl"),
        Response(STATS_BASE_URL + "Ada", "<a></a><a href=week>3</a>"),
    ]
    path_args = [
        "--source",
        write_responses(tmp_path, pages),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(
        ["top_scores", *path_args, "--marker", "week", "--no-strict-href", "--k", "1"]
    )
    assert rows(StoredTable(spark, tmp_path / "out").read()) == [(1, "Ada", 3)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_snapshot_can_be_used_as_source(spark, awkward, tmp_path):
    snapshot = str(tmp_path / "snapshot")
    output = str(tmp_path / "out")
    cli.main(["warehouse_snapshot", "--source", awkward, "--output", snapshot])
    cli.main(["product_group_members", "--snapshot", snapshot, "--output", output])
    assert_matches_sql(
        StoredTable(spark, output).read(), awkward, "product_group_members"
    )
