import math
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest

from swingwatch.plans.alerts import explanations, history, reports
from swingwatch.plans.trends.daily import volume_level_shifts, volume_trend_lines
from swingwatch.plans.volume import series
from swingwatch.plans.warehouse import Warehouse
from swingwatch.run_dates import date_range
from swingwatch.sources.stored import StoredTable, read_part
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    rows,
    settings,
)
from tests.support.stops import stopped_at_commit
from tests.support.tables import Claim, write_claims

# On this run date the projection factor is 2 and the window starts on 16 February.
MID_JUNE = date(2024, 6, 15)
CHARGES = {
    ("upper bound", "Dental"): {
        "05-10": 1000,
        "06-03": 300,
        "06-15": 325,
        "06-16": 999,
    },
    ("lower bound", "Workers Comp"): {"05-10": 1000, "06-03": 375},
    ("just below", "Group Health"): {"05-10": 1000, "06-03": 624},
    ("gap", "Medicare Pricing Solutions"): {"02-15": 999, "02-16": 400, "06-03": 400},
    ("from zero", "Claim Settlement (PPN)"): {"05-10": 0, "06-03": 10},
    ("stays zero", "Dental"): {"05-10": 0, "06-03": 0},
    ("new", "Dental"): {"06-03": 500},
    ("gone", "Dental"): {"05-10": 500},
    ("no segment", "Vision"): {"05-10": 100, "06-03": 100},
    ("negative base", "Group Health"): {"05-10": -100, "06-03": 50},
    ("no amount", "Dental"): {"05-10": 100, "06-03": None},
    ("below zero", "Workers Comp"): {"05-10": 0, "06-03": -10},
}


@pytest.fixture(scope="module")
def edge_cases(tmp_path_factory):
    claims = [
        Claim(*client_product, f"2024-{day}", amount)
        for client_product, amounts in CHARGES.items()
        for day, amount in amounts.items()
    ]
    return write_claims(tmp_path_factory.mktemp("edge_cases"), claims)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def test_month_end_projection_edge_cases(spark, edge_cases):
    projected_df = reports.month_end_projection(spark, edge_cases, run_date=MID_JUNE)
    assert collect_by_key(projected_df, "client", "charges_change", "flagged") == {
        "upper bound": (0.25, True),
        "lower bound": (-0.25, True),
        "just below": (pytest.approx(0.248), False),
        "gap": (1.0, True),
        "from zero": (math.inf, True),
        "stays zero": (None, False),
        "new": (None, False),
        "no segment": (1.0, True),
        "negative base": (-2.0, True),
        "no amount": (None, False),
        "below zero": (-math.inf, True),
    }


def test_unmapped_product_fails_segment_reconciliation(spark, edge_cases):
    counts_df = reports.segment_reconciliation(spark, edge_cases, run_date=MID_JUNE)
    assert ("monthly", 7, 3, 1, 2, 1, False) in rows(counts_df)


def test_change_is_not_rounded_before_threshold_check(spark, tmp_path):
    claims = [
        Claim("A", "Dental", "2024-05-10", 3000),
        Claim("A", "Dental", "2024-06-03", 1375),
    ]
    source = write_claims(tmp_path, claims)
    assert reports.monthly_alerts(spark, source, run_date=date(2024, 6, 11)).isEmpty()


def test_rerun_removes_stale_sections(spark, edge_cases, tmp_path):
    def run_and_count_by_section(**options):
        reports.monthly_alert_report(spark, edge_cases, output=tmp_path, **options)
        return Counter(row[0] for row in rows(StoredTable(spark, tmp_path).read()))

    assert run_and_count_by_section(run_date=MID_JUNE) == {
        "all": 7,
        "Medical": 3,
        "Dental": 1,
        "WC": 2,
    }
    assert run_and_count_by_section(run_date=MID_JUNE, threshold=5.0) == {
        "all": 2,
        "Medical": 1,
        "WC": 1,
    }
    assert run_and_count_by_section(run_date=date(2030, 1, 1)) == {}


def test_each_section_partition_is_sorted(spark, sample, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports.monthly_alert_report(spark, sample, output=tmp_path)
    partition_dirs = StoredTable(spark, tmp_path).current_folders()
    assert len(partition_dirs) == 4
    for path in partition_dirs:
        parts = [
            pq.read_table(file).to_pylist()
            for file in sorted(Path(path).glob("*.parquet"))
        ]
        sort_keys = [(row["client"], row["product"]) for part in parts for row in part]
        assert sort_keys and sort_keys == sorted(sort_keys, key=nulls_first)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_non_parquet_formats_round_trip(spark, awkward, tmp_path, file_format):
    report_df = reports.daily_alert_report(
        spark, awkward, output=tmp_path, file_format=file_format
    )
    assert_matches_sql(report_df, awkward, "daily_alert_report")
    weekly_df = read_part(spark, tmp_path, "weekly_totals")
    assert_matches_sql(weekly_df, awkward, "weekly_volume")


def test_interrupted_daily_report_preserves_both_previous_outputs(
    spark, awkward, empty, tmp_path
):
    reports.daily_alert_report(spark, awkward, output=tmp_path)
    with stopped_at_commit(2):
        reports.daily_alert_report(spark, empty, output=tmp_path)
    assert_matches_sql(
        read_part(spark, tmp_path, "weekly_totals"), awkward, "weekly_volume"
    )
    assert_matches_sql(
        read_part(spark, tmp_path, "sections"), awkward, "daily_alert_report"
    )


def test_series_are_sorted(spark, awkward):
    monthly_rows = rows(
        series.monthly_volume(spark, awkward), "client", "product", "month_id"
    )
    assert monthly_rows == sorted(monthly_rows, key=nulls_first)
    weekly_rows = rows(series.weekly_series(spark, awkward), "series", "week_id")
    assert weekly_rows == sorted(weekly_rows)


def test_constant_series_is_flagged_only_when_scaled(spark, tmp_path):
    days = ["2024-05-30", "2024-05-31", "2024-06-01"]
    source = write_claims(tmp_path, [Claim("A", "Dental", day, 100) for day in days])
    scaled_df = reports.daily_alerts(spark, source, run_date=MID_JUNE)
    assert collect_by_key(scaled_df, "day", "charges_change") == {
        date(2024, 5, 31): 1,
        date(2024, 6, 1): 1,
    }
    assert reports.day_over_day_alerts(spark, source, run_date=MID_JUNE).isEmpty()
    assert rows(series.weekly_volume(spark, source, run_date=MID_JUNE)) == [
        (202422, 3, 300)
    ]


@pytest.mark.parametrize(
    "run_date, window_days", [(date(2024, 6, 9), 14), (date(2024, 5, 31), 45)]
)
def test_history_matches_single_run_for_any_window(
    spark, awkward, run_date, window_days
):
    warehouse = Warehouse.open(spark, awkward)
    flags_df = history.flags_by_run_date(
        warehouse, date(2024, 5, 20), date(2024, 6, 12), window_days
    )
    actual_df = flags_df.where(flags_df.run_date == run_date).drop("run_date")
    single_run_df = reports.monthly_alerts(
        spark, awkward, run_date=run_date, window_days=window_days
    )
    expected = rows(single_run_df, *actual_df.columns)
    assert expected
    assert_same_rows(actual_df, expected)


def test_backfill_overwrites_only_requested_dates(spark, edge_cases, empty, tmp_path):
    def run_backfill(source, start_day, end_day):
        dates = {
            "first_run_date": date(2024, 6, start_day),
            "run_date": date(2024, 6, end_day),
        }
        history.monthly_alert_backfill(spark, source, output=tmp_path, **dates)
        return rows(StoredTable(spark, tmp_path).read())

    baseline = run_backfill(edge_cases, 10, 14)
    assert {row[0].day for row in baseline} == {10, 11, 12, 13, 14}
    assert_same_rows(
        run_backfill(empty, 11, 12),
        [row for row in baseline if row[0].day not in (11, 12)],
    )
    assert_same_rows(run_backfill(edge_cases, 11, 14), baseline)


def test_provider_contributions_sum_to_total_change(spark, awkward):
    options = {"run_date": date(2024, 6, 7)}
    contributions_df = explanations.alert_provider_drivers(
        spark, awkward, k=100, **options
    )
    totals_df = contributions_df.groupBy("client", "product").sum("contribution")
    totals_by_key = {row[:2]: row[2] for row in rows(totals_df)}
    changes = rows(explanations.alert_count_price_split(spark, awkward, **options))
    assert changes and len(changes) == len(totals_by_key)
    assert all(abs(totals_by_key[row[:2]] - Decimal(row[2])) < 0.01 for row in changes)


def test_audit_sample_is_not_biased_by_amounts_or_duplicates(spark, tmp_path):
    claims = []
    for client in range(60):
        claims.append(Claim(str(client), "Dental", "2024-05-10", 1, key=10**6 + client))
        for amount in range(1, 41):
            claim = Claim(
                str(client), "Dental", "2024-06-10", amount, key=100 * client + amount
            )
            claims += [claim] * (5 if amount > 20 else 1)
    sampled = rows(
        explanations.alert_audit_sample(spark, write_claims(tmp_path, claims)),
        "claimkey",
    )
    assert (
        len(sampled) == 600
        and 18 <= median(claim_key % 100 for (claim_key,) in sampled) <= 23
    )


def test_trend_lines_fit_constant_and_linear_series(spark, tmp_path):
    claims = [Claim("zero", None, "2024-03-03", None)]
    for x, day in enumerate(date_range(date(2024, 2, 21), date(2024, 6, 20))):
        claims.append(Claim("flat", None, str(day), "0.07"))
        claims.append(Claim("rising", None, str(day), 5 + 2 * x))
    trends_df = volume_trend_lines(spark, write_claims(tmp_path, claims))
    assert collect_by_key(trends_df, "client", "slope", "intercept", "r_squared") == {
        "zero": (0, 0, None),
        "flat": (0, pytest.approx(0.07), None),
        "rising": pytest.approx((2, 5, 1)),
    }


def test_level_shift_ties_resolve_to_earliest_date(spark, tmp_path):
    claims = [
        Claim("mirrored", None, "2023-02-10", 1, count=10**9 + 7),
        Claim("mirrored", None, "2024-05-11", 1, count=10**9 + 7),
        Claim("nothing", None, "2023-08-01", 1, count=None),
    ]
    shifts_df = volume_level_shifts(spark, write_claims(tmp_path, claims))
    expected = {"mirrored": date(2023, 2, 11), "nothing": date(2023, 1, 29)}
    assert collect_by_key(shifts_df, "client", "shift_day") == expected
