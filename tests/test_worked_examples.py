"""Boundary-case tests that run jobs on a few claims and compare with hand-calculated results."""

import math
from datetime import date
from functools import partial

import pytest
from pyspark.sql.types import StructType

from swingwatch.plans.alerts import history, reliability, reports
from swingwatch.plans.estimates.claims import approx_heavy_providers
from swingwatch.plans.pages.extraction import page_lookup
from swingwatch.plans.quality import completeness, keys, repeats
from swingwatch.plans.trends import daily, running_month
from swingwatch.plans.volume import breakdowns, extracts
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import Claim, Response, write_claims, write_responses

MONEY_TYPE = "decimal(28,2)"
CLIENT_PRODUCT_SCHEMA = "client string, product string"
A = ("A", "Dental")
dental = partial(Claim, *A)
day = date.fromisoformat


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on claims and checks its schema and (optionally filtered) rows."""

    def assert_job_output(
        job, claims, expected_schema, expected_rows, where="true", **extra_rows
    ):
        result_df = job(spark, write_claims(tmp_path, claims, **extra_rows))
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(expected_schema).simpleString()
        )
        assert_same_rows(result_df.where(where), expected_rows)

    return assert_job_output


def test_alerts_as_loaded(check):
    check(
        reliability.alerts_as_loaded,
        [
            *(Claim(client, None, "2024-05-10", 300) for client in "ABCD"),
            *(Claim(client, None, "2024-06-10", 100) for client in "ABC"),
            Claim("A", None, "2024-06-11", 100, loaded="2024-06-20T23:59:59"),
            Claim("B", None, "2024-06-11", 100, loaded="2024-06-21T00:00"),
            Claim("D", None, "2024-06-11", 400, loaded="2024-06-21T00:00"),
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, verdict string, known_charges {MONEY_TYPE}, final_charges {MONEY_TYPE},"
        "known_change double, final_change double",
        [
            ("B", None, "withdrawn", 100, 200, -0.5, 0.0),
            ("C", None, "confirmed", 100, 100, -0.5, -0.5),
            ("D", None, "missed", None, 400, None, 1.0),
        ],
    )


def test_alert_episodes(check):
    # On day d of June the change is 100 * 30 / d / 300 - 1: 0.25 on the 8th, -2/7 on the 14th.
    check(
        history.alert_episodes,
        [dental("2024-05-10", 300), dental("2024-06-01", 100)],
        f"{CLIENT_PRODUCT_SCHEMA}, first_date date, last_date date, direction string, run_days int,"
        "peak_change double, ongoing boolean",
        [
            (*A, day("2024-06-01"), day("2024-06-08"), "up", 8, 9.0, False),
            (*A, day("2024-06-14"), day("2024-06-20"), "down", 7, -0.5, True),
        ],
    )


def test_weekly_alerts(check):
    amounts = {
        "05-06": 0,
        "05-13": 100,
        "05-27": 125,
        "06-03": 156,
        "06-16": 117,
        "06-17": 1,
    }
    check(
        reports.weekly_alerts,
        [dental(f"2024-{month_day}", amount) for month_day, amount in amounts.items()],
        f"client string, product_group string, week_id int, week_prev int, charges {MONEY_TYPE},"
        f"charges_prev {MONEY_TYPE}, charges_change double",
        [
            (*A, 202420, 202419, 100, 0, math.inf),
            (*A, 202422, 202420, 125, 100, 0.25),
            (*A, 202424, 202423, 117, 156, -0.25),
        ],
    )


def test_silent_and_new_pairs(check):
    days = {
        "A": "02-20 02-21 05-31 06-21",
        "B": "02-20 06-01 06-20",
        "C": "05-31 06-01",
    }
    check(
        reliability.silent_and_new_pairs,
        [
            Claim(client, None, f"2024-{month_day}", 10)
            for client in days
            for month_day in days[client].split()
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, kind string, first_day date, last_day date, idle_days int, claims bigint,"
        f"charges {MONEY_TYPE}",
        [
            ("A", None, "silent", day("2024-02-21"), day("2024-05-31"), 20, 1, 10),
            ("B", None, "new", day("2024-06-01"), day("2024-06-20"), 0, 2, 20),
        ],
    )


def test_projection_backtest(check):
    check(
        reliability.projection_backtest,
        [
            dental(claim_date, 100)
            for claim_date in ("2022-12-31", "2024-04-10", "2024-04-30", "2024-06-01")
        ],
        "product_group string, cutoff_day int, cases bigint, abs_error double, bias double",
        [
            ("Dental", 9, 1, 1.0, -1.0),
            ("Dental", 10, 1, 0.5, 0.5),
            ("Dental", 20, 1, 0.25, -0.25),
        ],
        where="cutoff_day IN (9, 10, 20, 29)",
    )


def test_threshold_sweep(check):
    # As of April 20 the projected increase is 50%; the actual increase at month end is 25%.
    check(
        reliability.threshold_sweep,
        [
            dental("2024-03-31", 100),
            dental("2024-04-20", 100),
            dental("2024-04-21", 25),
        ],
        "threshold_pct int, flagged bigint, confirmed bigint, missed bigint,"
        "precision_rate double, recall_rate double",
        [(50, 1, 1, 0, 1.0, 1.0), (55, 0, 0, 1, None, 0.0)],
        where="threshold_pct IN (50, 55)",
    )


def test_volume_funnel(check):
    check(
        completeness.volume_funnel,
        [
            dental("2024-06-10", 1, keys={"dimproviderkey": 99}),
            dental("2024-06-10", 2, eligibility="eligible"),
            dental("2024-02-20", 4),
            dental("2024-02-21", 8),
            Claim("B", None, "2024-06-01", 16, count=None),
            dental("2024-06-20", 32),
        ],
        f"stage_no int, stage string, fact_rows bigint, claims bigint, charges {MONEY_TYPE}",
        [
            (1, "raw", 6, 5, 63),
            (2, "joined", 5, 4, 62),
            (3, "eligible", 4, 3, 60),
            (4, "window", 3, 2, 56),
            (5, "running_month", 2, 1, 48),
            (6, "flagged", 1, 1, 32),
        ],
    )


def test_volume_rollup(check):
    check(
        breakdowns.volume_rollup,
        [
            Claim(None, None, "2024-06-20", 5),
            Claim("A", None, "2024-06-01", None, count=3),
        ],
        "depth int, month_id int, product_group string, product string, client string,"
        f"fact_rows bigint, claims bigint, charges {MONEY_TYPE}",
        [
            (0, None, None, None, None, 2, 4, 5),
            (1, 202406, None, None, None, 2, 4, 5),
            (2, 202406, "Group Health", None, None, 2, 4, 5),
            (3, 202406, "Group Health", None, None, 2, 4, 5),
            (4, 202406, "Group Health", None, None, 1, 1, 5),
            (4, 202406, "Group Health", None, "A", 1, 3, 0),
        ],
    )


def test_repeat_inflation(check):
    check(
        repeats.repeat_inflation,
        [
            dental("2024-05-10", 70, key=7),
            *[dental("2024-06-10", 80, key=7)] * 2,
            dental("2024-06-11", 5, key=8, keys={"dimproviderkey": 2}),
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, month_id int, reported_rows bigint, clean_rows bigint, reported_charges {MONEY_TYPE},"
        f"clean_charges {MONEY_TYPE}, excess_charges {MONEY_TYPE}",
        [(*A, 202405, 1, 0, 70, 0, 70), (*A, 202406, 4, 2, 170, 85, 85)],
        dim_provider=[(2, "listed twice")],
    )


def test_resubmitted_claims(check):
    days = {5: "01-01", 3: "01-01", 1: "01-08", 9: "01-16"}
    check(
        repeats.resubmitted_claims,
        [
            *(
                dental(f"2024-{month_day}", 10, key=key)
                for key, month_day in days.items()
            ),
            dental("2024-01-02", "10.01", key=11),
            *(dental("2024-01-02", 0, key=key) for key in (12, 13)),
        ],
        "claimkey bigint, previous_claimkey bigint, dimclientkey bigint, day date, gap_days int,"
        "cmallowed decimal(18,2)",
        [(5, 3, 1, day("2024-01-01"), 0, 10), (1, 5, 1, day("2024-01-08"), 7, 10)],
    )


def test_late_arrival_triangle(check):
    loads = {"01-09T23:59": 1, "01-10T00:00": 2, "01-10T23:59": None, "02-01T00:00": 4}
    check(
        completeness.late_arrival_triangle,
        [
            dental("2024-01-10", amount, loaded=f"2024-{load_time}")
            for load_time, amount in loads.items()
        ],
        f"month_id int, lag_days int, fact_rows bigint, charges {MONEY_TYPE}, cumulative_rows bigint,"
        f"cumulative_charges {MONEY_TYPE}, completeness double",
        [
            (202401, -1, 1, 1, 1, 1, 0.25),
            (202401, 0, 2, 2, 3, 3, 0.75),
            (202401, 22, 1, 4, 4, 7, 1.0),
        ],
    )


def test_unloaded_volume_estimate(check):
    # Historical load completeness is 0% on the claim date, 25% after one day and 50% after two.
    load_times = [
        "02-21T00:00",
        "02-22T23:59",
        "02-23T00:00",
        "06-20T23:59",
        "06-21T00:00",
    ]
    check(
        completeness.unloaded_volume_estimate,
        [
            *(
                dental("2024-02-20", 1, loaded=f"2024-{load_time}")
                for load_time in load_times
            ),
            dental("2024-06-18", 100),
            dental("2024-06-19", 10),
            dental("2024-06-20", 1),
            dental("2024-06-20", 1000, loaded="2024-06-21T00:00"),
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, month_id int, claims bigint, charges {MONEY_TYPE}, claims_expected double,"
        "charges_expected double",
        [(*A, 202406, 3, 111, 7.0, 241.0)],
    )


def test_dimension_key_audit(check):
    amounts = {None: 1, 99: 2, 2: 4, 1: 8}
    check(
        keys.dimension_key_audit,
        [
            dental("2024-01-01", amount, keys={"dimproviderkey": key})
            for key, amount in amounts.items()
        ],
        "dimension string, dim_rows bigint, repeated_keys bigint, unused_keys bigint,"
        "null_key_facts bigint, orphan_facts bigint, multiplied_facts bigint,"
        f"lost_charges {MONEY_TYPE}",
        [("dim_provider", 22, 1, 18, 1, 1, 1, 3), ("dim_product", 1, 0, 0, 0, 0, 0, 0)],
        where="dimension LIKE 'dim_pro%'",
        dim_provider=[(2, "again"), (2, "and again")],
    )


def test_weekday_outliers(check):
    # Client C has 10 claims on four of the previous eight Thursdays, so the median and spread are both 5.
    thursdays = ["04-18", "04-25", "05-02", "05-09", "05-16"]
    check(
        daily.weekday_outliers,
        [
            *(
                Claim("C", None, f"2024-{month_day}", 1, count=10)
                for month_day in thursdays
            ),
            *(
                Claim(client, None, "2024-06-20", 1, count)
                for client, count in zip("ABC", (5, 4, 30))
            ),
        ],
        "client string, day date, claims bigint, baseline double, spread double, score double",
        [
            ("A", day("2024-06-20"), 5, 0.0, 0.0, 5.0),
            ("C", day("2024-06-20"), 30, 5.0, 5.0, 5.0),
        ],
        where="day >= '2024-06-20'",
    )


def test_rolling_daily_volume(check):
    amounts = {"01": 1, "07": 2, "08": 4, "28": 8, "29": 16}
    check(
        daily.rolling_daily_volume,
        [
            dental(f"2024-01-{day_of_month}", amount)
            for day_of_month, amount in amounts.items()
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, day date, claims_7d bigint, charges_7d {MONEY_TYPE}, claims_28d bigint,"
        f"charges_28d {MONEY_TYPE}, active_days_28d int",
        [
            (*A, day("2024-01-01"), 1, 1, 1, 1, 1),
            (*A, day("2024-01-07"), 2, 3, 2, 3, 2),
            (*A, day("2024-01-08"), 2, 6, 3, 7, 3),
            (*A, day("2024-01-28"), 1, 8, 4, 15, 4),
            (*A, day("2024-01-29"), 2, 24, 4, 30, 4),
        ],
    )


def test_smoothed_daily_volume(check):
    check(
        daily.smoothed_daily_volume,
        [
            dental("2024-02-20", 1),
            dental("2024-06-18", 1, 10),
            dental("2024-06-20", 1, 19),
        ],
        "client string, day date, claims bigint, expected double, smoothed double",
        [
            ("A", day("2024-06-18"), 10, None, 10.0),
            ("A", day("2024-06-19"), 0, 10.0, 9.0),
            ("A", day("2024-06-20"), 19, 9.0, 10.0),
        ],
    )


def test_same_period_comparison(check):
    after_cutoff = dict.fromkeys(["2024-06-21", "2024-05-21", "2023-06-21"], 1)
    amounts = {"2024-06-20": 30, "2024-05-20": 20, **after_cutoff}
    check(
        running_month.same_period_comparison,
        [
            *(dental(*claim) for claim in amounts.items()),
            Claim("B", None, "2023-06-01", 9),
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, charges {MONEY_TYPE}, charges_last_month {MONEY_TYPE}, charges_last_year {MONEY_TYPE},"
        "month_change double, year_change double",
        [(*A, 30, 20, 0, 0.5, math.inf), ("B", None, 0, 0, 9, None, -1.0)],
    )


def test_weekday_weighted_projection(check):
    # Only Saturdays have a nonzero weight. June has five, three of them by the 20th.
    check(
        running_month.weekday_weighted_projection,
        [
            *(
                dental(claim_date, 30)
                for claim_date in ("2024-03-08", "2024-03-09", "2024-06-20")
            ),
            Claim("A", "Workers Comp", "2024-06-01", 30),
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, product_group string, charges {MONEY_TYPE}, factor double, charges_projected double",
        [(*A, "Dental", 30, 5 / 3, 50.0), ("A", "Workers Comp", "WC", 30, 1.5, 45.0)],
    )


def test_calendar_month_volume(check):
    check(
        breakdowns.calendar_month_volume,
        [
            dental(claim_date, 7)
            for claim_date in ("2022-12-31", "2023-05-31", "2024-04-01", "2024-06-01")
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, month_id int, observed boolean, claims bigint, charges {MONEY_TYPE},"
        f"charges_prev {MONEY_TYPE}, charges_year_ago {MONEY_TYPE}",
        [
            (*A, 202305, True, 1, 7, None, None),
            (*A, 202404, True, 1, 7, 0, None),
            (*A, 202405, False, 0, 0, 7, 7),
        ],
        where="month_id NOT BETWEEN 202306 AND 202403",
    )


def test_collated_monthly_volume(check):
    check(
        breakdowns.collated_monthly_volume,
        [
            Claim(client, None, "2024-06-01", 2, 1, "ELIGIBLE ")
            for client in ("É", "é  ", " é", "e")
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, month_id int, claims bigint, charges {MONEY_TYPE}, spellings bigint",
        [
            ("é", None, 202406, 2, 4, 2),
            (" é", None, 202406, 1, 2, 1),
            ("e", None, 202406, 1, 2, 1),
        ],
    )


def test_monthly_eligibility_rates(check):
    labels = ["Eligible", "eligible", "Eligible ", None]
    check(
        breakdowns.monthly_eligibility_rates,
        [
            *(dental("2024-02-21", 3, 1, label) for label in labels),
            dental("2024-06-20", 3),
        ],
        f"{CLIENT_PRODUCT_SCHEMA}, month_id int, fact_rows bigint, eligible_rows bigint, excluded_charges {MONEY_TYPE},"
        "eligible_rate double, rate_prev double",
        [(*A, 202402, 4, 1, 9, 0.25, None), (*A, 202406, 1, 1, 0, 1.0, 0.25)],
    )


def test_top_clients_by_group(check):
    amounts = {"a": 10, "B": 10, "C": 10, "D": 10, None: 10, "Z": 50}
    check(
        breakdowns.top_clients_by_group,
        [
            Claim(client, "Dental", "2023-01-01", amount)
            for client, amount in amounts.items()
        ],
        f"month_id int, product_group string, place int, client string, charges {MONEY_TYPE},"
        "share double",
        [
            (202301, "Dental", 1, "Z", 50, 0.5),
            (202301, "Dental", 2, None, 10, 0.1),
            (202301, "Dental", 3, "B", 10, 0.1),
            (202301, "Dental", 4, "C", 10, 0.1),
            (202301, "Dental", 5, "D", 10, 0.1),
        ],
    )


def test_claim_mix_shift(check):
    claims = [
        ("04-30", 9, 1),
        ("05-01", 1, 1),
        ("05-31", 3, 2),
        ("06-20", 5, 2),
        ("06-21", 9, 1),
    ]
    check(
        breakdowns.claim_mix_shift,
        [
            dental(f"2024-{month_day}", amount, keys={"dimnetworkkey": key})
            for month_day, amount, key in claims
        ],
        f"product_group string, attribute string, label string, charges_prev {MONEY_TYPE},"
        f"charges {MONEY_TYPE}, share_prev double, share double",
        [
            ("Dental", "network", "code 1", 1, 0, 0.25, 0.0),
            ("Dental", "network", "code 2", 3, 5, 0.75, 1.0),
        ],
        where="attribute = 'network'",
    )


def test_heavy_providers(check):
    provider_keys = [1] * 992 + [2] * 5 + [3] * 3
    check(
        approx_heavy_providers,
        [
            dental("2024-01-01", 1, keys={"dimproviderkey": key})
            for key in provider_keys
        ],
        "product_group string, dimproviderkey bigint, provider_rows bigint, group_rows bigint",
        [("Dental", 1, 992, 1000), ("Dental", 2, 5, 1000)],
    )


def test_claims_mart(check):
    date_fields = day("2023-01-01"), 202252, 202301
    check(
        extracts.claims_mart,
        [
            Claim(
                "A",
                "Vision",
                "2023-01-01",
                None,
                2,
                "Pending",
                keys={"dimproviderkey": 2},
            ),
            dental("2023-01-01", 5, keys={"dimproviderkey": None}),
        ],
        f"claimkey bigint, {CLIENT_PRODUCT_SCHEMA}, product_group string, segment string, eligibility string,"
        "day date, week_id int, month_id int, claim_count bigint, allowed_amount decimal(18,2)",
        [(1, "A", "Vision", "Group Health", None, "Pending", *date_fields, 2, None)]
        * 2,
        dim_provider=[(2, "listed twice")],
    )


def test_page_lookup(spark, tmp_path):
    responses = [
        Response(
            "a", "newer", fetched="2024-06-02", content_type="application/XHTML+xml"
        ),
        Response("a", "older", fetched="2024-06-01"),
        Response("b", "good", fetched="2024-06-01"),
        Response("b", "same second", fetched="2024-06-01", content_type="text/xml"),
        Response("c", "cut short", error="timeout"),
    ]
    result_df = page_lookup(spark, write_responses(tmp_path, responses))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        "string",
        "bigint",
    ]
    assert sorted(rows(result_df)) == [
        ("a", 1, "ok", "newer", 2),
        ("b", 4, "bad_response", None, 2),
        ("c", 5, "fetch_error", None, 1),
    ]
