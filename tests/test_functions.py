import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from swingwatch import run_dates
from swingwatch.functions import dates, measures, products, responses, text
from tests.support.compare import rows, settings
from tests.support.tables import parse_utc


def assert_expression_cases(spark, schema, expression, cases):
    """Check the expression against each case, given as a tuple of (*inputs, expected)."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert rows(input_df.select(expression)) == [case[-1:] for case in cases]


def test_run_rate_factor_includes_current_day_and_handles_leap_years(spark):
    cases = [
        (date(2024, 1, 1), 31.0),
        (date(2024, 2, 10), 2.9),
        (date(2023, 2, 10), 2.8),
        (date(2024, 2, 29), 1.0),
        (None, None),
    ]
    assert_expression_cases(spark, "day date", dates.run_rate_factor("day"), cases)


def test_trailing_window_bounds_are_inclusive(spark):
    cases = [
        (date(2024, 2, 15), False),
        (date(2024, 2, 16), True),
        (date(2024, 6, 15), True),
        (date(2024, 6, 16), False),
    ]
    assert_expression_cases(
        spark, "day date", dates.in_trailing_window("day", date(2024, 6, 15)), cases
    )


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
def test_dates_and_hour_buckets_use_utc_in_any_session_time_zone(spark, zone):
    late_night = parse_utc("2024-06-30T23:45")
    pre_epoch = parse_utc("1969-12-31T23:59:59.5")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        date_cases = [(late_night, date(2024, 6, 30)), (pre_epoch, date(1969, 12, 31))]
        assert_expression_cases(spark, "at timestamp", dates.utc_date("at"), date_cases)
        hour_cases = [
            (late_night, parse_utc("2024-06-30T23:00")),
            (pre_epoch, parse_utc("1969-12-31T23:00")),
        ]
        assert_expression_cases(
            spark, "at timestamp", dates.time_bucket_start("at", dates.HOUR), hour_cases
        )


def test_run_dates_handle_year_boundaries_and_short_months():
    assert run_dates.month_start(date(2024, 1, 15), -1) == date(2023, 12, 1)
    assert run_dates.add_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert run_dates.add_months(date(2024, 2, 29), -12) == date(2023, 2, 28)
    assert run_dates.last_week_end(date(2024, 6, 17)) == date(2024, 6, 16)
    assert run_dates.last_week_end(date(2024, 6, 16)) == date(2024, 6, 9)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_relative_change_handles_zeros_nulls_and_negatives(spark, ansi):
    cases = [
        (125, 100, 0.25),
        (0, 100, -1.0),
        (100, -100, -2.0),
        (1, 0, math.inf),
        (-1, 0, -math.inf),
        (0, 0, None),
        (None, 0, None),
        (1, None, None),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_cases(
            spark,
            "now int, before int",
            measures.relative_change("now", "before"),
            cases,
        )


def test_is_swing_includes_threshold_and_excludes_nan(spark):
    swing_cases = [(change, True) for change in (0.25, -0.25, math.inf, -math.inf)]
    non_swing_cases = [(change, False) for change in (0.2499999, 0.0, math.nan, None)]
    assert_expression_cases(
        spark,
        "change double",
        measures.is_swing("change"),
        swing_cases + non_swing_cases,
    )


def test_unknown_products_get_default_group_and_null_segment(spark):
    cases = [
        ("Claim Settlement (PPN)", ["Group Health", "Medical"]),
        ("Dental", ["Dental", "Dental"]),
        ("Workers Comp", ["WC", "WC"]),
        ("Workers Comp ", ["Group Health", None]),
        ("dental", ["Group Health", None]),
        (None, ["Group Health", None]),
    ]
    assert_expression_cases(
        spark,
        "product string",
        F.array(products.product_group(), products.segment()),
        cases,
    )


def test_split_lines_drops_empty_lines_before_stripping(spark):
    lines = " Ada\r\n\n\u00a0\x1f\n\u3000Emmy  N\u200b\t"
    assert_expression_cases(
        spark,
        "text string",
        text.split_lines("text"),
        [(lines, ["Ada", "", "Emmy  N\u200b"])],
    )
    assert_expression_cases(
        spark,
        "text string",
        text.split_lines("text", True),
        [(lines, ["Ada", "Emmy  N\u200b"])],
    )


def test_parse_count_accepts_only_64_bit_integers(spark):
    valid_cases = [("1,2,3", 123), ("+7", 7), ("\u00a012\n", 12), ("-0009", -9)]
    valid_cases += [(f"{limit:,}", limit) for limit in (2**63 - 1, -(2**63))]
    invalid_inputs = [
        "1.5",
        "1.",
        "",
        ",",
        "1_000",
        "1 000",
        "1e3",
        "٣",
        "\x007",
        "7L",
        f"{2**63}",
        None,
    ]
    assert_expression_cases(
        spark,
        "text string",
        text.parse_count("text"),
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_label_and_name_normalisation(spark):
    labels = [(" ÄB  ", " äb"), ("a\t", "a\t"), (None, None)]
    assert_expression_cases(
        spark, "label string", text.normalise_label("label"), labels
    )
    names = [("E\u0301mile   B", "\u00e9mile b"), ("𐐅", "𐐭"), ("", ""), (None, None)]
    assert_expression_cases(spark, "name string", text.normalise_name("name"), names)


def test_only_error_free_html_with_status_200_is_accepted(spark):
    cases = [
        (200, "TEXT/HTML; charset=utf-8", None, "ok"),
        (200, "application/xhtml+xml", None, "ok"),
        (200, "text/xml", None, "bad_response"),
        (200, None, None, "bad_response"),
        (206, "text/html", None, "bad_response"),
        (None, "text/html", None, "bad_response"),
        (200, "text/html", "", "fetch_error"),
    ]
    schema = "status_code int, content_type string, error string"
    assert_expression_cases(spark, schema, responses.fetch_outcome(), cases)


def test_url_host(spark):
    cases = [
        ("https://A.b:80/c://d", "a.b:80"),
        ("x://h?q", "h"),
        ("://", ""),
        ("none", None),
    ]
    assert_expression_cases(spark, "url string", responses.url_host("url"), cases)


def test_entity_names_round_trip_through_url_template_unescaped(spark):
    template = "https://𐐅/{}/views"
    url = responses.entity_url("name", template)
    assert_expression_cases(
        spark, "name string", url, [("a b%s?", "https://𐐅/a b%s?/views"), (None, None)]
    )
    assert_expression_cases(
        spark,
        "name string",
        responses.extract_entity_name(url, template),
        [("𐐅 x",) * 2, ("", "")],
    )
    match_cases = [("https://𐐅//views", True), ("https://𐐅/views", False)]
    assert_expression_cases(
        spark, "url string", responses.matches_template("url", template), match_cases
    )
    with pytest.raises(ValueError, match="exactly one"):
        responses.entity_url("name", "https://example.org/")
