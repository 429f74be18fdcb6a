import pytest

from swingwatch.catalog import all_jobs
from swingwatch.plans.pages import extraction, links, ranking, stages
from swingwatch.plans.pages.fetch_log import SiteConfig
from swingwatch.sources.stored import read_part
from tests.support.compare import assert_same_rows, collect_by_key, rows
from tests.support.plain_pages import PlainLog
from tests.support.tables import (
    STATS_BASE_URL,
    Response,
    make_list_page,
    make_stats_page,
    write_responses,
)

JOBS = all_jobs()
EXACT_MATCH_JOBS = sorted(
    name for name in JOBS if hasattr(PlainLog, name) and name != "link_popularity"
)
CORE_JOBS = [
    "html_list_items",
    "html_anchors",
    "lookup_errors",
    "full_ranking",
    "popularity_ranking",
]


@pytest.mark.parametrize("name", EXACT_MATCH_JOBS)
def test_matches_python_reference_on_edge_cases(spark, awkward, name):
    expected = list(getattr(PlainLog(awkward), name)())
    assert expected
    assert_same_rows(JOBS[name](spark, awkward), expected)


@pytest.mark.parametrize("name", CORE_JOBS)
def test_matches_python_reference_on_sample_data(spark, sample, name):
    assert_same_rows(JOBS[name](spark, sample), getattr(PlainLog(sample), name)())


def test_link_popularity_matches_reference_within_tolerance(spark, awkward):
    actual = sorted(rows(links.link_popularity(spark, awkward)))
    expected = sorted(PlainLog(awkward).link_popularity())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.001
    )


def test_failed_lookups_report_first_failure_reason(spark, tmp_path):
    pages = [
        make_stats_page("good", "1,234"),
        make_stats_page("failed later", 5),
        make_stats_page("failed later", 6, error="reset"),
        make_stats_page("not found", 5, status=404),
        Response(
            STATS_BASE_URL + "first is bad",
            "<a href=latest-60>n/a</a><a href=latest-60>9</a>",
        ),
        Response(STATS_BASE_URL + "bare anchor", "<a href=latest-60>9</a><a name=x>"),
        Response(STATS_BASE_URL + "other case", "<a href=LATEST-60>9</a>"),
        Response(STATS_BASE_URL + "no body", None),
    ]
    names = [page.url.removeprefix(STATS_BASE_URL) for page in pages]
    source = write_responses(
        tmp_path, [make_list_page("a", "never fetched", *names), *pages]
    )
    assert collect_by_key(
        ranking.entity_hits(spark, source), "name", "status", "hits"
    ) == {
        "good": ("ok", 1234),
        "never fetched": ("fetch_error", None),
        "failed later": ("fetch_error", None),
        "not found": ("bad_response", None),
        "first is bad": ("parse_error", None),
        "bare anchor": ("missing_href", None),
        "other case": ("no_link", None),
        "no body": ("no_link", None),
    }
    lenient_df = ranking.entity_hits(spark, source, sites=SiteConfig(strict_href=False))
    assert collect_by_key(lenient_df, "name", "hits")["bare anchor"] == 9


def test_rerun_overwrites_report_and_error_log(spark, tmp_path):
    def run_ranking(*responses):
        source = write_responses(tmp_path / str(len(responses)), list(responses))
        ranking.popularity_ranking(spark, source, output=tmp_path / "out")
        report_df = read_part(spark, tmp_path / "out", "report")
        errors_df = read_part(spark, tmp_path / "out", "errors")
        return [line for (line,) in rows(report_df)], rows(errors_df, "name", "status")

    stats_pages = make_stats_page("Ada", "5,000"), make_stats_page("Emmy", 5000)
    report, errors = run_ranking(
        make_list_page("a", "Ada", "Emmy", "Carl"), *stats_pages
    )
    assert report == [
        "Emmy with 5000 pageviews",
        "Ada with 5000 pageviews",
        "Carl with -1 pageviews",
        "No page views were found for 1 of the listed names.",
    ]
    assert errors == [("Carl", "fetch_error")]
    assert run_ranking(make_list_page("a")) == (
        ["No page views were found for 0 of the listed names."],
        [],
    )


def test_ranking_raises_without_accepted_list_page(spark, tmp_path):
    source = write_responses(
        tmp_path, [make_list_page("a", "Ada"), make_list_page("a", "Ada", status=503)]
    )
    with pytest.raises(ranking.NoListPageError):
        ranking.popularity_ranking(spark, source, output=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_extraction_handles_truncated_utf8(spark):
    # Synthetic input: the body ends after the first byte of a two-byte UTF-8 character.
    page_df = spark.sql("SELECT concat('<li>Ad', string(X'C3')) AS body")
    assert rows(extraction.list_items(page_df)) == [(0, "Ad\ufffd")]


def test_supports_custom_site_config(spark, tmp_path):
    site_config = SiteConfig(
        "https://example.com/people", "https://example.com/{}/views", marker="month"
    )
    responses = [
        Response("https://example.com/people.htm", "<li>Ada L"),
        Response(
            "https://example.com/Ada L/views",
            "<a href=latest-60>1</a><a href=month>2</a>",
        ),
    ]
    top_scores_df = stages.top_scores(
        spark, write_responses(tmp_path, responses), sites=site_config
    )
    assert rows(top_scores_df) == [(1, "Ada L", 2)]


def test_ordered_scores_returns_sorted_rows(spark, awkward):
    assert (
        rows(stages.ordered_scores(spark, awkward))
        == PlainLog(awkward).ordered_scores()
    )
