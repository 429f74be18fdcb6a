"""Tests for page fetching, using stubbed HTTP responses instead of the network."""

import io
import time
from dataclasses import replace
from datetime import date, timedelta
from email.message import Message
from urllib.error import URLError
from urllib.response import addinfourl

import pytest

from swingwatch.plans.pages.fetching import fetch_pages
from swingwatch.plans.pages.stages import top_scores
from swingwatch.sources.http import HttpFetcher, RateLimitedOpener
from swingwatch.sources.schemas import RESPONSES_TABLE
from swingwatch.sources.tables import read_table
from tests.support.compare import collect_by_key, rows
from tests.support.tables import (
    LISTS_BASE_URL,
    STATS_BASE_URL,
    make_list_page,
    make_stats_page,
    write_responses,
)

HTML_HEADERS = {"Content-Type": "text/html"}


def make_stub_fetcher(responses: dict[str, tuple | list[tuple]]) -> HttpFetcher:
    """Build a fetcher that serves a (status, headers, body) tuple per URL, or a list of them in order."""

    class StubOpener:
        def open(self, url, timeout):
            if url not in responses:
                raise URLError("no such host")
            response = responses[url]
            status, header_fields, body = (
                response.pop(0) if isinstance(response, list) else response
            )
            headers = Message()
            for name, value in header_fields.items():
                headers[name] = value
            return addinfourl(io.BytesIO(body), headers, url, status)

    return HttpFetcher(tasks=2, pause_seconds=0, opener=StubOpener)


def make_requests_df(spark, *urls):
    request_rows = [(100 * index, url, url) for index, url in enumerate(urls)]
    return spark.createDataFrame(
        request_rows, "response_id long, url string, address string"
    )


def test_fetcher_returns_a_row_for_every_outcome(spark):
    fetcher = make_stub_fetcher(
        {
            STATS_BASE_URL + "%C3%89%20L?x=%25": (200, HTML_HEADERS, "é".encode()),
            STATS_BASE_URL + "moved": (301, {"Location": "/new%20home?x=1"}, b""),
            STATS_BASE_URL
            + "new%20home?x=1": (
                200,
                {"Content-Type": "text/html; charset=koi8-r"},
                b"\xd1",
            ),
            STATS_BASE_URL
            + "gone": (404, {"Content-Type": "text/html; charset=unheard-of"}, b"\xe9"),
        }
    )
    requests_df = make_requests_df(
        spark,
        *(STATS_BASE_URL + name for name in ("É L?x=%25", "moved", "gone", "down")),
    )
    assert collect_by_key(
        fetcher(requests_df), "url", "status_code", "body", "redirect_url", "error"
    ) == {
        STATS_BASE_URL + "É L?x=%25": (200, "é", None, None),
        STATS_BASE_URL + "moved": (301, None, STATS_BASE_URL + "new home?x=1", None),
        STATS_BASE_URL + "new home?x=1": (200, "я", None, None),
        STATS_BASE_URL + "gone": (404, "é", None, None),
        STATS_BASE_URL + "down": (None, None, None, "<urlopen error no such host>"),
    }


def test_redirect_loop_stops_at_hop_limit(spark):
    fetcher = make_stub_fetcher(
        {STATS_BASE_URL + "loop": (302, {"Location": "loop"}, b"")}
    )
    ids = rows(fetcher(make_requests_df(spark, STATS_BASE_URL + "loop")), "response_id")
    assert sorted(ids) == [(hop,) for hop in range(31)]


def test_fetcher_rejects_non_http_urls(spark, tmp_path):
    (tmp_path / "private").write_text("not for the log")
    fetched_df = HttpFetcher(attempts=1)(
        make_requests_df(spark, f"file://{tmp_path}/private")
    )
    ((body, error),) = rows(fetched_df, "body", "error")
    assert body is None and "unknown url type" in error


def test_interrupted_fetch_resumes_with_remaining_urls(spark, tmp_path):
    source = write_responses(
        tmp_path / "log", [make_list_page("old", "Dropped", id=500)]
    )
    stub_fetcher = make_stub_fetcher(
        {
            LISTS_BASE_URL + "old": (200, HTML_HEADERS, b"<li>Ada</li><li>Carl</li>"),
            LISTS_BASE_URL + "new": (200, HTML_HEADERS, b"<li>Ada</li><li>Emmy</li>"),
            STATS_BASE_URL + "Ada": (200, HTML_HEADERS, b"<a href=latest-60>7</a>"),
        }
    )
    requested_batches = []

    def fail_on_third_batch(batch_df):
        requested_batches.append(sorted(url for (url,) in rows(batch_df, "url")))
        if len(requested_batches) == 3:
            raise InterruptedError
        return stub_fetcher(batch_df)

    options = {
        "new_lists": [LISTS_BASE_URL + "new"],
        "requests_per_batch": 2,
        "fetcher": fail_on_third_batch,
    }
    with pytest.raises(InterruptedError):
        fetch_pages(spark, source, output=tmp_path / "out", **options)
    fetched_df = fetch_pages(spark, source, output=tmp_path / "out", **options)
    urls_by_id = collect_by_key(fetched_df, "response_id", "url")

    list_urls = [LISTS_BASE_URL + "new", LISTS_BASE_URL + "old"]
    first_stats_urls = [STATS_BASE_URL + "Ada", STATS_BASE_URL + "Carl"]
    assert requested_batches == [
        list_urls,
        first_stats_urls,
        [STATS_BASE_URL + "Emmy"],
        [STATS_BASE_URL + "Emmy"],
    ]
    assert sorted(urls_by_id.values()) == [
        *list_urls,
        *first_stats_urls,
        STATS_BASE_URL + "Emmy",
    ]
    assert min(urls_by_id) > 500


def test_each_run_appends_to_fetch_log_and_updates_ranking(spark, tmp_path):
    def fetch_and_rank(run_date, views, **options):
        pages = {
            LISTS_BASE_URL + "a": "<li>A+ 1%?",
            STATS_BASE_URL + "A%2B%201%25%3F": f"<a href=latest-60>{views}",
        }
        fetcher = make_stub_fetcher(
            {url: (200, HTML_HEADERS, body.encode()) for url, body in pages.items()}
        )
        fetch_pages(
            spark,
            tmp_path,
            output=tmp_path,
            run_date=run_date,
            fetcher=fetcher,
            **options,
        )
        return rows(top_scores(spark, tmp_path))

    assert fetch_and_rank(date(2024, 7, 1), 5, new_lists=[LISTS_BASE_URL + "a"]) == [
        (1, "A+ 1%?", 5)
    ]
    assert fetch_and_rank(date(2024, 7, 2), 8) == [(1, "A+ 1%?", 8)]
    assert read_table(spark, tmp_path, RESPONSES_TABLE).count() == 4


def test_max_age_days_skips_fresh_pages(spark, tmp_path):
    existing_responses = [
        make_list_page("a", "fresh", "stale", "busy", "unknown"),
        make_stats_page("fresh", 1),
        make_stats_page("stale", 1, fetched="2024-01-01"),
        make_stats_page("busy", 1, status=503),
    ]
    source = write_responses(tmp_path, existing_responses)
    fetched_df = fetch_pages(
        spark, source, max_age_days=60, fetcher=make_stub_fetcher({})
    )
    names = [url.removeprefix(STATS_BASE_URL) for (url,) in rows(fetched_df, "url")]
    assert sorted(names) == ["busy", "stale", "unknown"]


def test_fetcher_retries_transient_failures_and_skips_non_html_bodies(spark):
    unavailable = (503, {}, b"")
    success = (200, HTML_HEADERS, b"page")
    responses = {
        "recovers": [unavailable, (429, {}, b""), success],
        "down": [unavailable, unavailable, unavailable, success],
        "missing": [(404, {}, b""), success],
        "film": (200, {"Content-Type": "video/mp4"}, b"very long"),
    }
    fetched_df = make_stub_fetcher(responses)(make_requests_df(spark, *responses))
    assert collect_by_key(fetched_df, "url", "status_code", "body") == {
        "recovers": (200, "page"),
        "down": (503, None),
        "missing": (404, None),
        "film": (200, None),
    }


def test_fetches_stats_for_names_on_redirected_list_page(spark, tmp_path):
    redirect_url = "https://elsewhere.example.org/names"
    fetcher = make_stub_fetcher(
        {
            LISTS_BASE_URL + "a": (301, {"Location": redirect_url}, b""),
            redirect_url: (200, HTML_HEADERS, b"<li>Ada</li>"),
        }
    )
    fetched_df = fetch_pages(
        spark,
        tmp_path,
        output=tmp_path,
        new_lists=[LISTS_BASE_URL + "a"],
        fetcher=fetcher,
    )
    assert sorted(rows(fetched_df, "url")) == [
        (redirect_url,),
        (LISTS_BASE_URL + "a",),
        (STATS_BASE_URL + "Ada",),
    ]


def test_rate_limit_applies_per_host(monkeypatch):
    urls = [
        STATS_BASE_URL + "a",
        STATS_BASE_URL + "b",
        LISTS_BASE_URL + "a",
        STATS_BASE_URL.upper(),
        LISTS_BASE_URL + "b",
    ]
    delays = []
    opener = RateLimitedOpener(
        make_stub_fetcher(dict.fromkeys(urls, (200, HTML_HEADERS, b""))).opener(), 2
    )
    monkeypatch.setattr(time, "sleep", delays.append)
    for url in urls:
        opener.open(url, timeout=1)
    assert list(map(round, delays)) == [0, 2, 0, 4, 2]


def test_redirects_respect_host_rate_limit(spark):
    fetcher = replace(
        make_stub_fetcher({STATS_BASE_URL + "loop": (302, {"Location": "loop"}, b"")}),
        host_rate=40,
    )
    timestamps = [
        ts
        for (ts,) in rows(
            fetcher(make_requests_df(spark, STATS_BASE_URL + "loop")), "fetched_at"
        )
    ]
    # Each of the two tasks is limited to 20 requests per second, and the last of 31 requests follows slot 30.
    assert max(timestamps) - min(timestamps) >= timedelta(seconds=29 / 20)
