"""Naive reference implementations of the page jobs, using the standard library HTML parser."""

import re
import unicodedata
from collections import Counter, defaultdict, namedtuple
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise

import numpy as np

from swingwatch.sources.schemas import RESPONSES_TABLE, SCHEMAS
from tests.support.tables import LISTS_BASE_URL, STATS_BASE_URL, read_rows, parse_utc

Stored = namedtuple("Stored", SCHEMAS[RESPONSES_TABLE].names)
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    @property
    def href(self) -> str | None:
        return (self.attributes["href"] or "") if "href" in self.attributes else None


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]
        self.elements = []
        self.pending = ""

    def end_text(self, *_):
        text, self.pending = self.pending, ""
        open_tags = {element.tag for element in self.path}
        if re.fullmatch("[ \t\n\f\r]+", text) and not open_tags & {"pre", "textarea"}:
            text = "\n" if "\n" in text else " "
        if not open_tags & {"script", "style"}:
            self.path[-1].children.append(text)

    handle_comment = handle_decl = handle_pi = unknown_decl = end_text

    def handle_data(self, data):
        self.pending += data

    def handle_startendtag(self, tag, attrs):
        self.end_text()
        self.elements.append(Element(tag, dict(attrs)))
        self.path[-1].children.append(self.elements[-1])

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.path.append(self.elements[-1])

    def handle_endtag(self, tag):
        self.end_text()
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass


@cache
def elements(body: str | None, tag: str) -> list[Element]:
    builder = TreeBuilder()
    builder.feed(body or "")
    builder.close()
    builder.end_text()
    return [element for element in builder.elements if element.tag == tag]


def extract_names(body: str | None) -> set[str]:
    return {
        line.strip()
        for item in elements(body, "li")
        for line in item.text.split("\n")
        if line
    }


def outcome(response: Stored | None) -> str:
    if response is None or response.error is not None:
        return "fetch_error"
    is_html = (
        response.status_code == 200 and "html" in (response.content_type or "").lower()
    )
    return "ok" if is_html else "bad_response"


def reading(response: Stored | None) -> tuple[str, int | None, str | None]:
    """Parse a statistics page into a (status, view count, unparseable text) tuple."""
    if outcome(response) != "ok":
        return outcome(response), None, None
    anchors = elements(response.body, "a")
    if any(anchor.href is None for anchor in anchors):
        return "missing_href", None, None
    texts = [
        anchor.text.replace(",", "") for anchor in anchors if "latest-60" in anchor.href
    ]
    if not texts:
        return "no_link", None, None
    match = re.fullmatch("[+-]?[0-9]+", texts[0].strip())
    if match and int(match[0]) in range(-(2**63), 2**63):
        return "ok", int(match[0]), None
    return "parse_error", None, texts[0]


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


class PlainLog:
    """Each public method returns the expected rows for the job with the same name."""

    def __init__(self, source_dir: str):
        responses = {Stored(*row) for row in read_rows(source_dir, RESPONSES_TABLE)}
        self._all = sorted(
            responses, key=lambda resp: (resp.fetched_at, resp.response_id)
        )
        self._history = defaultdict(list)
        for response in self._all:
            self._history[response.url].append(response)
        self._latest = {url: history[-1] for url, history in self._history.items()}
        self._pages = {
            url: resp.body
            for url, resp in self._latest.items()
            if outcome(resp) == "ok"
        }
        self._lists = {
            url: extract_names(body)
            for url, body in self._pages.items()
            if url.startswith(LISTS_BASE_URL)
        }
        self._names = set().union(*self._lists.values())
        self._readings = {
            name: reading(self._latest.get(STATS_BASE_URL + name))
            for name in self._names
        }

    def _ranked(self, names):
        counts = ((self._readings[name][1], name) for name in names)
        scores = sorted((-1 if hits is None else hits, name) for hits, name in counts)[
            ::-1
        ]
        return [(rank, name, hits) for rank, (hits, name) in enumerate(scores, start=1)]

    def _misses(self, names):
        return sum(hits == -1 for _, _, hits in self._ranked(names))

    def _links(self, urls):
        return {
            url: {anchor.href for anchor in elements(self._pages[url], "a")}
            & (urls - {url})
            for url in urls
        }

    def html_list_items(self):
        return [
            (resp.response_id, pos, item.text)
            for resp in self._all
            for pos, item in enumerate(elements(resp.body, "li"))
        ]

    def html_anchors(self):
        return [
            (
                resp.response_id,
                pos,
                anchor.href,
                anchor.text,
                "latest-60" in (anchor.href or ""),
            )
            for resp in self._all
            for pos, anchor in enumerate(elements(resp.body, "a"))
        ]

    def list_item_lines(self):
        return [
            (response_id, pos, line_pos, line.strip())
            for response_id, pos, text in self.html_list_items()
            for line_pos, line in enumerate(filter(None, text.split("\n")))
        ]

    def view_links(self):
        return [row[:4] for row in self.html_anchors() if row[4]]

    def first_view_links(self):
        return {
            row[0]: (row[0], *row[2:]) for row in reversed(self.view_links())
        }.values()

    def view_link_counts(self):
        def parse_count(text):
            match = re.fullmatch("[+-]?[0-9]+", text.replace(",", "").strip())
            return (
                int(match[0])
                if match and int(match[0]) in range(-(2**63), 2**63)
                else None
            )

        return [
            (resp_id, pos, text, parse_count(text))
            for resp_id, pos, _, text in self.view_links()
        ]

    def distinct_names(self):
        return Counter(name for names in self._lists.values() for name in names).items()

    def lookup_addresses(self):
        return [(name, STATS_BASE_URL + name) for name in self._names]

    def entity_hits(self):
        return [
            (name, STATS_BASE_URL + name, *parsed[:2])
            for name, parsed in self._readings.items()
        ]

    def name_scores(self):
        return [row[1:] for row in self._ranked(self._names)]

    ordered_scores = name_scores

    def miss_count(self):
        return [(len(self._names), self._misses(self._names))]

    def top_scores(self):
        return self._ranked(self._names)[:5]

    def full_ranking(self):
        return [(*row, row[2] == -1) for row in self._ranked(self._names)]

    def stream_popularity_ranking(self):
        return [(*row, self._misses(self._names)) for row in self.top_scores()]

    def popularity_ranking(self):
        return [
            (rank, name, hits, f"{name} with {hits} pageviews", misses)
            for rank, name, hits, misses in self.stream_popularity_ranking()
        ]

    def ranking_text(self):
        footer = f"No page views were found for {self._misses(self._names)} of the listed names."
        return enumerate(
            [*(row[3] for row in self.popularity_ranking()), footer], start=1
        )

    def top_names_per_list(self):
        return [
            (url, *row, len(names), self._misses(names))
            for url, names in self._lists.items()
            for row in self._ranked(names)[:5]
        ]

    def lookup_errors(self):
        def get_details(url):
            resp = self._latest.get(url)
            return (
                (resp.response_id, resp.status_code, resp.error)
                if resp
                else (None,) * 3
            )

        for url, resp in self._latest.items():
            if url.startswith(LISTS_BASE_URL) and outcome(resp) != "ok":
                yield "list", url, None, outcome(resp), *get_details(url), None
        for name, (status, _, bad_text) in self._readings.items():
            if status != "ok":
                yield "lookup", STATS_BASE_URL + name, name, status, *get_details(
                    STATS_BASE_URL + name
                ), bad_text

    def refetch_queue(self):
        list_urls = {url for url in self._latest if url.startswith(LISTS_BASE_URL)}
        for url in list_urls | {STATS_BASE_URL + name for name in self._names}:
            if url not in self._latest:
                yield url, "never", None, 0
                continue
            failures, latest = 0, self._latest[url]
            for response in self._history[url]:
                failures = 0 if outcome(response) == "ok" else failures + 1
            status = latest.status_code or 0
            if latest.error is not None or status == 429 or status >= 500:
                yield url, "retry", latest.fetched_at, failures
            elif latest.fetched_at < parse_utc("2024-05-02"):
                yield url, "stale", latest.fetched_at, failures

    def page_view_swings(self):
        for url, history in self._history.items():
            counts = [
                (resp, reading(resp)[1])
                for resp in history
                if url.startswith(STATS_BASE_URL)
            ]
            valid_counts = [
                (resp, hits) for resp, hits in counts if hits is not None and hits >= 0
            ]
            for (_, prev_hits), (resp, hits) in pairwise(valid_counts):
                change = hits / prev_hits - 1 if prev_hits else hits and float("inf")
                if abs(change) >= 0.25:
                    yield resp.response_id, url[
                        len(STATS_BASE_URL) :
                    ], resp.fetched_at, hits, prev_hits, change

    def list_membership_changes(self):
        for url, history in self._history.items():
            versions = [
                resp
                for resp in history
                if url.startswith(LISTS_BASE_URL) and outcome(resp) == "ok"
            ]
            for old, new in pairwise(versions):
                current_names = extract_names(new.body)
                for name in extract_names(old.body) ^ current_names:
                    change_type = "added" if name in current_names else "removed"
                    yield url, new.response_id, new.fetched_at, name, change_type

    def page_score_upsert(self):
        for url, history in self._history.items():
            if url.startswith(STATS_BASE_URL):
                valid = [resp for resp in history if reading(resp)[0] == "ok"]
                last_valid = (
                    (reading(valid[-1])[1], valid[-1].fetched_at)
                    if valid
                    else (None, None)
                )
                yield url, history[-1].response_id, *reading(history[-1])[
                    :2
                ], *last_valid

    def missed_name_matches(self):
        normalized = {
            name: re.sub(" +", " ", unicodedata.normalize("NFC", name).lower())
            for name in self._names
        }
        hits_by_name = {
            name: hits
            for name, (status, hits, _) in self._readings.items()
            if status == "ok"
        }
        for name in self._names - set(hits_by_name):
            candidates = [
                (int(normalized[name] != normalized[other]), -hits, other)
                for other, hits in hits_by_name.items()
                if normalized[name] == normalized[other]
                or is_one_edit_apart(normalized[name], normalized[other])
            ]
            distance, _, match = min(candidates, default=(None,) * 3)
            yield name, match, distance, hits_by_name.get(match)

    def redirected_entity_hits(self):
        redirects = {
            url: resp.redirect_url
            for url, resp in self._latest.items()
            if resp.error is None and resp.status_code in (301, 302, 303, 307, 308)
        }
        for name in self._names:
            url, hops = STATS_BASE_URL + name, 0
            while redirects.get(url) is not None and hops <= 30:
                url, hops = redirects[url], hops + 1
            if hops > 30:
                yield name, None, None, "too_many_redirects", None
            else:
                yield name, url, hops, *reading(self._latest.get(url))[:2]

    def list_crawl_depth(self):
        links = self._links(set(self._lists))
        nearest_seed = {}
        for seed in (url for url in self._lists if url.endswith("/index.html")):
            depth, frontier, visited = 0, {seed}, set()
            while frontier:
                for url in frontier:
                    nearest_seed[url] = min(
                        nearest_seed.get(url, (depth, seed)), (depth, seed)
                    )
                visited |= frontier
                depth, frontier = (
                    depth + 1,
                    {dst for url in frontier for dst in links[url]} - visited,
                )
        return [(url, *nearest_seed.get(url, (None, None))) for url in self._lists]

    def link_popularity(self):
        links = self._links(set(self._pages))
        urls = list(self._pages)
        adjacency = np.array(
            [[dst in links[url] or not links[url] for url in urls] for dst in urls]
        )
        coefficients = np.eye(len(urls)) - 0.85 * adjacency / adjacency.sum(axis=0)
        scores = np.linalg.solve(coefficients, np.full(len(urls), 0.15 / len(urls)))
        in_degree = Counter(dst for targets in links.values() for dst in targets)
        return [
            (url, in_degree[url], len(links[url]), score)
            for url, score in zip(urls, scores)
        ]
