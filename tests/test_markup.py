"""Tests for the HTML scanner. All markup is synthetic, and most is deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swingwatch.functions import markup
from tests.support import plain_pages

FRAGMENTS = [
    *(
        "<li>",
        "</li>",
        "<LI class=x>",
        "<li/>",
        "<li title='a > b'>",
        "</LI >",
        "<ul>",
        "</ul>",
    ),
    *(
        "<a>",
        "</a>",
        "<a href>",
        "<a href=x/>",
        '<A HREF = "y&amp;z" />',
        "<a href='1' href=2>",
    ),
    *(
        '<a title="href=no">',
        "<a data-href=no>",
        "<b>",
        "</b>",
        "<br>",
        "</br>",
        "<img src=p>",
    ),
    *("<pre>", "</pre>", "<!-- <li> -->", "<!DOCTYPE html>", "<?xml ?>", "<script/>"),
    *("<script>'<li></a>'</script>", "<STYLE>a>b</style >", "<link>", "<abbr>"),
    *("Ada", "𐐅", " ", "\n", "\r\n", "\t", "1 < 2", ">"),
    *("&amp;", "&#32;", "&nbsp;", "&#x41;", "& "),
]


def extract_item_texts(page):
    text, spans = markup.list_items(page)
    return [text[start - 1 : start - 1 + length] for start, length in spans]


def anchors(page):
    text, spans = markup.links(page)
    return [
        (href, text[start - 1 : start - 1 + length]) for href, start, length in spans
    ]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<li><b>A</b> &amp; B<!-- c --></li>", ["A & B"]),
        ("<ul><li>A<li>B</ul>C", ["AB", "B"]),
        ("<li>A</span>B</li>", ["AB"]),
        ("<li/>A<li></li>", ["", ""]),
        ('<script>x="<li>A</li>"</script>', []),
        ("<li><b>A</b> \t <b>B</b> \r\n <b>C</b>\r\nD</li>", ["A B\nC\r\nD"]),
        ("<pre><li>  </li></pre><li><textarea>  </textarea>  </li>", ["  ", "   "]),
        ("<li>A<b class='cut", ["A"]),
        ("<li>A<!-- cut <li>B", ["A"]),
        (f"<li>&#{'9' * 5000};&#{'0' * 5000}65;</li>", ["\ufffdA"]),
    ],
    ids=range(10),
)
def test_extracts_list_item_texts(page, texts):
    assert extract_item_texts(page) == texts


def test_href_is_null_if_absent_and_empty_if_valueless():
    page = (
        "<a name=x>1</a><a href>2</a><p><a HREF=' a&#45;b ' href=\"last \">3<i>4</p>5"
    )
    assert anchors(page) == [(None, "1"), ("", "2"), ("last ", "34")]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_scanner_matches_stdlib_html_parser(page):
    expected_items = [item.text for item in plain_pages.elements(page, "li")]
    assert extract_item_texts(page) == expected_items
    assert anchors(page) == [
        (anchor.href, anchor.text) for anchor in plain_pages.elements(page, "a")
    ]
    assert {*markup.item_lines(page).split("\n"), ""} == {
        *"\n".join(expected_items).split("\n"),
        "",
    }


def test_output_size_is_linear_for_unclosed_items():
    page = "".join(f"<li>Name {index}\n" for index in range(20_000))
    assert len(markup.item_lines(page)) < 3 * len(page)
    assert len(markup.list_items(page)[0]) < len(page)


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "</ ", "<a>", "<b></i>", "<"]
)
def test_pathological_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    markup.links(piece * 200_000)
    assert time.process_time() - start_time < 10
