"""Expressions that extract list items, links and view counts from a column of HTML pages.

Python only locates the elements, one Arrow batch at a time. Splitting, filtering and number
parsing stay in the JVM. A null page has no elements, and invalid UTF-8 is replaced with U+FFFD.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from swingwatch.functions import ColumnOrName, as_column, markup
from swingwatch.functions.text import split_lines

# Substring of an href that identifies the link showing page views for the last 60 days.
VIEWS_MARKER = "latest-60"

_ITEM_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32()})
_PAGE_ITEMS_TYPE = pa.struct({"text": pa.string(), "items": pa.list_(_ITEM_TYPE)})
_ANCHOR_TYPE = pa.struct(
    {"href": pa.string(), "start": pa.int32(), "length": pa.int32()}
)
_PAGE_LINKS_TYPE = pa.struct({"text": pa.string(), "anchors": pa.list_(_ANCHOR_TYPE)})

# Pickle the HTML parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def extract_list_items(page: ColumnOrName) -> Column:
    """Return a struct whose ``items`` field lists every ``li`` element in document order.

    Unclosed items nest, so their combined text can be far longer than the page. Explode the items
    into rows before extracting their text with ``element_text``.
    """
    return _parse_html(page, markup.list_items, _PAGE_ITEMS_TYPE)


def extract_listed_names(page: ColumnOrName) -> Column:
    """Return the distinct stripped lines of all ``li`` elements."""
    return F.array_distinct(
        split_lines(_parse_html(page, markup.item_lines, pa.string()))
    )


def extract_links(page: ColumnOrName) -> Column:
    """Return a struct whose ``anchors`` field lists every ``a`` element in document order.

    Each anchor includes its ``href``. Use ``element_text`` to get the text of the ones you need.
    """
    return _parse_html(page, markup.links, _PAGE_LINKS_TYPE)


def element_text(parsed_page: ColumnOrName, element: Column) -> Column:
    """Return the text of an element from ``extract_list_items`` or ``extract_links``."""
    return F.substring(
        as_column(parsed_page)["text"], element["start"], element["length"]
    )


def has_marker(href: ColumnOrName, marker: str = VIEWS_MARKER) -> Column:
    """Check whether an href contains the marker (case-sensitive). Never null."""
    return F.coalesce(as_column(href).contains(marker), F.lit(False))


def links_containing(anchors: ColumnOrName, marker: str = VIEWS_MARKER) -> Column:
    """Return the anchors whose href contains the marker."""
    return F.filter(anchors, lambda anchor: has_marker(anchor["href"], marker))


def first_link(anchors: ColumnOrName) -> Column:
    """Return the first anchor, or null if there is none."""
    return F.get(anchors, 0)


def lacks_href(anchors: ColumnOrName) -> Column:
    """Check whether any anchor is missing its href."""
    return F.exists(anchors, lambda anchor: anchor["href"].isNull())


def _parse_html(
    page: ColumnOrName, parse: Callable[[str], object], return_type: pa.DataType
) -> Column:
    @F.arrow_udf(from_arrow_type(return_type))
    def scan_html(pages: pa.Array) -> pa.Array:
        return pa.array([parse(text or "") for text in pages.to_pylist()], return_type)

    # The UDF is deterministic. Marking it otherwise stops Catalyst from duplicating the call in
    # inferred or pushed-down filters, which would parse every page twice.
    return scan_html.asNondeterministic()(F.make_valid_utf8(page))
