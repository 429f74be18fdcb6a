"""Find, format and replace text spans, using only built-in functions.

A span is a struct with zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive).
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from swingwatch.llm.arrays import let, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans.

    Each span includes its ``value`` and the text ``before`` and ``after`` it, up to the adjacent
    match. The pattern must not match the empty string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def build_spans_if_matched(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_if_matched)


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose ``kind`` is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their ``kind`` in ``kinds``."""

    def sort_key(span: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(kinds)), span["kind"])
        return F.struct(span["start"], kind_rank, span.alias("span"))

    return F.transform(
        F.array_sort(F.transform(spans, sort_key)), lambda keyed: keyed["span"]
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``. ``spans`` must be sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """

    def apply_replacements(
        sorted_spans: Column, utf32_text: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF in the text.
            slice_bytes = F.substring(utf32_text, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), span.replacement),
            )

        suffix = slice_text(
            F.array_max(max_ends), F.shiftright(F.length(utf32_text), 2)
        )
        return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

    def replace_if_any(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan from the start of the text.
        utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        result = let(
            utf32_text,
            lambda encoded: let(
                max_ends, lambda ends: apply_replacements(sorted_spans, encoded, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, result).otherwise(text)

    return let(spans, replace_if_any)
