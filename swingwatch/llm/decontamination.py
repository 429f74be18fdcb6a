"""Detect benchmark text in training documents by winnowing, using only built-in Spark functions.

The minimum k-gram hash in each window of words is kept as a fingerprint. Identical windows select
the same fingerprint, so no shared window is missed (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", 2003).

Document fingerprints are first checked against a Bloom filter of the benchmark fingerprints, which
is small enough to broadcast for any benchmark size. Each hit is expanded to its surrounding
windows, and only those are joined to the benchmark windows, on fingerprint and exact words.

Many items may share a preamble that many documents quote. Each window therefore stores one digest
of all its items, and the item list is built only once for documents with the same digests.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.llm.arrays import sliding_reduce
from swingwatch.llm.corpus import (
    document_key,
    repartition_small_corpus,
    valid_utf8_text,
)
from swingwatch.llm.findings import split_by_bloom_filter, join_findings, exclude_keys
from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import materialize

WINDOW_WORDS = 10

# Matches ASCII letters and digits, and all non-ASCII characters. Characters are listed individually
# because Java checks those with a lookup table, which is three times as fast as testing ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Maximum number of k-grams from which a window's fingerprint is selected.
_WINNOW_WINDOW_SIZE = 4

# A fingerprint (the ``mark`` column) is a long with a k-gram's hash in the upper 32 bits and its
# position in the lower 32 bits.
_POSITION_MASK = (1 << 32) - 1


def with_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add columns describing the overlap between each document's full text and the benchmark.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window_words`` consecutive
    words of an item, or all words of a shorter item. Punctuation and ASCII case are ignored.
    ``n_words`` counts the document's words and ``n_hit`` those inside a matching window.
    ``hit_spans`` has the matched ranges as zero-based, end-exclusive word offsets, and ``item_ids``
    has the sorted, distinct ids of the matching items.

    Null texts have no words. An item with a null id still matches but is not listed. Duplicate
    items are counted once, and duplicate documents are kept. Existing columns with these names are
    replaced.
    """
    covered_positions = F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda window: F.sequence(window.start, window.start + window.length - 1),
    )
    candidates, item_windows = _build_candidate_and_item_windows(
        documents, benchmark, window_words
    )
    window_digests = materialize(
        item_windows.groupBy("window").agg(_set_digest("item_id").alias("holders"))
    )
    hit_positions = F.col("hit")
    combined_digest = F.sha2(F.col("holders").cast("string"), 256).alias("quoted")
    matches = materialize(
        lookup_join(candidates, window_digests, "window", spread_by=["key", "start"])
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(covered_positions))).alias("hit"),
            F.sort_array(F.collect_set("holders")).alias("holders"),
        )
        .withColumns(
            {
                "n_hit": F.size(hit_positions),
                "hit_spans": _positions_to_spans(hit_positions),
            }
        )
        .select("key", "n_hit", "hit_spans", "holders", combined_digest)
    )
    with_item_ids = lookup_join(
        matches,
        _collect_item_ids(matches, window_digests, item_windows),
        "quoted",
        spread_by=["key"],
    )
    overlaps = with_item_ids.select("key", "n_hit", "hit_spans", "item_ids")
    return join_findings(
        repartition_small_corpus(documents), document_key(), overlaps
    ).withColumns(
        {
            "n_words": F.regexp_count(valid_utf8_text(), F.lit(_WORD_PATTERN)).cast(
                "long"
            ),
            "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
            "hit_spans": F.coalesce("hit_spans", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which ``with_benchmark_overlap`` would find a match, leaving others unchanged."""
    candidates, item_windows = _build_candidate_and_item_windows(
        documents, benchmark, window_words
    )
    matches = lookup_join(
        candidates, item_windows, "window", "left_semi", spread_by=["key", "start"]
    )
    return exclude_keys(documents, document_key(), matches)


def winnow(words: Column, length: int) -> Column:
    """Return the distinct fingerprints of all windows of ``length`` words, or null if none fits.

    Ties between equal hashes go to the leftmost k-gram.
    """

    def pack_fingerprint(kgram: Column, position: Column) -> Column:
        return F.xxhash64(kgram).bitwiseAND(~_POSITION_MASK).bitwiseOR(position)

    kgrams_per_window = min(_WINNOW_WINDOW_SIZE, (length + 1) // 2)
    kgrams = sliding_reduce(
        words,
        length - kgrams_per_window + 1,
        lambda left, right: F.xxhash64(left, right),
    )
    fingerprints = sliding_reduce(
        F.transform(kgrams, pack_fingerprint),
        kgrams_per_window,
        lambda left, right: F.least(left, right),
    )
    return F.when(F.size(words) >= length, F.array_distinct(fingerprints))


def _build_candidate_and_item_windows(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the document windows that may match the benchmark, and the benchmark item windows.

    Both have a ``window`` column. Candidates also have the document ``key``, ``start`` and
    ``length``, and item windows have ``item_id``.
    """
    items = benchmark.select("item_id", _tokenise().alias("words")).where(
        F.size("words") > 0
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    lengths = sorted(row.length for row in items.select("length").distinct().collect())
    item_windows = materialize(_build_item_windows(items, lengths or [window_words]))
    return (
        materialize(
            _expand_fingerprint_hits(documents, item_windows, lengths or [window_words])
        ),
        item_windows,
    )


def _collect_item_ids(
    matches: DataFrame, window_digests: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return ``item_ids`` for each combination of window digests (``quoted``) in ``matches``."""
    digest_items = lookup_join(
        item_windows, window_digests, "window", spread_by=["item_id"]
    )
    digest_items = materialize(digest_items.select("holders", "item_id").distinct())
    matched_digests = matches.select(
        "quoted", F.explode("holders").alias("holders")
    ).distinct()
    grouped_items = lookup_join(
        matched_digests, digest_items, "holders", spread_by=["quoted"]
    ).groupBy("quoted")
    return materialize(
        grouped_items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _set_digest(column_name: str) -> Column:
    """Aggregate a group's values, which must be distinct, into an order-independent 128-bit hash."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), column_name)) for seed in (0, 1))
    return F.array(*hashes)


def _build_item_windows(items: DataFrame, lengths: list[int]) -> DataFrame:
    """Return one row per ``item_id`` and distinct window, keyed by its fingerprint and words."""
    starts = items.withColumn(
        "start", F.explode(_window_starts(F.col("words"), F.col("length")))
    )
    windows = starts.select(
        "item_id", "length", _window_words().alias("words")
    ).distinct()
    fingerprints = (
        F.when(F.col("length") == length, winnow(F.col("words"), length))
        for length in lengths
    )
    return windows.select(
        "item_id", _window_key(F.coalesce(*fingerprints)[0], F.col("words"))
    )


def _expand_fingerprint_hits(
    documents: DataFrame, item_windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return all document windows around fingerprints that pass the benchmark's Bloom filter."""
    fingerprints_by_length = (
        F.struct(
            F.lit(length).alias("length"), winnow(F.col("words"), length).alias("marks")
        )
        for length in lengths
    )
    fingerprints = (
        repartition_small_corpus(documents)
        .select(document_key(), _tokenise().alias("words"))
        .select("key", "words", F.inline(F.array(*fingerprints_by_length)))
        .select("key", "words", "length", F.explode_outer("marks").alias("mark"))
    )
    benchmark_hashes = item_windows.select(F.shiftright("window.mark", 32))
    hits, _ = split_by_bloom_filter(
        fingerprints, F.shiftright("mark", 32), benchmark_hashes
    )
    position = F.col("mark").bitwiseAND(_POSITION_MASK).cast("int")
    min_start = F.greatest(position - _WINNOW_WINDOW_SIZE + 1, F.lit(0))
    max_start = F.least(position, F.size("words") - F.col("length"))
    expanded = hits.withColumn("start", F.explode(F.sequence(min_start, max_start)))
    window_key = _window_key(F.col("mark") - F.col("start"), _window_words())
    return expanded.select("key", "start", "length", window_key)


def _tokenise() -> Column:
    lowercased = F.translate(
        valid_utf8_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _window_starts(words: Column, length: Column | int) -> Column:
    return F.sequence(F.lit(0), F.size(words) - length)


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _window_key(fingerprint: Column, words: Column) -> Column:
    return F.struct(
        fingerprint.alias("mark"), F.array_join(words, " ").alias("words")
    ).alias("window")


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into end-exclusive spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
