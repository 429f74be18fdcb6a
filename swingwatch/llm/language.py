"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are interleaved, with one bit
per language in each slot, so a few probes return all languages that contain an n-gram. A text is
assigned to the language that matches most of its n-grams, after correcting for the filter's
expected false positives.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingwatch.llm.batches import (
    iter_blocks,
    to_char_array,
    hash_ngrams,
    map_text_chunks,
    iter_chunks,
)
from swingwatch.llm.corpus import repartition_small_corpus, valid_utf8_text
from swingwatch.llm.findings import temp_column_name
from swingwatch.operators.partitioning import spread
from swingwatch.sources.shared import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (3, 4, 5)
NUM_HASH_FUNCTIONS = 3
MAX_LANGUAGES = 512

# An n-gram is typical of a language if it reaches this relative frequency and no other language
# uses it more than MAX_FREQUENCY_RATIO times as often. This filters out foreign quotations.
MIN_NGRAM_FREQUENCY = 1e-7
MAX_FREQUENCY_RATIO = 4

# An unlabelled text must reach this fraction of its language's median held-out score, minus
# SCORE_TOLERANCE / sqrt(n-gram count), since the scores of short texts have higher variance.
MIN_MEDIAN_SCORE_RATIO = 0.9
SCORE_TOLERANCE = 3.0
NUM_FOLDS = 5

_PASSAGE_RE = re.compile(r"(?:\S++\s*+){1,12}")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters. Bit ``n % 8`` of ``masks[n // 8, slot]`` is for ``languages[n]``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return each filter's probability of matching an n-gram that was never inserted."""
        set_bit_counts = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.masks
        ]
        return (
            np.ravel(set_bit_counts)[: len(self.languages)] / self.masks.shape[1]
        ) ** NUM_HASH_FUNCTIONS


def fit_language_filters(
    examples: DataFrame, *, sample_size: int = 2000, slot_bits: int = 21
) -> LanguageFilters:
    """Build the filters from ``text`` and ``lang``, ignoring rows without a language or a letter.

    A language with more than ``sample_size`` distinct texts is downsampled to about that many by
    text hash, and duplicate texts are counted once. The executors count the n-grams and populate
    the filters. Only the filters are collected, taking ``2 ** slot_bits`` bytes per eight languages.
    """
    spark = examples.sparkSession
    texts = repartition_small_corpus(examples).where(
        F.isnotnull("lang") & _has_letter()
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    texts = texts.select(
        "lang", valid_utf8_text().alias("text"), uniform_hash.alias("draw")
    )
    language_stats = texts.groupBy("lang").agg(
        F.count("*").alias("texts"),
        F.approx_count_distinct("draw").alias("different"),
        F.min("draw").alias("least"),
    )
    language_rows = language_stats.orderBy(F.desc("texts"), "lang").take(
        MAX_LANGUAGES + 1
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    masks = np.zeros((-(-len(language_rows) // 8), 1 << slot_bits), np.uint8)
    if language_rows:
        sampling_rates = pa.table(
            {
                "lang": [row.lang for row in language_rows],
                "language": range(len(language_rows)),
                "quota": [
                    max(sample_size / row.different, row.least) for row in language_rows
                ],
            }
        )
        candidates = texts.join(
            F.broadcast(spark.createDataFrame(sampling_rates)), "lang"
        )
        sample = candidates.where("draw <= quota").select("language", "text").distinct()
        typical_ngrams = _select_typical_ngrams(spread(sample, F.xxhash64("text")))
        cells = _build_filter_cells(typical_ngrams, slot_bits).toArrow()
        masks.reshape(-1).view("<i8")[cells["cell"].to_numpy()] = cells[
            "bits"
        ].to_numpy()
    return LanguageFilters(tuple(row.lang for row in language_rows), masks)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full text.

    The score is the fraction of the text's n-grams that match the language, corrected for false
    positives. Ties go to the language with more training texts, then to the first by name. Null
    texts, texts without letters and filters without languages give ``und`` and 0. Existing columns
    with these names are replaced.
    """
    prediction_col = temp_column_name()
    scored = repartition_small_corpus(documents).withColumn(
        prediction_col, _predict_language(documents, filters)
    )
    columns = {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    return scored.withColumns(columns).drop(prediction_col)


def keep_known_languages(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in one of the filters' languages.

    Null texts and texts without letters are always dropped. If the filters have no languages, all
    other rows are kept.
    """
    if not filters.languages:
        return documents.where(_has_letter())
    prediction_col = temp_column_name()
    scored = repartition_small_corpus(documents).withColumn(
        prediction_col, _predict_language(documents, filters)
    )
    is_known = F.col(prediction_col)["lang_pred"] != UNDETERMINED
    return scored.where(is_known & (F.col(prediction_col)["score"] >= min_score)).drop(
        prediction_col
    )


def drop_unseen_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Drop rows without a ``lang`` that only resemble a trained language, leaving others unchanged.

    ``filters`` must be fitted on the rows that have a ``lang``. Languages with the same script share
    many n-grams, so each has its own threshold, calibrated on held-out texts. Each passage is scored
    against its best-matching language, so a text that mixes trained languages is kept.
    """
    unlabelled = documents.where(F.isnull("lang"))
    if not filters.languages or unlabelled.isEmpty():
        return documents
    labelled = documents.where(F.isnotnull("lang"))
    median_scores = _median_held_out_scores(labelled)
    fp_rates = filters.false_positive_rates()
    thresholds = MIN_MEDIAN_SCORE_RATIO * np.array(
        [median_scores.get(name, 0.0) for name in filters.languages]
    )
    broadcast_masks = documents.sparkSession.sparkContext.broadcast(filters.masks)

    def meets_threshold(texts: pa.Array) -> pa.Array:
        hits, ngram_counts = _count_passage_hits(texts, broadcast_masks.value, fp_rates)
        min_hits = thresholds[
            hits.argmax(axis=1)
        ] * ngram_counts - SCORE_TOLERANCE * np.sqrt(ngram_counts)
        return pa.array(hits.sum(axis=1) >= min_hits)

    keep_col = temp_column_name()
    flagged = repartition_small_corpus(unlabelled).withColumn(
        keep_col, map_text_chunks(valid_utf8_text(), meets_threshold, "boolean")
    )
    return labelled.union(flagged.where(F.col(keep_col)).drop(keep_col))


def hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, text indices) for the n-grams of lowercased words, including word boundaries."""
    for block in iter_blocks(pc.utf8_lower(texts)):
        is_letter = np.strings.isalpha(to_char_array(block.codes))
        letters = block.codes * is_letter
        for size in NGRAM_SIZES:
            hashes = hash_ngrams(letters, size)
            inner_is_letter = (
                is_letter[offset : offset + len(hashes)]
                for offset in range(1, size - 1)
            )
            starts = np.flatnonzero(np.logical_and.reduce(list(inner_is_letter)))
            yield hashes[starts].view(np.int64), block.owners(starts)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _select_typical_ngrams(sample: DataFrame) -> DataFrame:
    counts = sample.mapInArrow(_count_ngrams, "language long, gram long, uses long")
    counts = materialize(
        counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    frequencies = counts.join(F.broadcast(totals), "language").selectExpr(
        "*", "uses / total AS share"
    )
    with_max_frequency = frequencies.withColumn(
        "best", F.max("share").over(Window.partitionBy("gram"))
    )
    min_frequency = F.greatest(
        F.lit(MIN_NGRAM_FREQUENCY), F.col("best") / MAX_FREQUENCY_RATIO
    )
    return with_max_frequency.where(F.col("share") >= min_frequency)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for chunk in iter_chunks(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                for hashes, _ in hash_char_ngrams(chunk):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    languages = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"language": languages, "gram": ngrams, "uses": counts}
                    )


def _build_filter_cells(typical_ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Return the ``cell`` index and ``bits`` of each non-zero 64-bit cell of the masks."""
    slot_mask = (1 << slot_bits) - 1
    first_slot = F.col("gram").bitwiseAND(slot_mask)
    stride = F.shiftright("gram", 32).bitwiseOR(1)
    slots = F.array(
        *(
            (first_slot + probe * stride).bitwiseAND(slot_mask)
            for probe in range(NUM_HASH_FUNCTIONS)
        )
    )
    byte_offset = F.shiftleft(F.shiftright("language", 3), slot_bits) + F.col("slot")
    return (
        typical_ngrams.select("language", F.explode(slots).alias("slot"))
        .select((byte_offset * 8 + F.col("language") % 8).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT))) AS bits"))
    )


def _predict_language(documents: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_masks = documents.sparkSession.sparkContext.broadcast(filters.masks)
    labels = np.array([*filters.languages, UNDETERMINED])
    fp_rates = filters.false_positive_rates()

    def predict(texts: pa.Array) -> pa.Array:
        hits, ngram_counts = _count_filter_hits(texts, broadcast_masks.value)
        hit_rates = hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1)[:, None]
        corrected_rates = np.clip(
            (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
        )
        # The last column represents UNDETERMINED, and is the argmax only if there are no languages.
        scores = np.column_stack([corrected_rates, np.zeros(len(texts))])
        best_indices = np.where(ngram_counts > 0, scores.argmax(axis=1), -1)
        return pa.StructArray.from_arrays(
            [labels[best_indices], scores.max(axis=1)], ["lang_pred", "score"]
        )

    return map_text_chunks(
        valid_utf8_text(), predict, "struct<lang_pred: string, score: double>"
    )


def _median_held_out_scores(examples: DataFrame) -> dict[str, float]:
    """Return each language's median score on deduplicated held-out texts."""
    held_out = F.pmod(F.hash("text"), NUM_FOLDS) == 0
    filters = fit_language_filters(examples.where(~held_out))
    if not filters.languages:
        return {}
    broadcast_masks = examples.sparkSession.sparkContext.broadcast(filters.masks)
    fp_rates = filters.false_positive_rates()

    def score_texts(texts: pa.Array) -> pa.Array:
        hits, ngram_counts = _count_passage_hits(texts, broadcast_masks.value, fp_rates)
        # Round to limit the number of distinct values that the median aggregate keeps in memory.
        return pa.array(np.round(hits.sum(axis=1) / np.maximum(ngram_counts, 1), 3))

    held_out_examples = repartition_small_corpus(examples).where(
        held_out & _has_letter()
    )
    score = map_text_chunks(valid_utf8_text(), score_texts, "double").alias("score")
    scores = held_out_examples.select("lang", F.xxhash64("text"), score).distinct()
    return dict(scores.groupBy("lang").agg(F.median("score")).collect())


def _count_passage_hits(
    texts: pa.Array, masks: np.ndarray, fp_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's corrected hit count per language, and its total n-gram count.

    Each passage contributes hits only to its best-matching language.
    """
    passages = pa.array(
        map(_PASSAGE_RE.findall, texts.to_pylist()), pa.list_(pa.string())
    )
    text_indices = passages.value_parent_indices().to_numpy()
    offset = 0
    language_hits = np.zeros((len(texts), len(fp_rates)))
    totals = np.zeros(len(texts), np.int64)
    for chunk in iter_chunks(passages.flatten()):
        hits, ngram_counts = _count_filter_hits(chunk, masks)
        excess_hits = hits[:, : len(fp_rates)] - ngram_counts[:, None] * fp_rates
        corrected_hits = excess_hits / np.maximum(1 - fp_rates, 1e-9)
        chunk_text_indices = text_indices[offset : offset + len(chunk)]
        offset = offset + len(chunk)
        np.add.at(
            language_hits,
            (chunk_text_indices, corrected_hits.argmax(axis=1)),
            corrected_hits.max(axis=1).clip(0),
        )
        np.add.at(totals, chunk_text_indices, ngram_counts)
    return language_hits, totals


def _count_filter_hits(
    texts: pa.Array, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of matching n-grams per filter, and its total n-gram count."""
    histograms = np.zeros((len(texts), len(masks), 256))
    totals = np.zeros(len(texts), np.int64)
    slot_mask = masks.shape[1] - 1
    for hashes, text_indices in hash_char_ngrams(texts):
        stride = hashes >> 32 | 1
        slots = [
            (hashes + probe * stride) & slot_mask for probe in range(NUM_HASH_FUNCTIONS)
        ]
        totals += np.bincount(text_indices, minlength=len(texts))
        for plane_index, plane in enumerate(masks):
            language_bits = np.bitwise_and.reduce(
                [plane.take(probe_slots) for probe_slots in slots]
            )
            histogram = np.bincount(
                text_indices * 256 + language_bits, minlength=len(texts) * 256
            )
            histograms[:, plane_index] += histogram.reshape(-1, 256)
    return (histograms @ _BYTE_TO_BITS).reshape(len(texts), len(masks) * 8), totals
