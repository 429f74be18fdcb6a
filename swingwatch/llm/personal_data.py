"""Redact personal data (PII) and the terms that reveal it, using only built-in functions.

Protected entities are detected with regular expressions. Masking them is not enough when another
term in the same text, such as a surname, is rare in the corpus. A term's disclosure risk is the
pointwise mutual information (PMI) of term and entity, divided by the entity's information content.
A term at or above the threshold is generalised to a prefix common enough to fall below it, or else
removed (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization",
2016).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.llm.arrays import let, prefix_scan
from swingwatch.llm.corpus import (
    document_key,
    repartition_small_corpus,
    valid_utf8_text,
)
from swingwatch.llm.findings import join_findings
from swingwatch.llm.spans import sort_spans, matches, replace_spans
from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import materialize

# Quantifiers are possessive, and matches start only at the beginning of a run. This does not change
# the matches, but keeps the search linear and avoids stack overflows on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ENTITY_KINDS = tuple(PATTERNS)
TERM_KIND = "term"
PREFIX_LENGTHS = (2, 3, 4)

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Every entity contains a digit or an at sign, so this cheap check filters out most texts.
_PREFILTER_PATTERN = "[0-9@]"


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds at which a term is considered to reveal an entity.

    The term must co-occur with the entity, at any distance, in at least ``min_texts`` distinct
    texts, and their PMI must be at least ``threshold`` times the entity's information content.
    ``min_texts`` defaults to 1 because most people are mentioned only once.
    """

    threshold: float = 0.9
    min_texts: int = 1


def sanitise_personal_data(
    documents: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Add ``personal_spans`` and ``sanitised_text`` columns, computed from each row's full text.

    Spans have ``kind``, ``start``, ``end`` and ``replacement``, and are sorted by start, then kind.
    In a text that contains an entity, every occurrence of a term that reveals it becomes a span of
    kind ``term``, unless it lies inside an entity. Null texts and texts without entities are
    unchanged. Duplicate rows get the same result and count towards frequencies, but not as distinct
    texts. Existing columns with these names are overwritten.
    """
    texts = repartition_small_corpus(documents).select(
        document_key(), valid_utf8_text().alias("text")
    )
    candidates = texts.where(F.col("text").rlike(_PREFILTER_PATTERN))
    extracted = candidates.select("key", F.inline(_extract_entities(F.col("text"))))
    mentions = materialize(
        extracted.groupBy(*extracted.columns).agg(F.count("*").alias("copies"))
    )
    corpus_size = float(texts.count())
    doc_freqs = texts.select(_explode_distinct_terms()).groupBy("term")
    doc_freqs = materialize(doc_freqs.agg(F.count("*").alias("with_term")))
    entity_stats = materialize(
        _compute_entity_stats(mentions, corpus_size, limits.threshold)
    )
    cooccurrences = materialize(
        _find_cooccurring_terms(candidates, entity_stats, doc_freqs)
    )
    revealing_terms = materialize(
        _find_revealing_terms(cooccurrences, doc_freqs, corpus_size, limits)
    )

    mask = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement")
    entity_spans = mentions.select("key", "kind", "start", "end", mask)
    spans = entity_spans.unionByName(
        _find_term_spans(candidates, cooccurrences, revealing_terms)
    ).groupBy("key")
    distinct_spans = F.collect_set(F.struct("kind", "start", "end", "replacement"))
    sorted_spans = sort_spans(distinct_spans, [*ENTITY_KINDS, TERM_KIND])
    results = spans.agg(let(sorted_spans, _drop_covered_terms).alias("personal_spans"))
    return (
        join_findings(documents, document_key(), results)
        .withColumn("personal_spans", F.coalesce("personal_spans", F.array()))
        .withColumn(
            "sanitised_text", replace_spans(F.col("text"), F.col("personal_spans"))
        )
    )


def _extract_entities(text: Column) -> Column:
    """Return the valid matches as spans, with ``entity`` hashing the kind and normalised value."""

    def extract_kind(kind: str) -> Column:
        def to_span(match: Column) -> Column:
            normalised = (
                _extract_digits(match.value)
                if kind in ("card", "phone")
                else F.lower(match.value)
            )
            return F.struct(
                F.lit(kind).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                F.xxhash64(F.lit(kind), normalised).alias("entity"),
            )

        valid_matches = F.filter(
            matches(text, PATTERNS[kind]),
            lambda match: _is_valid_entity(kind, match.value),
        )
        return F.transform(valid_matches, to_span)

    return F.concat(*map(extract_kind, ENTITY_KINDS))


def _is_valid_entity(kind: str, value: Column) -> Column:
    match kind:
        case "ip":
            return F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
            )
        case "card":
            return F.when(
                F.length(_extract_digits(value)) <= 19,
                _passes_luhn(_extract_digits(value)),
            )
        case "phone":
            return F.length(_extract_digits(value)).between(10, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _extract_terms(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), lambda term: F.lower(term)
    )


def _explode_distinct_terms() -> Column:
    return F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")


def _has_entity_match() -> Column:
    return F.col("text").rlike("|".join(PATTERNS.values()))


def _compute_entity_stats(
    mentions: DataFrame, corpus_size: float, threshold: float
) -> DataFrame:
    """Return one row per ``entity`` and document ``key``, with ``information`` and ``ceiling``.

    A term whose document frequency exceeds the ceiling stays below the threshold even if it occurs
    in all of the entity's documents. Entities that occur in exactly the same documents are revealed
    by the same terms, so they are deduplicated to one representative. This avoids joining a long
    directory listing to its terms once per entry.
    """
    entity_docs = mentions.select("entity", "key", "copies").distinct()
    doc_set_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "key")) for seed in range(2))
    )
    entities = entity_docs.groupBy("entity").agg(
        F.sum("copies").alias("uses"), doc_set_hash.alias("documents")
    )
    entities = entities.groupBy("documents", "uses").agg(
        F.min("entity").alias("entity")
    )
    information = F.log(corpus_size / F.col("uses"))
    max_doc_freq = F.ceil(F.col("uses") * F.exp((1 - threshold) * information))
    entities = entities.select(
        "entity", information.alias("information"), max_doc_freq.alias("ceiling")
    )
    return lookup_join(
        entity_docs, materialize(entities), "entity", spread_by=["key"], origin=mentions
    )


def _find_cooccurring_terms(
    texts: DataFrame, entity_stats: DataFrame, doc_freqs: DataFrame
) -> DataFrame:
    """Join each entity to every ``term`` in its text with document frequency up to ``ceiling``."""
    max_ceilings = entity_stats.groupBy("key").agg(F.max("ceiling").alias("highest"))
    doc_terms = (
        texts.where(_has_entity_match())
        .join(max_ceilings, "key")
        .select("key", "highest", _explode_distinct_terms())
    )
    with_freqs = lookup_join(
        materialize(doc_terms), doc_freqs, "term", spread_by=["key"]
    )
    rare_terms = (
        with_freqs.where("with_term <= highest")
        .select("key", "term", "with_term")
        .distinct()
    )
    return (
        rare_terms.join(entity_stats, "key")
        .where("with_term <= ceiling")
        .drop("ceiling")
    )


def _find_revealing_terms(
    cooccurrences: DataFrame,
    doc_freqs: DataFrame,
    corpus_size: float,
    limits: DisclosureLimits,
) -> DataFrame:
    """Return one row per ``entity`` and revealing ``term``, with the term's ``replacement``."""
    pairs = cooccurrences.groupBy("entity", "term", "information", "with_term").agg(
        F.sum("copies").alias("together"),
        F.count_distinct("key.text_hash").alias("texts"),
    )
    frequent_pairs = pairs.where(F.col("texts") >= limits.min_texts)
    pmi = F.col("information") + F.log(F.col("together") / F.col("with_term"))
    pmi_limit = (limits.threshold * F.col("information")).alias("allowed")
    revealing_terms = frequent_pairs.where((pmi > 0) & (pmi >= pmi_limit)).select(
        "entity", "term", pmi_limit
    )

    # A prefix occurs in at least as many documents as its most frequent term, and its PMI with any
    # entity is bounded by its own information content.
    prefix = F.explode(
        F.array(*(F.substring("term", 1, length) for length in PREFIX_LENGTHS))
    )
    prefixes = doc_freqs.select(prefix.alias("prefix"), "with_term").groupBy("prefix")
    prefixes = prefixes.agg(F.log(corpus_size / F.max("with_term")).alias("reveals"))
    candidates = materialize(revealing_terms.withColumn("prefix", prefix))
    is_safe = (F.col("reveals") < F.col("allowed")) & (F.col("prefix") != F.col("term"))
    generalised_term = F.concat(F.max(F.when(is_safe, F.col("prefix"))), F.lit("…"))
    scored_candidates = lookup_join(
        candidates, prefixes, "prefix", spread_by=["entity", "term"]
    )
    return scored_candidates.groupBy("entity", "term").agg(
        F.coalesce(generalised_term, F.lit("[REMOVED]")).alias("replacement")
    )


def _find_term_spans(
    texts: DataFrame, cooccurrences: DataFrame, revealing_terms: DataFrame
) -> DataFrame:
    """Find every occurrence, per document ``key``, of a term revealing an entity in that text."""
    pair = F.struct("entity", "term").alias("pair")
    doc_pairs = cooccurrences.select("key", pair)
    revealing_pairs = revealing_terms.select(pair, "replacement")
    by_doc_term = lookup_join(
        doc_pairs, revealing_pairs, "pair", spread_by=["key"]
    ).groupBy("key", "pair.term")
    # If a term reveals several entities, use the least specific replacement.
    specificity = F.when(
        F.col("replacement").endswith("…"), F.length("replacement")
    ).otherwise(0)
    replacements = materialize(
        by_doc_term.agg(F.min_by("replacement", specificity).alias("replacement"))
    )

    # Prefilter on one byte of the term hash to keep most non-revealing terms out of the shuffle.
    hash_byte = F.hash("term").bitwiseAND(255)
    doc_hash_bytes = replacements.groupBy("key").agg(
        F.collect_set(hash_byte).alias("tags")
    )
    texts_to_redact = texts.where(_has_entity_match()).join(doc_hash_bytes, "key")
    return (
        texts_to_redact.select(
            "key", "tags", F.inline(matches(F.col("text"), _TERM_PATTERN))
        )
        .withColumn("term", F.lower("value"))
        .where(F.array_contains("tags", hash_byte))
        .join(replacements, ["key", "term"])
        .select("key", F.lit(TERM_KIND).alias("kind"), "start", "end", "replacement")
    )


def _drop_covered_terms(spans: Column) -> Column:
    """Drop term spans already covered by an entity's mask. ``spans`` must be sorted."""

    def filter_uncovered(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (span.kind != TERM_KIND) | (
                span.end > F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            )

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans["end"], F.greatest), filter_uncovered)
