"""Jobs that apply the operators to a stored corpus, each returning one row per document.

The source contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text). Jobs that train a model hold out one fold and flag it as
``held_out``, so that their accuracy can be measured on the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.llm.corpus import in_fold, read_corpus
from swingwatch.llm.credentials import PATTERN_KINDS, OwnershipConfig, scan_secrets
from swingwatch.llm.decontamination import WINDOW_WORDS, with_benchmark_overlap
from swingwatch.llm.language import fit_language_filters, identify_languages
from swingwatch.llm.mixing import Mixture, cyclic_weights
from swingwatch.llm.personal_data import (
    ENTITY_KINDS,
    DisclosureLimits,
    sanitise_personal_data,
)
from swingwatch.llm.quality_rules import QualityThresholds, apply_quality_rules
from swingwatch.llm.quality_votes import fit_quality_model, score_quality
from swingwatch.llm.simhash import (
    MAX_DIFFERING_BITS,
    SHINGLE_WORDS,
    near_duplicate_groups,
)
from swingwatch.llm.spans import filter_spans_by_kind, format_spans
from swingwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from swingwatch.sources.tables import Source

# Default mix: weights assigned to sources round-robin, and a budget of 1.5x the total word count.
DEFAULT_MIX_WEIGHTS = (3.0, 1.0, 2.0)
DEFAULT_MIX_BUDGET = 1.5


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the predicted language and its score for each document."""
    documents = read_corpus(spark, source)
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_filters(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(
    spark: SparkSession,
    source: Source,
    *,
    ownership: OwnershipConfig = OwnershipConfig(),
) -> DataFrame:
    """Return each document's secret spans and the number of matches that are published examples."""
    spans = F.col("secrets")
    example_count = F.size(
        F.filter(spans, lambda span: span.verdict == "example")
    ).cast("long")
    scanned = scan_secrets(read_corpus(spark, source), ownership)
    return scanned.select(
        "doc_id",
        *_summarise_spans(spans, PATTERN_KINDS),
        example_count.alias("n_examples"),
    )


def near_duplicates(
    spark: SparkSession,
    source: Source,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Return the SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(read_corpus(spark, source), shingle_words, max_bits)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(
    spark: SparkSession, source: Source, *, threshold: float = 0.7
) -> DataFrame:
    """Score how likely each document is to be high quality, by votes of similar labelled ones."""
    documents = read_corpus(spark, source)
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        documents, _read_labels(spark, source, "quality").where(~held_out)
    )
    return _select_predictions(score_quality(documents, model), held_out, threshold)


def benchmark_contamination(
    spark: SparkSession, source: Source, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's count of words matching the benchmark, and a digest of the item ids."""
    documents = read_corpus(spark, source)
    benchmark = read_corpus(spark, source, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return with_benchmark_overlap(documents, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(
    spark: SparkSession, source: Source, *, threshold: float = 0.5
) -> DataFrame:
    """Score how likely each document is to be toxic."""
    documents = read_corpus(spark, source)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        documents, _read_labels(spark, source, "toxic").where(~held_out)
    )
    return _select_predictions(score_toxicity(documents, model), held_out, threshold)


def source_mix(
    spark: SparkSession,
    source: Source,
    *,
    weights: Sequence[float] = DEFAULT_MIX_WEIGHTS,
    budget: float = DEFAULT_MIX_BUDGET,
) -> DataFrame:
    """Return how many words each document contributes to the training mix, and its source's target."""
    allocations = Mixture(
        read_corpus(spark, source), cyclic_weights(weights), [budget]
    ).takings(budget)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def rule_verdicts(
    spark: SparkSession,
    source: Source,
    *,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each document's metrics and whether it passes the rules, using its source as the host."""
    return apply_quality_rules(read_corpus(spark, source), "source", rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("too_short") | F.col("repetitive")).alias("base_failed"),
        "kept",
        "host_failure_rate",
        "host_rejected",
    )


def personal_data_findings(
    spark: SparkSession,
    source: Source,
    *,
    limits: DisclosureLimits = DisclosureLimits(),
) -> DataFrame:
    """Return each document's spans of personal data and of terms that could disclose it."""
    sanitised = sanitise_personal_data(read_corpus(spark, source), limits)
    return sanitised.select(
        "doc_id", *_summarise_spans(F.col("personal_spans"), ENTITY_KINDS)
    )


def _read_labels(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return read_corpus(spark, source, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _summarise_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return counts and a checksum of the spans of the given kinds, plus all spans as a string."""
    return [
        *(
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]
