"""Rule-based quality filtering for documents and their hosts.

A host where most documents fail a rule is a low-quality source, even for the documents that pass.
A few failures on a small host are weak evidence, though, so each host's failure rate is shrunk
towards a beta prior fitted to the rates of all hosts (empirical Bayes).
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName, as_column
from swingwatch.llm.batches import map_text_chunks
from swingwatch.llm.corpus import repartition_small_corpus, valid_utf8_text
from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import materialize

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS = b"#*$%&|<>"

# Bounds on the prior's effective sample size, in documents, regardless of between-host variance.
PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for documents, in words and percent, and for a host's smoothed failure rate."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a boolean column that is true when a document fails the rule."""

        def exceeds(
            numerator_col: str, max_percent: int, denominator_col: str
        ) -> Column:
            return 100 * F.col(numerator_col) > max_percent * F.col(denominator_col)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": exceeds(
                "n_repeat_words", self.max_repeated_percent, "n_words"
            ),
            "full_of_symbols": exceeds("n_symbols", self.max_symbol_percent, "n_words"),
            "repeats_lines": exceeds(
                "n_dup_lines", self.max_duplicate_line_percent, "n_lines"
            ),
        }


def apply_quality_rules(
    documents: DataFrame,
    host: ColumnOrName = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, text metrics, rule flags, host statistics and ``kept`` for each row.

    A document is kept if it passes the rules and its host is not rejected. Duplicate lines count
    only against the host, since good texts can repeat lines too. Null and empty texts score 0 on
    every metric and are flagged as too short. Null is treated as a regular host, and a host exactly
    at the threshold is not rejected. Duplicate rows are retained and counted separately. Other
    columns are ignored.
    """
    fields = ", ".join(f"{name}: long" for name in MEASURES)
    metrics = repartition_small_corpus(documents).select(
        "doc_id",
        F.struct(as_column(host).alias("host")).alias("origin"),
        map_text_chunks(
            valid_utf8_text().cast("binary"), _measure_texts, f"struct<{fields}>"
        ).alias("measures"),
    )
    failure_flags = thresholds.failures()
    flagged = materialize(metrics.select("doc_id", "origin", "measures.*")).withColumns(
        failure_flags
    )
    host_counts = flagged.groupBy("origin").agg(
        F.count("*").alias("host_documents"),
        F.count_if(F.greatest(*failure_flags)).alias("host_failures"),
    )
    host_counts = materialize(host_counts)
    alpha, beta = fit_beta_prior(host_counts)
    smoothed_rate = (F.col("host_failures") + alpha) / (
        F.col("host_documents") + alpha + beta
    )
    host_stats = host_counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > thresholds.max_host_failure_rate,
        }
    )
    is_kept = ~F.greatest("too_short", "repetitive", "full_of_symbols", "host_rejected")
    joined = lookup_join(flagged, host_stats, "origin", spread_by=["doc_id"])
    return joined.withColumns({"host": F.col("origin.host"), "kept": is_kept}).drop(
        "origin"
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit ``(alpha, beta)`` to ``host_failures / host_documents`` by the method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the prior. The sampling
    variance of small hosts is subtracted to estimate the true between-host variance.
    """
    rate = F.col("host_failures") / F.col("host_documents")
    moments = F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_documents"))
    mean, variance, mean_inverse_size = host_counts.agg(*moments).first()
    min_weight, max_weight = PRIOR_WEIGHTS
    if variance is None or mean_inverse_size == 1 or mean in (0, 1):
        weight = min_weight
        mean = 0.5 if mean is None else mean
    else:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        weight = max(1 / max(correlation, 1 / (max_weight + 1)) - 1, min_weight)
    return mean * weight, (1 - mean) * weight


def _measure_texts(texts: pa.Array) -> pa.Array:
    metrics_type = pa.struct(dict.fromkeys(MEASURES, pa.int64()))
    return pa.array([_measure_text(text) for text in texts.to_pylist()], metrics_type)


def _measure_text(text: bytes) -> tuple[int, ...]:
    """Compute the ``MEASURES`` of UTF-8 bytes. Words are split on ASCII whitespace only."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words that belong to a trigram occurring more than once in the text."""
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.get, trigrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
