"""Five-stage pipeline that turns raw documents into a training mix.

Each stage consumes the full output of the previous one. Stage output is materialized as Parquet in
shared storage, so losing an executor recomputes at most one stage.

Every stage passes through the columns it does not use, regardless of their names. All columns are
nullable, duplicate rows are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.llm.corpus import read_corpus
from swingwatch.llm.credentials import redact_secrets
from swingwatch.llm.decontamination import drop_contaminated
from swingwatch.llm.findings import temp_column_name
from swingwatch.llm.jobs import DEFAULT_MIX_BUDGET, DEFAULT_MIX_WEIGHTS
from swingwatch.llm.language import (
    drop_unseen_languages,
    fit_language_filters,
    keep_known_languages,
)
from swingwatch.llm.mixing import Mixture, cyclic_weights
from swingwatch.llm.simhash import drop_near_duplicates
from swingwatch.sources.shared import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language learned from the rows labelled with ``lang``.

    Null texts and texts without letters are dropped. If no row is labelled, all others are kept.
    """
    filters = fit_language_filters(docs)
    return keep_known_languages(drop_unseen_languages(docs, filters), filters)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a text window with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except published examples, and adjust ``n_chars`` by the length change."""
    original_length_col = temp_column_name()
    redacted_df = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row once per time the default mixture samples it, numbered by ``epoch``."""
    return Mixture(
        docs, cyclic_weights(DEFAULT_MIX_WEIGHTS), [DEFAULT_MIX_BUDGET]
    ).documents(DEFAULT_MIX_BUDGET)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
