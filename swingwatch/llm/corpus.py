"""Helpers for reading document tables, building document keys and sampling training data."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.operators.partitioning import estimate_size_bytes
from swingwatch.sources.shared import materialize
from swingwatch.sources.tables import Source, as_source

# Default word pattern for operators without their own tokeniser: split on ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus(
    spark: SparkSession, source: Source, table: str = "documents"
) -> DataFrame:
    """Read one table of a corpus without transforming it."""
    return as_source(source).read(spark, table)


def repartition_small_corpus(documents: DataFrame) -> DataFrame:
    """Repartition a table across all cores only if it is too small for one input split per core."""
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(documents) < num_cores * _MIN_SPLIT_BYTES
    return documents.repartition(num_cores) if is_small else documents


def valid_utf8_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Return a non-null join key that distinguishes texts even if their ids are equal or null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given deterministic fold. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    size: int,
    max_chars: int,
    *,
    per_label: bool = False
) -> DataFrame:
    """Return a bounded sample of full texts as ``text``, ``label`` and a stable sort key ``draw``.

    ``labels`` has the columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored.
    Duplicate texts are counted once and get their majority label, or 1 in a tie. Texts are selected
    in hash order until the sample reaches ``size`` texts or ``max_chars`` characters. With
    ``per_label``, these limits apply to each label separately.
    """
    doc_labels = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg("label").alias("label"))
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("draw"), valid_utf8_text().alias("text")
    )
    lengths = texts.select(
        "doc_id", "draw", F.length("text").alias("length")
    ).distinct()
    by_text = lengths.join(doc_labels, "doc_id").groupBy("draw", "length")
    candidates = materialize(
        by_text.agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    )
    sampled_rows = []
    for label_values in [[0], [1]] if per_label else [[0, 1]]:
        rows = (
            candidates.where(F.col("label").isin(label_values))
            .orderBy("draw")
            .take(size)
        )
        char_offsets = accumulate((row.length for row in rows), initial=0)
        sampled_rows += [
            row.asDict()
            for row, offset in zip(rows, char_offsets)
            if offset < max_chars
        ]
    schema = pa.schema({"draw": pa.int64(), "label": pa.int32()})
    sampled_keys = documents.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, schema)
    )
    return (
        texts.join(F.broadcast(sampled_keys), "draw")
        .select("draw", "label", "text")
        .distinct()
    )
