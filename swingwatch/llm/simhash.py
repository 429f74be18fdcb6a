"""Near-duplicate detection using SimHash fingerprints.

Fingerprints are deduplicated first, so exact copies add no cost to the similarity search. Distinct
fingerprints are bucketed by the anchors of a covering code, which guarantees that no close pair is
missed. Duplicate groups are the connected components of the resulting similarity graph.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName
from swingwatch.llm.anchors import build_similarity_edges
from swingwatch.llm.batches import map_text_chunks
from swingwatch.llm.components import find_connected_components
from swingwatch.llm.corpus import document_key, repartition_small_corpus
from swingwatch.llm.findings import (
    split_by_bloom_filter,
    temp_column_name,
    exclude_keys,
)
from swingwatch.operators.joins import lookup_join
from swingwatch.operators.partitioning import spread
from swingwatch.sources.shared import materialize

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, only A to Z are lowercased, and repeated shingles count
    each time. A text with fewer than ``shingle_words`` words is a single shingle. Null texts and
    texts without words hash to 0.
    """
    encoded = F.coalesce(text, F.lit("")).cast("binary")
    return map_text_chunks(
        encoded, partial(_compute_fingerprints, shingle_words), "long"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_bits``,
    and each connected component is a group. Texts without words form a regular group. Duplicate
    rows are retained. Rows with a null id are grouped but never supply the ``component_id``. Other
    columns are ignored.
    """
    members = _assign_groups(documents, shingle_words, max_bits)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    joined = lookup_join(members, component_ids, "root", spread_by=["key"])
    return joined.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_DIFFERING_BITS,
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text, then by a hash of the whole row.
    """
    members = _assign_groups(documents, shingle_words, max_bits)
    canonical_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("first")
    groups = (
        members.groupBy("root")
        .agg(canonical_key, F.count("*").alias("size"))
        .where("size > 1")
    )
    duplicates = materialize(
        lookup_join(members, materialize(groups), "root", spread_by=["key"])
    )
    canonical_docs = exclude_keys(
        documents, document_key(), duplicates.where("key != first")
    )
    duplicate_keys = (
        duplicates.where("key = first").groupBy("key").count().where("count > 1")
    )
    return (
        canonical_docs
        if duplicate_keys.isEmpty()
        else _deduplicate_by_key(canonical_docs, duplicate_keys)
    )


def _deduplicate_by_key(documents: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    key_hashes = duplicate_keys.select(F.xxhash64("key"))
    row_number_col = temp_column_name()
    candidates, unique_docs = split_by_bloom_filter(
        documents, F.xxhash64(document_key()), key_hashes
    )
    key_window = Window.partitionBy(document_key()).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    numbered = candidates.withColumn(row_number_col, F.row_number().over(key_window))
    return (
        numbered.where(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .union(unique_docs)
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (its group's minimum fingerprint)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        repartition_small_corpus(documents).select(document_key(), fingerprint)
    )
    distinct_fingerprints = spread(
        fingerprints.select("fingerprint").distinct(), F.xxhash64("fingerprint")
    )
    roots = find_connected_components(
        build_similarity_edges(distinct_fingerprints, max_bits)
    ).toDF("fingerprint", "root")
    with_roots = lookup_join(
        fingerprints, roots, "fingerprint", "left", spread_by=["key"]
    )
    return materialize(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_sums = np.zeros((len(texts), 64), np.int64)
    for text_bit_sums, text in zip(bit_sums, texts.to_pylist()):
        # On bytes, lower() and split() handle only ASCII.
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
        )
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            text_bit_sums += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return pa.array(
        np.packbits(bit_sums > 0, axis=1).view(">i8").ravel().astype(np.int64)
    )
