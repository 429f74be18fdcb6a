"""A quality classifier in which the nearest labelled documents vote.

A text's terms are its words, their shapes, such as "capitals, then an exclamation mark", and the
ways in which they repeat. Latent semantic analysis of a labelled sample maps term frequencies to
short vectors. The sample's vectors are broadcast, and every document is compared with all of them
by exact matrix products, one block of documents at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swingwatch.llm.batches import (
    CodePointBlock,
    iter_blocks,
    to_char_array,
    hash_ngrams,
    map_text_chunks,
    find_word_boundaries,
    hash_words,
)
from swingwatch.llm.corpus import (
    sample_labelled_documents,
    repartition_small_corpus,
    valid_utf8_text,
)

# Words and shapes are hashed into so many terms. A word repeats the one before, ends three words
# that came earlier, does both or does neither.
WORD_TERMS = 1024
SHAPE_TERMS = 509
REPEAT_TERMS = 4
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS

# Similarities this close count as tied, so rounding never picks among equal neighbours.
_EPSILON = 1e-9


class KnnQualityModel(NamedTuple):
    """The map from terms to the latent space, and the unit vectors and labels of the sample."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 8192,
    sample_characters: int = 1 << 30,
    dimensions: int = 48,
) -> KnnQualityModel:
    """Learn the latent space from a bounded sample of the documents that ``labels`` marks.

    ``labelled_sample`` states the bounds and what counts as a label. The executors count the
    terms, and only one row of ``TERMS`` numbers per sampled document is collected.
    """

    def frequencies(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(term_weights(texts).astype(np.float32)), pa.list_(pa.float32())
        )

    sample = sample_labelled_documents(
        documents, labels, sample_size, sample_characters
    )
    weights = map_text_chunks(valid_utf8_text(), frequencies, "array<float>").alias(
        "weights"
    )
    table = sample.select("draw", "label", weights).toArrow().sort_by("draw")
    matrix = (
        table["weights"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    )
    # The eigenvectors of this product are the right singular vectors, with the strongest last.
    strengths, directions = np.linalg.eigh((matrix.T @ matrix).astype(np.float64))
    basis = directions[:, -dimensions:] * (strengths[-dimensions:] > 1e-4)
    return KnnQualityModel(
        basis,
        _l2_normalise(matrix @ basis),
        table["label"].to_numpy().astype(np.float64),
    )


def score_quality(
    documents: DataFrame, voters: KnnQualityModel, neighbours: int = 15
) -> DataFrame:
    """Add ``score`` to every row: its neighbours' mean label, weighted by cosine similarity.

    It depends on the whole text and on nothing else. All voters tied with the last neighbour vote
    too. A text that is similar to none scores 0, as null and empty texts do, and as all do if there
    are no voters. A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(voters))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            predict_knn_scores(
                term_weights(texts), KnnQualityModel(*shared.value), neighbours
            )
        )

    return repartition_small_corpus(documents).withColumn(
        "score", map_text_chunks(valid_utf8_text(), score, "double")
    )


def predict_knn_scores(
    weights: np.ndarray, voters: KnnQualityModel, neighbours: int
) -> np.ndarray:
    """The score of each row of term weights."""
    if not len(voters.labels):
        return np.zeros(len(weights))
    similarity = _l2_normalise(weights @ voters.basis) @ voters.vectors.T
    last = max(len(voters.labels) - neighbours, 0)
    least = np.maximum(
        np.partition(similarity, last, axis=1)[:, [last]] - _EPSILON, _EPSILON
    )
    document, voter = np.nonzero(similarity >= least)
    votes = similarity[document, voter]
    in_favour = np.bincount(document, votes * voters.labels[voter], len(weights))
    return in_favour / np.maximum(np.bincount(document, votes, len(weights)), _EPSILON)


def term_weights(texts: pa.Array) -> np.ndarray:
    """A unit row per text: the square roots of its terms' shares, which damps frequent terms."""
    counts = np.zeros(len(texts) * NUM_TERMS)
    for block in iter_blocks(texts):
        for owners, terms in _extract_terms(block):
            counts += np.bincount(
                owners * NUM_TERMS + terms.astype(np.int64), minlength=len(counts)
            )
    return _l2_normalise(np.sqrt(counts.reshape(-1, NUM_TERMS)))


def _extract_terms(block: CodePointBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the three families of terms, the text and the term of every word."""
    codes = block.codes * ~np.strings.isspace(to_char_array(block.codes))
    starts, _ = find_word_boundaries(codes != 0)
    owners = block.owners(starts)
    words = hash_words(codes, starts)
    yield owners, words % WORD_TERMS
    yield owners, WORD_TERMS + _hash_word_shapes(codes, starts) % SHAPE_TERMS
    yield owners, WORD_TERMS + SHAPE_TERMS + _classify_repeats(
        words + owners.astype(np.uint64)
    )


def _hash_word_shapes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word's changes between capitals, other letters, digits and each symbol."""
    classes = np.where(np.strings.isalpha(to_char_array(codes)), ord("a"), codes)
    classes[np.strings.isupper(to_char_array(codes))] = ord("A")
    classes[(codes >= ord("0")) & (codes <= ord("9"))] = ord("0")
    changes = hash_ngrams(classes, 2) * (classes[1:] != classes[:-1])
    return np.add.reduceat(changes, starts - 1)


def _classify_repeats(words: np.ndarray) -> np.ndarray:
    kinds = np.zeros(len(words), np.int64)
    kinds[2:] = 2
    kinds[np.unique(hash_ngrams(words, 3), return_index=True)[1] + 2] = 0
    kinds[1:] += words[1:] == words[:-1]
    return kinds


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), _EPSILON)
