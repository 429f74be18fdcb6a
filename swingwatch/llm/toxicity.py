"""Toxicity scoring with a recurrent network over overlapping sliding windows of each text.

Each word is encoded as its word embedding plus the mean embedding of its character n-grams, so
out-of-vocabulary and altered spellings still carry signal. The network produces non-negative
evidence for each window, and a text's score increases with the total. The most toxic window counts
in full, so one abusive passage is not diluted by a long text. The others get a chance penalty, so
scattered abuse accumulates but weak signals in a clean text do not grow with its length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swingwatch.llm.batches import (
    CodePointBlock,
    iter_blocks,
    to_char_array,
    hash_ngrams,
    map_text_chunks,
    iter_chunks,
    concat_ranges,
    find_word_boundaries,
    hash_words,
)
from swingwatch.llm.corpus import (
    sample_labelled_documents,
    repartition_small_corpus,
    valid_utf8_text,
)
from swingwatch.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
WORD_FEATURES, GRAM_FEATURES, UNITS = 8, 8, 12
GRAM_SIZE, GRAM_BUCKETS = 4, 1 << 15

# Baseline log-odds for a text with no evidence of toxicity.
CLEAN_LOGIT = -6.0

# With many windows, some score high by chance. Every logit except the text's highest is reduced
# by this factor times the log of the text's window count.
CHANCE_PENALTY = 1.0

# A word needs this document frequency to get its own embedding. It is initialised as toxic if it
# is over-represented in toxic texts by more than MIN_Z_SCORE standard deviations.
MIN_DOCUMENT_FREQUENCY = 3
MIN_Z_SCORE = 3.0

# Longer texts are sampled less often, and a batch of them counts as several training steps.
LONG_TEXT_BYTES = 1 << 14

# Clean and toxic texts sampled per batch, regardless of class imbalance.
BATCH_SIZES = (24, 8)
NETWORK_RATE, VECTOR_RATE = 0.01, 0.3

_WINDOWS_AT_ONCE, _WINDOW_MULTIPLE = 512, 64


class ToxicityModel(NamedTuple):
    """Sorted word hashes, word and n-gram embeddings, and network weights.

    Row 0 of ``word_vectors`` is reserved for out-of-vocabulary words.
    """

    vocabulary: np.ndarray
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: Weights


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 4000,
    sample_characters: int = 1 << 24,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a bounded sample of the labelled documents, where label 1 means toxic.

    The limits of ``sample_labelled_documents`` apply to each label separately. The same rows
    produce the same model regardless of partitioning.
    """
    sample = sample_labelled_documents(
        documents, labels, sample_size, sample_characters, per_label=True
    )
    table = sample.toArrow().sort_by("draw")
    return train(table["text"].combine_chunks(), table["label"].to_numpy(), steps, seed)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 that depends only on each row's full text.

    Null texts and texts without letters or digits get the minimum score, about 0.002, as do all
    texts if the model was trained without toxic examples. An existing ``score`` column is replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(toxicity(texts, ToxicityModel(*broadcast_model.value)))

    return repartition_small_corpus(documents).withColumn(
        "score", map_text_chunks(valid_utf8_text(), score_batch, "double")
    )


def toxicity(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return the toxicity score of each text."""
    text_ids = np.zeros(0, np.int64)
    logits = np.zeros(0)
    for block in _iter_lowercase_blocks(texts) if model.network else ():
        encoded = EncodedBlock(block, model)
        text_ids = np.append(text_ids, encoded.owners)
        logits = np.append(logits, encoded.logits())
    return _aggregate_window_scores(
        text_ids, _apply_chance_penalty(text_ids, logits), len(texts)
    )


class EncodedBlock:
    """A block's sliding windows and the input embedding of each distinct word in them."""

    def __init__(self, block: CodePointBlock, model: ToxicityModel):
        self._model = model
        codes, starts, ends = _tokenise(block)
        hashes, word_ids = np.unique(hash_words(codes, starts), return_inverse=True)
        occurrence = np.empty(len(hashes), np.int64)
        occurrence[word_ids] = np.arange(len(starts))
        self._rows = _lookup_vocabulary_rows(hashes, model.vocabulary)
        # N-grams include the separator on each side of the word. Single-character words have none.
        self._gram_counts = np.maximum((ends - starts)[occurrence] + 3 - GRAM_SIZE, 0)
        ngrams = hash_ngrams(codes, GRAM_SIZE)[
            concat_ranges(starts[occurrence] - 1, self._gram_counts)
        ]
        self._grams = (ngrams % GRAM_BUCKETS).astype(np.int64)
        self._inputs = self._look_up()
        positions, self.owners = _windows(block.part_sizes(starts), block.part_owners)
        self._windows = np.append(word_ids, len(hashes))[positions]

    def logits(self) -> np.ndarray:
        """Return the network's logit for each window."""
        # Matrix products round leftover columns differently, so pad by repeating the last window.
        count = len(self.owners)
        windows = np.minimum(np.arange(count + -count % _WINDOW_MULTIPLE), count - 1)
        batches = np.split(
            windows, range(_WINDOWS_AT_ONCE, len(windows), _WINDOWS_AT_ONCE)
        )
        return np.concatenate([self.run(batch).logits for batch in batches])[:count]

    def run(self, windows: np.ndarray, *, for_training: bool = False) -> ForwardPass:
        """Run a forward pass over the selected windows."""
        inputs = self._inputs.take(self._windows[:, windows], axis=0)
        return ForwardPass(self._model.network, inputs, for_training=for_training)

    def move_vectors(self, windows: np.ndarray, deltas: np.ndarray) -> None:
        """Apply the windows' input deltas to the model's word and n-gram embeddings in place."""
        words, inverse = np.unique(self._windows[:, windows], return_inverse=True)
        summed = np.zeros((len(words), deltas.shape[2]), np.float32)
        np.add.at(summed, inverse, deltas)
        is_word = words < len(self._rows)
        words, (word_deltas, ngram_deltas) = words[is_word], np.hsplit(
            summed[is_word], [WORD_FEATURES]
        )
        self._model.word_vectors[self._rows[words]] += word_deltas * (
            self._rows[words, None] > 0
        )
        counts = self._gram_counts[words]
        ngrams = self._grams[
            concat_ranges(np.cumsum(self._gram_counts)[words] - counts, counts)
        ]
        delta_per_ngram = ngram_deltas / np.maximum(counts, 1)[:, None].astype(
            np.float32
        )
        np.add.at(
            self._model.gram_vectors, ngrams, np.repeat(delta_per_ngram, counts, axis=0)
        )

    def _look_up(self) -> np.ndarray:
        """Return one embedding per distinct word, plus a final zero row to pad short windows."""
        inputs = np.zeros(
            (len(self._rows) + 1, WORD_FEATURES + GRAM_FEATURES), np.float32
        )
        inputs[:-1, :WORD_FEATURES] = self._model.word_vectors.take(self._rows, axis=0)
        words_with_ngrams = np.flatnonzero(self._gram_counts)
        counts = self._gram_counts[words_with_ngrams]
        vectors = self._model.gram_vectors.take(self._grams, axis=0)
        sums = np.add.reduceat(vectors, np.cumsum(counts) - counts)
        inputs[words_with_ngrams, WORD_FEATURES:] = sums / counts[:, None]
        return inputs


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Train a model by minimising log loss, with learning rates that decay linearly to zero."""
    rng = np.random.default_rng(seed)
    vocabulary, toxicity_prior = _build_vocabulary(texts, labels)
    word_vectors = np.zeros((len(vocabulary) + 1, WORD_FEATURES), np.float32)
    word_vectors[1:, 0] = toxicity_prior
    gram_vectors = np.zeros((GRAM_BUCKETS, GRAM_FEATURES), np.float32)
    if not labels.any():
        return ToxicityModel(vocabulary, word_vectors, gram_vectors, {})
    network = init_weights(WORD_FEATURES + GRAM_FEATURES, UNITS, rng)
    model = ToxicityModel(vocabulary, word_vectors, gram_vectors, network)
    optimiser = Adam(network)
    sizes = pc.binary_length(texts).to_numpy()
    sampling_weights = {
        label: (labels == label) / np.maximum(sizes, LONG_TEXT_BYTES)
        for label in set(labels)
    }
    step = 0
    while step < steps:
        sample_counts = sum(
            rng.multinomial(BATCH_SIZES[label], w / w.sum())
            for label, w in sampling_weights.items()
        )
        batch = np.flatnonzero(sample_counts)
        loss_weights = sample_counts[batch] / sample_counts.sum()
        _train_step(
            model,
            optimiser,
            texts.take(batch),
            labels[batch],
            loss_weights,
            pace=1 - step / steps,
        )
        step += max(sizes[batch].sum() / (sum(BATCH_SIZES) * LONG_TEXT_BYTES), 1)
    return model


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    texts: pa.Array,
    labels: np.ndarray,
    loss_weights: np.ndarray,
    pace: float,
) -> None:
    """Run one gradient step, weighting each window by its effect on its text's score."""
    encoded_blocks = [
        EncodedBlock(block, model) for block in _iter_lowercase_blocks(texts)
    ]
    text_ids = np.concatenate([encoded.owners for encoded in encoded_blocks])
    logits = np.concatenate([encoded.logits() for encoded in encoded_blocks])
    logits = _apply_chance_penalty(text_ids, logits)
    errors = (
        _aggregate_window_scores(text_ids, logits, len(texts)) - labels
    ) * loss_weights
    logit_grads = (errors[text_ids] * sigmoid(logits)).astype(np.float32)
    block_ends = np.cumsum([len(encoded.owners) for encoded in encoded_blocks])
    total_grads = dict.fromkeys(model.network, 0.0)
    for encoded, block_grads in zip(encoded_blocks, np.split(logit_grads, block_ends)):
        windows = np.flatnonzero(block_grads)
        weight_grads, input_grads = encoded.run(windows, for_training=True).gradients(
            block_grads[windows]
        )
        encoded.move_vectors(windows, -VECTOR_RATE * pace * input_grads)
        total_grads = {
            name: total_grads[name] + weight_grads[name] for name in total_grads
        }
    optimiser.descend(total_grads, NETWORK_RATE * pace)


def _build_vocabulary(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of sufficiently frequent words and a toxicity prior for each.

    The prior measures a word's association with toxic texts beyond chance. Labels apply to whole
    texts, so without this initialisation the network would be very slow to find the relevant words.
    """
    word_hashes = [np.zeros(0, np.uint64)]
    word_labels = [np.zeros(0)]
    for label in (0, 1):
        for chunk in iter_chunks(texts.filter(labels == label)):
            for block in _iter_lowercase_blocks(chunk):
                codes, starts, _ = _tokenise(block)
                hashes = hash_words(codes, starts)
                _, unique_indices = np.unique(
                    hashes + block.owners(starts).astype(np.uint64), True
                )
                word_hashes.append(hashes[unique_indices])
                word_labels.append(np.full(len(unique_indices), label))
    hashes, word_ids = np.unique(np.concatenate(word_hashes), return_inverse=True)
    doc_freq = np.bincount(word_ids)
    toxic_freq = np.bincount(word_ids, np.concatenate(word_labels))
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    toxic_rate = (toxic_freq + base_rate) / (doc_freq + 1)
    toxic_llr = np.log(toxic_rate / base_rate)
    clean_llr = np.log((1 - toxic_rate) / (1 - base_rate))
    z_scores = np.sqrt(
        2 * np.abs(toxic_freq * toxic_llr + (doc_freq - toxic_freq) * clean_llr)
    )
    prior = np.maximum(np.minimum(z_scores - MIN_Z_SCORE, toxic_llr - clean_llr), 0)
    return (
        hashes[doc_freq >= MIN_DOCUMENT_FREQUENCY],
        prior[doc_freq >= MIN_DOCUMENT_FREQUENCY],
    )


def _lookup_vocabulary_rows(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    rows = np.searchsorted(vocabulary, hashes, side="right")
    return rows * (np.append(np.uint64(0), vocabulary)[rows] == hashes)


def _iter_lowercase_blocks(texts: pa.Array) -> Iterator[CodePointBlock]:
    """Yield lower-cased text blocks. Parts of a long text overlap by far more than a window."""
    return iter_blocks(pc.utf8_lower(texts), overlap=32 * WINDOW_WORDS)


def _tokenise(block: CodePointBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points with non-alphanumerics zeroed, and the word start and end offsets."""
    is_word = np.strings.isalnum(to_char_array(block.codes))
    return block.codes * is_word, *find_word_boundaries(is_word)


def _windows(sizes: np.ndarray, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build sliding windows over text parts whose word counts are ``sizes``.

    Return the word position at each step of each window (-1 for padding) and each window's text ID.
    """
    overflow = np.maximum(sizes - WINDOW_WORDS, 0)
    counts = (sizes > 0) - (-overflow // WINDOW_STRIDE)
    part_ids = np.repeat(np.arange(len(sizes)), counts)
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[part_ids] + WINDOW_STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    positions = starts + np.arange(WINDOW_WORDS)[:, None]
    return np.where(positions < ends[part_ids], positions, -1), text_ids[part_ids]


def _apply_chance_penalty(text_ids: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Penalise every logit except each text's highest. ``text_ids`` must be in ascending order."""
    penalty = CHANCE_PENALTY * np.log(np.bincount(text_ids)[text_ids])
    penalty[np.lexsort((-logits, text_ids))[np.searchsorted(text_ids, text_ids)]] = 0
    return logits - penalty


def _aggregate_window_scores(
    text_ids: np.ndarray, logits: np.ndarray, texts: int
) -> np.ndarray:
    return sigmoid(CLEAN_LOGIT + np.bincount(text_ids, np.logaddexp(0, logits), texts))
