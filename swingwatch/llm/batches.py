"""Executor-side helpers that split texts into bounded chunks for vectorised NumPy hashing."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate chunk size in characters, and the maximum number of texts per chunk.
CHUNK_SIZE = 1 << 18
MAX_TEXTS_PER_CHUNK = 256

_UP_TO_LAST_SPACE_RE = re.compile(r".*\s", re.DOTALL)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class CodePointBlock(NamedTuple):
    """Concatenated code points of several text parts, each padded with a space on both sides."""

    codes: np.ndarray
    part_ends: np.ndarray
    part_owners: np.ndarray

    def part_sizes(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the sorted ``positions`` fall in each part."""
        return np.diff(np.searchsorted(positions, self.part_ends), prepend=0)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the source text at each of the sorted ``positions``."""
        return np.repeat(self.part_owners, self.part_sizes(positions))


def map_text_chunks(
    texts: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a column of non-null texts, chunk by chunk, in an Arrow UDF."""

    @F.arrow_udf(result_type)
    def read_texts(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(batch)])

    # The UDF is deterministic. Marking it otherwise stops Catalyst from duplicating it in filters.
    return read_texts.asNondeterministic()(texts)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, sized to fit in the CPU cache."""
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), CHUNK_SIZE // MAX_TEXTS_PER_CHUNK
    )
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_SIZE
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts[start:stop]


def iter_blocks(texts: pa.Array, overlap: int = 0) -> Iterator[CodePointBlock]:
    """Yield the texts as code point blocks, splitting long texts across blocks at whitespace.

    Consecutive parts of a split text overlap by at least ``overlap`` characters.
    """
    parts, text_indices, size = [], [], 0
    for text_index, text in enumerate(texts.to_pylist()):
        for part in _split_text(text, overlap):
            if size > CHUNK_SIZE:
                yield _build_block(parts, text_indices)
                parts, text_indices, size = [], [], 0
            parts.append(f" {part} ")
            text_indices.append(text_index)
            size += len(part)
    if parts:
        yield _build_block(parts, text_indices)


def _split_text(text: str, overlap: int) -> Iterator[str]:
    def find_split_point(limit: int) -> int:
        match = _UP_TO_LAST_SPACE_RE.match(text, limit - CHUNK_SIZE // 4, limit)
        return match.end() if match else limit

    start = 0
    while len(text) - start > CHUNK_SIZE:
        end = find_split_point(start + CHUNK_SIZE)
        yield text[start:end]
        start = find_split_point(end - overlap)
    yield text[start:]


def _build_block(parts: list[str], text_indices: list[int]) -> CodePointBlock:
    code_points = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
    return CodePointBlock(
        code_points, np.cumsum([len(part) for part in parts]), np.array(text_indices)
    )


def to_char_array(code_points: np.ndarray) -> np.ndarray:
    """View code points as one-character strings, for use with ``numpy.strings`` predicates."""
    return code_points.view("<U1")


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of every ``n`` consecutive values, indexed by start position."""
    num_ngrams = max(len(values) - n + 1, 0)
    hashes = np.full(num_ngrams, n, np.uint64)
    for offset in range(n):
        hashes += values[offset : offset + num_ngrams]
        hashes *= _GOLDEN_RATIO
    hashes ^= hashes >> np.uint64(32)
    return hashes


def find_word_boundaries(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in a block, given a word-character mask."""
    boundaries = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def hash_words(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each word as the position-weighted sum of its trigram hashes. Separators must be 0."""
    trigram_hashes = hash_ngrams(code_points, 3) * (code_points[1:-1] != 0)
    trigram_starts = starts - 1
    weighted_hashes = trigram_hashes * np.arange(
        1, len(trigram_hashes) + 1, dtype=np.uint64
    )
    offset_corrections = np.add.reduceat(
        trigram_hashes, trigram_starts
    ) * trigram_starts.astype(np.uint64)
    return np.add.reduceat(weighted_hashes, trigram_starts) - offset_corrections


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
