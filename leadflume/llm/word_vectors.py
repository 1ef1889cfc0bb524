"""Word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000), with per-document pooling.

Each term has a fixed, sparse index vector with a few +1 and -1 entries. Its context vector is the sum of its
neighbours' index vectors across the corpus, so terms that occur in similar contexts get similar vectors.

Each word maps to two terms: its spelling and its shape (the character classes it contains, starts with and ends with,
plus its binned length). The shape provides a fallback signal for rare words. Terms are hashed into a fixed number of
buckets, so there is no vocabulary to collect or truncate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflume.llm.characters import SPACE, Characters, segment_ids, segment_positions
from leadflume.llm.tasks import (
    Columns,
    lengths_to_offsets,
    map_batches,
    iter_text_slices,
    sanitize_text,
)

SHAPE_BUCKETS = 1024
SIGNS = (1, -1, 1, -1)
WORD_BATCH_SIZE = 4096
# Word length bins used in shapes: 1, 2-3, 4-5, 6-15 and 16+ characters.
LENGTH_BIN_EDGES = (2, 4, 6, 16)
# Hash multipliers for the characters of a word, indexed by position modulo 64.
POSITION_MULTIPLIERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one vector per spelling bucket, followed by one per shape bucket."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        """The number of features that `pool` returns per text."""
        return 2 * (self.table.shape[1] + 3)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one row of pooled features per text, or all zeros for a text with no words.

        For both spellings and shapes, the features are the mean vector, its norm, the norm expected for uncorrelated
        vectors, and the mean similarity of adjacent vectors. The last three measure repetition regardless of the words.
        """
        offsets, term_arrays = hash_word_terms(texts, len(self.table))
        pooled = np.zeros((len(texts), self.pooled_width), np.float32)
        for i in np.flatnonzero(np.diff(offsets)):
            pooled[i] = np.concatenate(
                [
                    self._pool(terms[offsets[i] : offsets[i + 1]])
                    for terms in term_arrays
                ]
            )
        return pooled

    def _pool(self, terms: np.ndarray) -> np.ndarray:
        mean = np.zeros(self.table.shape[1])
        similarity = 0.0
        for start in range(0, len(terms), WORD_BATCH_SIZE):
            vectors = self.table.take(
                terms[start : start + WORD_BATCH_SIZE + 1], axis=0
            )
            mean += np.einsum("wd->d", vectors[:WORD_BATCH_SIZE]) / len(terms)
            similarity += np.einsum("wd,wd->", vectors[1:], vectors[:-1]) / len(terms)
        return np.append(mean, [np.linalg.norm(mean), len(terms) ** -0.5, similarity])


def learn_word_vectors(
    docs: DataFrame,
    dimensions: int = 48,
    spelling_buckets: int = 16384,
    window: int = 1,
    seed: int = 0,
) -> WordVectors:
    """Learn word vectors from `text` in one unsupervised pass, summing contexts of `window` words on each side.

    Each task accumulates into one integer table, so shuffle and output sizes are fixed regardless of word frequency,
    and the result is independent of partitioning. A term with no neighbours falls back to its index vector.
    """
    n_buckets = spelling_buckets + SHAPE_BUCKETS
    places = index_vector_positions(n_buckets, dimensions, seed)
    texts = docs.select(sanitize_text().alias("text"))
    partial_sums = map_batches(
        texts,
        partial(_sum_contexts, places, dimensions, window),
        "term long, sums array<long>",
    )
    sums = (
        partial_sums.groupBy("term")
        .agg(*(F.expr(f"sum(sums[{dim}])") for dim in range(dimensions)))
        .toArrow()
    )

    index, context = np.zeros((2, n_buckets, dimensions))
    index[np.arange(n_buckets), places] = np.array(SIGNS)[:, None]
    terms, *columns = (column.to_numpy() for column in sums.columns)
    context[terms] = np.column_stack(columns)
    # Frequent neighbours bias all contexts in one direction. Project it out, since only the residual is discriminative.
    common_direction = _l2_normalize(context.sum(axis=0))
    context -= np.outer((context * common_direction).sum(axis=1), common_direction)
    return WordVectors(
        _l2_normalize(_l2_normalize(context) + _l2_normalize(index)).astype(np.float32)
    )


def index_vector_positions(
    n_buckets: int, dimensions: int, seed: int = 0
) -> np.ndarray:
    """Return the random position of each entry of `SIGNS` in each bucket's index vector."""
    return (
        np.random.default_rng(seed)
        .random((dimensions, n_buckets))
        .argsort(axis=0)[: len(SIGNS)]
        .astype(np.int16)
    )


def hash_word_terms(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return per-text word offsets, and the spelling bucket and shape bucket of each word."""
    characters = Characters(texts)
    starts, ends = characters.words
    non_space_mask = ~characters.are(SPACE)
    word_offsets = lengths_to_offsets(ends - starts)
    weighted_codes = characters.codes[non_space_mask] * POSITION_MULTIPLIERS.take(
        segment_positions(word_offsets) & 63
    )
    shape_features = (
        np.bitwise_or.reduceat(characters.classes[non_space_mask], word_offsets[:-1]),
        characters.classes[starts],
        characters.classes[ends - 1],
        np.searchsorted(LENGTH_BIN_EDGES, ends - starts, "right"),
    )
    shape_hashes = sum(
        feature.astype(np.uint64) * multiplier
        for feature, multiplier in zip(shape_features, POSITION_MULTIPLIERS)
    )
    spelling_hashes = np.add.reduceat(weighted_codes, word_offsets[:-1])
    spelling_buckets = n_buckets - SHAPE_BUCKETS
    buckets = _hash_to_buckets(
        spelling_hashes, spelling_buckets
    ), spelling_buckets + _hash_to_buckets(shape_hashes, SHAPE_BUCKETS)
    return np.searchsorted(starts, characters.bounds), buckets


def _sum_contexts(
    places: np.ndarray, dimensions: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sums = np.zeros((places.shape[1], dimensions), np.int64)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            for terms, neighbours in _iter_context_pairs(
                batch["text"][row_slice], len(sums), window
            ):
                row_offsets = terms * dimensions
                for positions, sign in zip(places, SIGNS):
                    np.add.at(
                        sums.reshape(-1), row_offsets + positions.take(neighbours), sign
                    )
    nonzero_terms = np.flatnonzero(sums.any(axis=1))
    yield {
        "term": nonzero_terms,
        "sums": pa.FixedSizeListArray.from_arrays(
            sums[nonzero_terms].reshape(-1), dimensions
        ),
    }


def _iter_context_pairs(
    texts: pa.Array, n_buckets: int, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets, term_arrays = hash_word_terms(texts, n_buckets)
    text_ids = segment_ids(offsets)
    for distance in range(1, window + 1):
        is_same_text = text_ids[:-distance] == text_ids[distance:]
        for terms in term_arrays:
            left = terms[:-distance][is_same_text]
            right = terms[distance:][is_same_text]
            yield left, right
            yield right, left


def _hash_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
