"""Score document quality by nearest-neighbour voting in a latent semantic space."""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from reviewrank.llm.training import sample_examples
from reviewrank.llm.words import (
    in_repeated_ngram,
    map_texts,
    mix64,
    split_words,
    iter_text_batches,
    find_ngram_starts,
)

_WORD_TERMS, _SHAPE_TERMS = 1536, 512
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS

# Unit vectors are scaled to this norm and rounded. Their dot products are then integers that
# float32 represents exactly, so neither scores nor ties depend on batch boundaries.
_VECTOR_NORM = 2048

# Shape codes for a word's first and last bytes. Letters and digits map to their character class.
_SHAPE_LOOKUP = np.arange(256, dtype=np.uint64)
_SHAPE_LOOKUP[list(digits.encode())] = ord("0")
_SHAPE_LOOKUP[list(ascii_uppercase.encode())] = ord("A")
_SHAPE_LOOKUP[[*ascii_lowercase.encode(), *range(128, 256)]] = ord("a")


class QualityModel(NamedTuple):
    """A k-NN model holding the latent space projection and the labelled document embeddings."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def score(self, text: Column) -> Column:
        """Return the similarity-weighted fraction of a text's nearest neighbours with label 1.

        The search is exact over all labelled documents. Ties with the k-th neighbour also vote,
        and only positive similarities count. A text with no such neighbour, such as a null or blank
        one, scores 0. A model with no examples scores every text 0.5, so it rejects nothing.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(tuple(self))
        return map_texts(
            lambda texts: QualityModel(*broadcast_model.value).vote(texts),
            text,
            "double",
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Project a batch of texts into the latent space."""
        return _normalize_and_quantize(_term_vectors(texts) @ self.projection)

    def vote(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts by weighted k-NN voting."""
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        similarities = self.embed(texts) @ self.vectors.T
        k = min(self.n_neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k]
        text_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(kth_similarity, 1)[:, None]
        )
        weights = similarities[text_idx, neighbour_idx]
        positive_votes = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(texts)
        )
        return pa.array(
            positive_votes / np.maximum(np.bincount(text_idx, weights, len(texts)), 1)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_dimensions: int = 48,
    n_neighbours: int = 7,
    max_rows: int = 4096,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Fit the latent space on a sample of labelled documents and embed them.

    ``max_rows`` and ``max_bytes`` limit the sample (see ``sample_examples``) and therefore the
    broadcast size: at most ``max_rows + 2048`` vectors of length ``n_dimensions``.
    """
    texts, sample_labels = sample_examples(docs, labels, max_rows, max_bytes)
    batches = [texts[batch_slice] for batch_slice in iter_text_batches(texts)]
    term_matrix = np.concatenate(
        [np.zeros((0, _N_TERMS), np.float32), *map(_term_vectors, batches)]
    )
    projection = _top_singular_vectors(term_matrix, n_dimensions)
    vectors = _normalize_and_quantize(term_matrix @ projection)
    return QualityModel(projection, vectors, sample_labels, n_neighbours)


def _term_vectors(texts: pa.Array) -> np.ndarray:
    """Build unit vectors from square-root counts of hashed words and language-agnostic word shapes.

    A shape encodes a word's first and last bytes, whether it is short, and whether it is a repeat.
    """
    words = split_words(texts)
    hashes, text_idx = words.hashes(), words.owners()
    bigram_ends = find_ngram_starts(text_idx, 2) + 1
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[bigram_ends] = hashes[bigram_ends] == hashes[bigram_ends - 1]
    flags = (
        4 * is_repeat
        + 2 * in_repeated_ngram(hashes, text_idx, 3)
        + (words.ends - words.starts < 4)
    )
    char_classes = (
        _SHAPE_LOOKUP[words.data[words.starts]] << 8
        | _SHAPE_LOOKUP[words.data[words.ends - 1]]
    )
    shapes = (
        mix64(char_classes << 3 | flags.astype(np.uint64)) % _SHAPE_TERMS + _WORD_TERMS
    )
    flat_idx = text_idx * _N_TERMS + np.stack([hashes % _WORD_TERMS, shapes]).astype(
        np.int64
    )
    counts = np.bincount(flat_idx.ravel(), minlength=len(texts) * _N_TERMS).reshape(
        -1, _N_TERMS
    )
    totals = np.maximum(2 * np.diff(words.bounds), 1).astype(np.float32)
    return np.sqrt(counts.astype(np.float32) / totals[:, None])


def _top_singular_vectors(term_matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using seeded subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_N_TERMS, 2 * n_components), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(term_matrix.T @ (term_matrix @ basis)).Q
    reduced = (term_matrix @ basis).astype(np.float64)
    return basis @ np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, -n_components:]


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(vectors * _VECTOR_NORM / np.where(norms > 0, norms, 1)).astype(
        np.float32
    )
