"""MinHash signatures and pairwise comparison of two bounded blocks of texts within one task."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewrank.llm.words import slice_by_cost, enumerate_runs, hash_ngrams, split_words

# Number of MinHash values compared between posterior checks.
_STEP = 32

# Maximum number of elements in a temporary pairwise array.
_MAX_CELLS = 1 << 21

# Shingles shared by at least one in this many pairs are cheaper to count by matrix multiplication.
_DENSE_RATIO = 256


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold, LSH parameters and pruning tolerance for near-duplicate search.

    With the defaults, a pair exactly at the threshold has a false negative rate of about 1 in
    100,000 (it shares no band or is pruned). The rate is lower for more similar pairs, and pairs
    below the threshold are never matched.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    @property
    def n_values(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_values

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and document indices for lowercased texts, including duplicates."""
        words = split_words(pc.utf8_lower(texts))
        n_words = np.diff(words.bounds)
        padding = self.shingle_words - 1
        # Zero-pad each text so that a short text still yields one shingle of all its words.
        padded_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        padded_hashes[np.arange(len(words.starts)) + padding * words.owners()] = (
            words.hashes()
        )
        doc_indices, offsets = enumerate_runs(
            np.maximum(n_words - padding, n_words > 0)
        )
        positions = words.bounds[doc_indices] + padding * doc_indices + offsets
        return hash_ngrams(padded_hashes, self.shingle_words)[positions], doc_indices

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature (two bytes per value), or null if it has no words."""
        shingles, doc_indices = self.shingles(texts)
        doc_starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
        hashes = shingles.astype(np.uint32)
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=self.n_values, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, doc_starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        truncated_hashes = (min_hashes * multipliers >> 16).astype("<u2")
        signature_by_doc = dict(
            zip(doc_indices[doc_starts].tolist(), map(bytes, truncated_hashes))
        )
        return pa.array(map(signature_by_doc.get, range(len(texts))), pa.binary())

    def checkpoints(self) -> dict[int, int]:
        """Map the number of values compared to the minimum matches needed to avoid pruning.

        After m matches in n values, the posterior of the similarity under a uniform prior is
        Beta(m + 1, n - m + 1), whose mass above t is P[Binomial(n + 1, t) <= m].
        """
        t, min_matches = self.threshold, {}
        for n in [*range(_STEP, self.n_values, _STEP), self.n_values]:
            pmf = (comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n))
            min_matches[n] = sum(cdf < self.tolerance for cdf in accumulate(pmf))
        return min_matches

    def similarities(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Compute exact Jaccard similarity for all left-right pairs. Every text must have words."""
        left_sets, right_sets = (
            sort_and_deduplicate_shingles(*self.shingles(texts))
            for texts in (left, right)
        )
        intersections = _intersection_sizes(
            left_sets, right_sets, (len(left), len(right))
        )
        size_sums = np.add.outer(np.bincount(left_sets[1]), np.bincount(right_sets[1]))
        return intersections / (size_sums - intersections)


def prune_pairs(
    candidates: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    checkpoints: dict[int, int],
) -> np.ndarray:
    """Return a mask of the candidate pairs from two signature blocks that pass every checkpoint.

    A signature is skipped once all of its pairs have been pruned.
    """
    candidates, matches = candidates.copy(), np.zeros(candidates.shape, np.uint16)
    for start, stop in pairwise([0, *checkpoints]):
        rows = np.flatnonzero(candidates.any(1))
        columns = np.flatnonzero(candidates.any(0))
        left_values = left[rows, start:stop].T.copy()
        right_values = right[columns, start:stop].T.copy()
        new_matches = np.zeros((len(rows), len(columns)), np.uint8)
        chunk_size = max(1, _MAX_CELLS // max(new_matches.size, 1))
        for offset in range(0, stop - start, chunk_size):
            chunk = slice(offset, offset + chunk_size)
            is_equal = left_values[chunk, :, None] == right_values[chunk, None, :]
            new_matches += is_equal.view(np.uint8).sum(0, dtype=np.uint8)
        matches[np.ix_(rows, columns)] += new_matches
        candidates &= matches >= checkpoints[stop]
    return candidates


def sort_and_deduplicate_shingles(
    shingles: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by shingle and drop duplicates within each document."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = doc_indices[order]
    is_first = np.append(
        True, (shingles[1:] != shingles[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    )
    return shingles[is_first], doc_indices[is_first]


def _intersection_sizes(
    left: tuple, right: tuple, shape: tuple[int, int]
) -> np.ndarray:
    """Compute pairwise intersection sizes for two ``sort_and_deduplicate_shingles`` results."""
    (left_shingles, left_docs), (right_shingles, right_docs) = left, right
    _, left_counts = _find_sorted_ranges(left_shingles, left_shingles)
    right_starts, right_counts = _find_sorted_ranges(right_shingles, left_shingles)
    is_common = left_counts * right_counts * _DENSE_RATIO >= shape[0] * shape[1]
    intersections = np.zeros(shape)

    common_shingles = np.unique(left_shingles[is_common])
    for chunk in slice_by_cost(np.full(len(common_shingles), max(shape)), _MAX_CELLS):
        left_matrix = _build_incidence_matrix(
            left_shingles, left_docs, common_shingles[chunk], shape[0]
        )
        intersections += left_matrix.T @ _build_incidence_matrix(
            right_shingles, right_docs, common_shingles[chunk], shape[1]
        )

    rare_indices = np.flatnonzero(~is_common & (right_counts > 0))
    for chunk in slice_by_cost(right_counts[rare_indices], _MAX_CELLS):
        run_indices, offsets = enumerate_runs(right_counts[rare_indices[chunk]])
        positions = rare_indices[chunk][run_indices]
        np.add.at(
            intersections.ravel(),
            left_docs[positions] * shape[1]
            + right_docs[right_starts[positions] + offsets],
            1.0,
        )
    return intersections


def _find_sorted_ranges(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of each ``wanted`` value in a sorted array."""
    starts = np.searchsorted(sorted_values, wanted)
    return starts, np.searchsorted(sorted_values, wanted, "right") - starts


def _build_incidence_matrix(
    shingles: np.ndarray, doc_indices: np.ndarray, wanted: np.ndarray, n_docs: int
) -> np.ndarray:
    """Build the binary shingle-by-document incidence matrix for the ``wanted`` shingles."""
    starts, counts = _find_sorted_ranges(shingles, wanted)
    rows, offsets = enumerate_runs(counts)
    matrix = np.zeros((len(wanted), n_docs), np.float32)
    matrix[rows, doc_indices[starts[rows] + offsets]] = 1
    return matrix
