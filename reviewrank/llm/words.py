"""Tokenize batches of texts and hash words and n-grams into flat NumPy uint64 arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a word delimited by ASCII whitespace. Behaves the same in Java and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Body of a Java regex character class for scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsKhmer}\p{IsLao}\p{IsMyanmar}\p{IsThai}"
)

# Lookup tables marking the UTF-8 bytes that belong to a word. NON_SPACE is equivalent to
# ``WORD_PATTERN``; ALPHANUMERIC also treats ASCII punctuation as a delimiter.
NON_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Target batch size in bytes. Each text counts as at least 2 KiB.
_BATCH_BYTES = 1 << 20
_MIN_TEXT_BYTES = 2 << 10

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks."""
        word_idx, chunk_idx = enumerate_runs((self.ends - self.starts + 7) >> 3)
        offsets = self.starts[word_idx] + 8 * chunk_idx
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        chunks = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_idx] - offsets, 8)]
        )
        position_salt = (self.ends[word_idx] - offsets).astype(
            np.uint64
        ) * _GOLDEN_RATIO
        return np.add.reduceat(
            mix64(chunks + position_salt), np.flatnonzero(chunk_idx == 0)
        )


def split_words(texts: pa.Array, is_word_byte: np.ndarray = NON_SPACE) -> WordSpans:
    """Tokenize all texts into word spans in one vectorized pass. Null texts yield no words."""
    filled = pc.fill_null(texts.cast(pa.string()), "")
    # Padding separates the texts and keeps 8-byte reads in bounds from any offset in a word.
    padded = pc.binary_join_element_wise(filled, " " * 8, "")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1])
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per sliding window of ``n`` consecutive values."""
    combined = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def find_ngram_starts(text_indices: np.ndarray, n: int) -> np.ndarray:
    """Return the start positions of the n-grams that do not cross a text boundary."""
    end_text_indices = text_indices[n - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


def in_repeated_ngram(
    hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    starts = find_ngram_starts(text_indices, n)
    keys = hash_ngrams(hashes, n)[starts] + text_indices[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    mask = np.zeros(len(hashes), bool)
    for offset in range(n):
        mask[repeated_starts + offset] = True
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices that cost at most ``limit``, excluding their last element."""
    slice_ids = (np.cumsum(costs) - costs) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, sized to keep intermediate arrays within a few dozen MB."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return slice_by_cost(np.maximum(sizes, _MIN_TEXT_BYTES), _BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of bounded size."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in iter_text_batches(texts)]
        )

    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF again.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(text)
