"""A BM25 inverted index, partitioned into bounded-size shards of similar documents.

Term weights and the average document length are computed over the whole corpus. Documents are
sharded by their *anchor*, a term selected by IDF-weighted MinHash. The probability that two
documents share an anchor approximates the weighted overlap of their vocabularies.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.scoring import saturated_tf
from reviewrank.llm.words import ALPHANUMERIC, map_texts, split_words, iter_text_batches
from reviewrank.session import get_parallelism

# Number of slots in the count-min sketch of terms, fixed regardless of vocabulary size.
HASH_SLOTS = 1 << 20

# Minimum size counted for each document, which bounds the number of documents per shard.
MIN_DOCUMENT_BYTES = 2 << 10

# Scores are fixed-point integers at this scale, so summation order cannot affect the ranking.
SCORE_SCALE = 1024

# A posting stores the document index in its low bits and the term hash in the remaining bits.
_DOCUMENT_BITS = 16
MAX_SHARD_DOCUMENTS = 1 << _DOCUMENT_BITS

# Document, word and byte totals are stored after the slot counts. All are shuffled in blocks.
_TOTALS_SLICE = slice(HASH_SLOTS, HASH_SLOTS + 3)
_BLOCK_SLOTS = 256
_BLOCKS = HASH_SLOTS // _BLOCK_SLOTS + 1
_COUNTS_SCHEMA = "block bigint, counts binary"

# Frequent anchors are salted into buckets, sized so that at least this many fit in a shard.
_CELLS_PER_SHARD = 4

# Terms found in more than this fraction of a shard's documents are stored as dense rows.
_COMMON_TERM_RATIO = 1 / 24


@dataclass(frozen=True)
class TermStatistics:
    """Corpus totals and ``df``, the summed document frequency of the terms in each hash slot."""

    df: np.ndarray
    n_documents: int
    n_words: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "TermStatistics":
        """Compute statistics over the full ``text`` of every document."""
        partial_counts = docs.select("text").mapInArrow(_count_terms, _COUNTS_SCHEMA)
        n_partitions = min(_BLOCKS, get_parallelism(docs.sparkSession))
        totals = partial_counts.repartition(n_partitions, "block").mapInArrow(
            _merge_counts, _COUNTS_SCHEMA
        )
        counts = _sum_count_blocks(totals.toArrow().to_batches())
        return cls(
            counts[:HASH_SLOTS].astype(np.float32), *counts[_TOTALS_SLICE].tolist()
        )

    def holders(self, terms: np.ndarray) -> np.ndarray:
        """Estimate each term's document frequency. Overestimates if both its slots collide."""
        return np.minimum(*map(self.df.take, _hash_slots(terms)), dtype=np.float64)

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Compute the non-negative variant of BM25's IDF from document frequencies."""
        return np.log1p(
            (np.maximum(self.n_documents - doc_freqs, 0) + 0.5) / (doc_freqs + 0.5)
        )


def with_shards(
    docs: DataFrame, broadcast_stats: Broadcast, shard_bytes: int
) -> DataFrame:
    """Add ``shard`` to ``(doc_id, text)``. Shards hold ``shard_bytes`` of text on average."""
    stats: TermStatistics = broadcast_stats.value
    n_shards = count_shards(stats, shard_bytes)
    docs_per_bucket = max(1, stats.n_documents // (n_shards * _CELLS_PER_SHARD))
    anchor = map_texts(
        lambda texts: _select_anchor_terms(texts, broadcast_stats.value),
        F.col("text"),
        "term long, holders long",
    )
    salt = f"pmod(xxhash64(doc_id, text), anchor.holders div {docs_per_bucket} + 1)"
    shard = F.expr(f"int(pmod(xxhash64(anchor.term, {salt}), {n_shards}))")
    return docs.withColumn("anchor", anchor).withColumn("shard", shard).drop("anchor")


def count_shards(stats: TermStatistics, shard_bytes: int) -> int:
    """Return the number of shards needed for the corpus."""
    return max(1, ceil(stats.n_bytes / shard_bytes))


def document_bytes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte size for shard sizing, at least ``MIN_DOCUMENT_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return np.maximum(sizes, MIN_DOCUMENT_BYTES)


class ShardIndex:
    """An inverted index of one shard, with a forward index for using documents as queries."""

    def __init__(
        self, texts: pa.Array, stats: TermStatistics, k1: float = 1.2, b: float = 0.75
    ):
        self.n = len(texts)
        terms, doc_indices, tf = _postings(texts)
        doc_lengths = np.bincount(doc_indices, tf, self.n)
        term_starts = np.flatnonzero(np.diff(terms, prepend=-1))
        doc_freqs = np.diff(term_starts, append=len(terms))
        scaled_idf = SCORE_SCALE * stats.idf(stats.holders(terms[term_starts]))
        avgdl = max(stats.n_words, 1) / max(stats.n_documents, 1)
        impact = np.rint(
            np.repeat(scaled_idf, doc_freqs)
            * saturated_tf(tf, doc_lengths[doc_indices], avgdl, k1, b)
        )
        self.holder = doc_indices.astype(np.uint16)
        self.impact = impact.astype(np.float32)

        term_indices = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        is_common = doc_freqs > max(1, _COMMON_TERM_RATIO * self.n)
        common_postings, self.common_edges = self._by_document(is_common[term_indices])
        self.dense_row = (np.cumsum(is_common) - 1)[term_indices[common_postings]]
        self.columns = np.arange(self.n)
        dense_dtype = np.min_scalar_type(int(impact.max(initial=0)))
        self.dense = np.zeros((is_common.sum(), self.n), dense_dtype)
        self.dense[self.dense_row, doc_indices[common_postings]] = impact[
            common_postings
        ]
        self.sum_type = (
            np.int32 if self.dense.sum(axis=0).max(initial=0) < 2**31 else np.int64
        )

        # Skip terms that occur in only one document, since they cannot match any other.
        rare_postings, self.rare_edges = self._by_document(
            (~is_common & (doc_freqs > 1))[term_indices]
        )
        self.list_start = term_starts[term_indices[rare_postings]]
        self.list_size = doc_freqs[term_indices[rare_postings]]

    def search(self, query_doc: int, is_used: np.ndarray) -> np.ndarray:
        """Score each unused document against the distinct terms of ``query_doc``.

        Once a document is marked in ``is_used``, it must stay marked in later calls.
        """
        if 4 * (self.n - np.count_nonzero(is_used)) < 3 * len(self.columns):
            keep_mask = ~is_used[self.columns]
            self.columns, self.dense = self.columns[keep_mask], self.dense.compress(
                keep_mask, axis=1
            )
        rows = self.dense_row[
            self.common_edges[query_doc] : self.common_edges[query_doc + 1]
        ]
        rare_slice = slice(self.rare_edges[query_doc], self.rare_edges[query_doc + 1])
        sizes = self.list_size[rare_slice]
        postings = (self.list_start[rare_slice] + sizes - sizes.cumsum()).repeat(sizes)
        postings += np.arange(len(postings))
        scores = np.zeros(self.n)
        scores[self.columns] = self.dense.take(rows, axis=0).sum(
            axis=0, dtype=self.sum_type
        )
        return scores + np.bincount(
            self.holder.take(postings), self.impact.take(postings), self.n
        )

    def _by_document(self, mask: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Return the selected posting indices sorted by document, and each document's offset."""
        selected = np.flatnonzero(mask)
        doc_indices = self.holder[selected]
        offsets = np.append(0, np.cumsum(np.bincount(doc_indices, minlength=self.n)))
        return (
            selected[np.argsort(doc_indices.astype(np.uint16), kind="stable")],
            offsets.tolist(),
        )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of each lowercased word, ignoring punctuation."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    return (words.hashes() >> (_DOCUMENT_BITS + 1)).view(np.int64), words.owners()


def _postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ``(term, document index, tf)`` for at most ``MAX_SHARD_DOCUMENTS`` texts."""
    occurrences = [np.empty(0, np.int64)]
    for batch_slice in iter_text_batches(texts):
        terms, doc_indices = _hash_terms(texts[batch_slice])
        occurrences.append(
            (terms << _DOCUMENT_BITS) + (doc_indices + batch_slice.start)
        )
    postings, tf = np.unique(np.concatenate(occurrences), return_counts=True)
    return postings >> _DOCUMENT_BITS, postings & (MAX_SHARD_DOCUMENTS - 1), tf


def _hash_slots(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return terms & (HASH_SLOTS - 1), (terms // HASH_SLOTS) & (HASH_SLOTS - 1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BLOCKS * _BLOCK_SLOTS, np.int64)
    for batch in batches:
        for batch_slice in iter_text_batches(batch["text"]):
            texts = batch["text"][batch_slice]
            terms, _, tf = _postings(texts)
            np.add.at(counts, np.concatenate(_hash_slots(terms)), 1)
            counts[_TOTALS_SLICE] += len(texts), tf.sum(), document_bytes(texts).sum()
    return _pack_count_blocks(counts)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _pack_count_blocks(_sum_count_blocks(batches))


def _pack_count_blocks(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    blocks = counts.astype("<i8", copy=False).reshape(_BLOCKS, -1)
    nonzero_block_ids = np.flatnonzero(blocks.any(axis=1))
    packed = pa.array(
        [blocks[block_id].tobytes() for block_id in nonzero_block_ids], pa.binary()
    )
    yield pa.record_batch({"block": nonzero_block_ids, "counts": packed})


def _sum_count_blocks(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros((_BLOCKS, _BLOCK_SLOTS), np.int64)
    for batch in batches:
        for block_id, block in zip(batch["block"].to_pylist(), batch["counts"]):
            counts[block_id] += np.frombuffer(block.as_buffer(), "<i8")
    return counts.ravel()


def _select_anchor_terms(texts: pa.Array, stats: TermStatistics) -> pa.StructArray:
    """Return each text's anchor and its document frequency. Texts sharing no terms get term 0."""
    terms, doc_indices = _hash_terms(texts)
    doc_freqs = stats.holders(terms)
    is_shared = doc_freqs > 1
    terms = terms[is_shared]
    doc_indices = doc_indices[is_shared]
    doc_freqs = doc_freqs[is_shared]
    weighted_hashes = terms / stats.idf(doc_freqs)
    min_hashes = np.full(len(texts), np.inf)
    np.minimum.at(min_hashes, doc_indices, weighted_hashes)
    is_min = weighted_hashes == min_hashes[doc_indices]
    anchors = np.zeros(len(texts), np.int64)
    anchor_freqs = np.full(len(texts), stats.n_documents)
    anchors[doc_indices[is_min]], anchor_freqs[doc_indices[is_min]] = (
        terms[is_min],
        doc_freqs[is_min],
    )
    return pa.StructArray.from_arrays([anchors, anchor_freqs], ["term", "holders"])
