"""Pack documents into training sequences so that each context window contains similar texts.

The first document in a window is its *seed*. BM25 ranks the unused documents in the same shard
against the seed's terms, and they fill the window in rank order. The last one is split at the
window boundary, and its remainder seeds the next window. Only a shard's last window is partial.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm import lexical_index
from reviewrank.llm.lexical_index import SCORE_SCALE, ShardIndex, TermStatistics
from reviewrank.llm.token_ids import default_tokenizer, encoder
from reviewrank.operators.joins import repartition_if_small
from reviewrank.session import get_shuffle_partitions

SHARD_BYTES = 8 << 20

ID_BYTES = 4

# A shard larger than this multiple of the average size is packed in several batches.
_OVERSIZE_FACTOR = 2

_SHARDS_PER_TASK = 16

# Low bits of a sequence id that hold its index within the shard. The high bits hold the shard id.
_SEQUENCE_BITS = 36

_SEQUENCES_SCHEMA = """sequence_id long, ids binary, pieces array<struct<
    doc_id: long, start: long, length: long, doc_tokens: long, offset: long, score: double>>"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one ``(sequence_id, ids, pieces)`` row per sequence of at most ``window`` tokens.

    ``ids`` holds unpadded little-endian uint32 token ids. Each entry in ``pieces`` begins at
    ``offset`` in ``ids`` and covers ``length`` tokens from position ``start`` of ``doc_id``. That
    document has ``doc_tokens`` tokens, the last being ``eos_id``. ``score`` is the piece's BM25
    score against the seed, or null for the seed itself.

    Every token belongs to exactly one piece, regardless of text length. A null or empty text
    encodes to just ``eos_id``. All rows are packed, including duplicates and rows with a null id.
    Duplicates tend to be packed together, so deduplicate first. Ties go to the lowest id, and the
    result does not depend on partitioning. Other columns are ignored, and empty input returns no
    rows. Executors do not need the tokenizer file.
    """
    max_shard_bytes = (
        lexical_index.MAX_SHARD_DOCUMENTS
        * lexical_index.MIN_DOCUMENT_BYTES
        // _OVERSIZE_FACTOR
    )
    if window < 1 or not 0 < shard_bytes <= max_shard_bytes:
        raise ValueError(
            f"window must be positive, and shard_bytes from 1 to {max_shard_bytes}"
        )
    spark = docs.sparkSession
    texts = repartition_if_small(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    tokenizer_config = Path(tokenizer_file or default_tokenizer()).read_text("utf-8")
    tokenizer = spark.sparkContext.broadcast(tokenizer_config)
    term_stats = spark.sparkContext.broadcast(TermStatistics.of(texts))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for shard, batch in _rebatch_by_shard(batches, _OVERSIZE_FACTOR * shard_bytes):
            token_ids = encoder(tokenizer.value)(batch["text"])
            lengths = pc.list_value_length(token_ids).to_numpy().astype(np.int64) + 1
            order, scores = _order_for_packing(
                ShardIndex(batch["text"], term_stats.value), lengths, window
            )
            ordered_ids = token_ids.take(order)
            tokens = np.insert(
                ordered_ids.values.to_numpy(),
                ordered_ids.offsets.to_numpy()[1:],
                eos_id,
            )
            windows = _split_into_windows(
                tokens, batch["doc_id"].take(order), lengths[order], scores, window
            )
            sequence_ids = max(next_id, shard << _SEQUENCE_BITS) + np.arange(
                len(windows["ids"])
            )
            next_id = sequence_ids[-1] + 1
            yield pa.record_batch({"sequence_id": sequence_ids, **windows})

    # Assign shards round-robin; hash partitioning so few keys would skew the tasks.
    n_shards = lexical_index.count_shards(term_stats.value, shard_bytes)
    n_tasks = min(
        n_shards, max(get_shuffle_partitions(spark), n_shards // _SHARDS_PER_TASK)
    )
    return (
        lexical_index.with_shards(texts, term_stats, shard_bytes)
        .repartitionById(n_tasks, F.col("shard") % n_tasks)
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences to one row per piece, with its ``sequence_id`` and ``ids`` slice."""
    piece_token_ids = F.expr(
        f"substr(ids, {ID_BYTES} * int(offset) + 1, {ID_BYTES} * int(length))"
    )
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_token_ids
    )


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Regroup sorted rows into single-shard batches of at most ``max_bytes`` plus one text."""

    def iter_chunks() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        current_shard, n_bytes = None, 0
        for batch in batches:
            for shard_id, rows in _split_by_key(batch, batch["shard"].to_numpy()):
                sizes = lexical_index.document_bytes(rows["text"])
                ends = np.cumsum(sizes) + (n_bytes if shard_id == current_shard else 0)
                current_shard, n_bytes = shard_id, ends[-1]
                yield from (
                    (current_shard, *chunk)
                    for chunk in _split_by_key(rows, (ends - sizes) // max_bytes)
                )

    for (shard, _), chunks in groupby(iter_chunks(), itemgetter(0, 1)):
        yield shard, pa.concat_batches([rows for *_, rows in chunks])


def _split_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    starts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
    return (
        (int(keys[start]), batch[start:end])
        for start, end in pairwise([*starts, len(keys)])
    )


def _order_for_packing(
    index: ShardIndex, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices in packing order, and each document's score against its seed."""
    is_used = np.zeros(index.n, bool)
    sizes = lengths.tolist()
    order, scores, capacity = [], [], 0
    while len(order) < index.n:
        # A document ending on a window boundary leaves no remainder, so seed with the lowest id.
        candidate_scores = (
            index.search(order[-1], is_used) if capacity else np.zeros(index.n)
        )
        candidate_scores[is_used] = -1
        while len(order) < index.n:
            order.append(best := int(candidate_scores.argmax()))
            scores.append(candidate_scores[best])
            is_used[best], candidate_scores[best] = True, -1
            if (capacity := capacity - sizes[best]) <= 0:
                break
        capacity %= window
    return np.array(order), np.array(scores) / SCORE_SCALE


def _split_into_windows(
    tokens: np.ndarray,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    scores: np.ndarray,
    window: int,
) -> dict[str, pa.Array]:
    """Split concatenated document tokens into windows, returning their ``ids`` and ``pieces``."""
    doc_starts = np.cumsum(lengths) - lengths
    window_bounds = np.append(np.arange(0, len(tokens), window), len(tokens))
    piece_starts = np.union1d(doc_starts, window_bounds[:-1])
    doc_idx = np.searchsorted(doc_starts, piece_starts, "right") - 1
    offsets = piece_starts % window
    pieces = {
        "doc_id": doc_ids.take(doc_idx),
        "start": piece_starts - doc_starts[doc_idx],
        "length": np.diff(piece_starts, append=len(tokens)),
        "doc_tokens": lengths[doc_idx],
        "offset": offsets,
        "score": pa.array(scores[doc_idx], mask=offsets == 0),
    }
    byte_offsets = pa.py_buffer((ID_BYTES * window_bounds).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(tokens.astype("<u4", copy=False))]
    list_offsets = np.searchsorted(piece_starts, window_bounds).astype(np.int32)
    return {
        "ids": pa.Array.from_buffers(pa.binary(), len(window_bounds) - 1, buffers),
        "pieces": pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(pieces).to_struct_array()
        ),
    }
