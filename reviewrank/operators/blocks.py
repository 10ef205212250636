"""Serialize size-bounded Arrow tables as binary blocks and join them without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def serialize_block(table: pa.Table, compression: str | None = "lz4") -> bytes:
    """Serialize a table to Arrow IPC bytes, which Spark handles as one opaque binary value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_block(block: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by ``serialize_block``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_py(), options=options).read_all()


def block_nested_loop_join(
    streamed: DataFrame, buffered: DataFrame, n_partitions: int = 1
) -> DataFrame:
    """Cross join two DataFrames without a shuffle.

    Each task holds one partition of ``buffered`` and scans one coalesced partition of ``streamed``.
    A shuffle join would write each row to disk once per pairing; this join only rereads it.
    """
    return streamed.coalesce(n_partitions).crossJoin(
        buffered.hint("shuffle_replicate_nl")
    )


def iter_rows(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple[pa.Scalar, ...]]:
    """Yield the selected columns of each row as a tuple, without copying the data."""
    for batch in batches:
        yield from zip(*batch.select(columns).columns)


def rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into contiguous tables of about ``n_rows`` rows each."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= n_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def collect_lists_by_key(table: pa.Table, key: str, *scalar_columns: str) -> pa.Table:
    """Group by ``key`` and collect all other columns except ``scalar_columns`` into lists.

    ``scalar_columns`` are assumed to be constant per key and keep their first value.
    """
    group_ids = pc.dictionary_encode(table[key].combine_chunks()).indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    offsets = np.cumulative_sum(np.bincount(group_ids), include_initial=True).astype(
        np.int32
    )

    def aggregate_column(name: str) -> pa.Array:
        values = table[name].combine_chunks()
        if name in (key, *scalar_columns):
            return values.take(order[offsets[:-1]])
        return pa.ListArray.from_arrays(offsets, values.take(order))

    return pa.table({name: aggregate_column(name) for name in table.column_names})


def join_on_unique_key(left: pa.Table, right: pa.Table, key: str) -> pa.Table:
    """Inner join two Arrow tables. The join key must be unique in ``right``."""
    right_idx = pc.index_in(left[key], right[key].combine_chunks())
    left = left.filter(right_idx.is_valid())
    right = right.drop_columns(key).take(right_idx.drop_null())
    return pa.table(
        [*left.columns, *right.columns], [*left.column_names, *right.column_names]
    )
