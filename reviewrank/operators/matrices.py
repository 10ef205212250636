"""Multiply a sparse matrix by tall-and-skinny matrices, all stored as DataFrames.

A tall matrix has the schema ``(id, vector)``, with one short array per row. Only small
``width x width`` matrices are ever collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reviewrank.operators.blocks import (
    iter_rows,
    from_block,
    join_on_unique_key,
    collect_lists_by_key,
    block_nested_loop_join,
    serialize_block,
)
from reviewrank.operators.joins import hash_bucket
from reviewrank.session import get_parallelism, get_limit
from reviewrank.sources.scratch import release_staged, stage

# Number of entries multiplied per batch, chosen so the products fit in the CPU cache.
_ENTRIES_PER_BATCH = 2048

# Minimum block size when splitting blocks only to increase parallelism.
_MIN_BLOCK_CELLS = 8_000_000

TALL_MATRIX_SCHEMA = "id bigint, vector array<double>"

# Serialized chunks of a tall matrix, each from one hash partition. Rows sharing an id are summed.
_CHUNK_SCHEMA = "part int, piece binary"


class SparseMatrix:
    """A matrix of ``(row, column, value)`` entries with 64-bit ids, tiled for repeated products.

    Rows and columns are hash-partitioned, and each pair of partitions is stored as one tile. To
    multiply, each task holds some tiles and streams the tall matrix one partition at a time. This
    avoids shuffling the entries or a copy of each vector for every task that needs it.
    """

    def __init__(self, entries: DataFrame, n_rows: int, n_columns: int):
        spark = entries.sparkSession
        rows_per_block = get_limit(spark, "matrixBlockRows")
        min_partitions = min(
            get_parallelism(spark), n_rows * n_columns // _MIN_BLOCK_CELLS
        )
        self.n_blocks, self.n_parts = (
            max(1, min_partitions, ceil(n / rows_per_block))
            for n in (n_rows, n_columns)
        )
        block = hash_bucket("target", self.n_blocks)
        part = hash_bucket("id", self.n_parts)
        self.tiles = stage(
            entries.toDF("target", "id", "value")
            .withColumns({"block": block.cast("int"), "column_part": part.cast("int")})
            .repartitionById(self.n_blocks, "block")
            .groupBy("block", "column_part")
            .applyInArrow(_pack_tile, "block int, column_part int, tile binary")
        )
        self._factors = []

    def times(
        self, tall_matrix: DataFrame, first: "SparseMatrix | None" = None
    ) -> DataFrame:
        """Multiply by a tall matrix keyed by column id, omitting rows with no matching entries.

        If ``first`` is given, compute ``self @ first @ tall_matrix``. The rows of ``first`` must
        be the columns of this matrix.
        """
        if first and first.n_blocks != self.n_parts:
            raise ValueError(
                "The rows of the first matrix must be the columns of the second"
            )
        n_parts = (first or self).n_parts
        bucketed = tall_matrix.withColumn(
            "part", hash_bucket("id", n_parts).cast("int")
        )
        grouped = bucketed.repartitionById(n_parts, "part").groupBy("part")
        chunks = stage(grouped.applyInArrow(_pack_chunk, _CHUNK_SCHEMA))
        if first:
            chunks = stage(
                first._meet(chunks).mapInArrow(_multiply_to_chunks, _CHUNK_SCHEMA),
                replaces=chunks,
            )
        self._factors.append(chunks)
        return _sum_vectors_by_id(
            self._meet(chunks).mapInArrow(_multiply_to_rows, TALL_MATRIX_SCHEMA),
            self.n_blocks,
        )

    def release_products(self) -> None:
        """Release the staged inputs of all previous products, which invalidates those products."""
        release_staged(*self._factors)
        self._factors.clear()

    def _meet(self, chunks: DataFrame) -> DataFrame:
        return block_nested_loop_join(chunks, self.tiles).filter("part = column_part")


def multiply_by_local_matrix(
    tall_matrix: DataFrame, local_matrix: np.ndarray
) -> DataFrame:
    """Multiply every row vector by a small local matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_record_batch(batch["id"], as_matrix(batch) @ local_matrix)

    return tall_matrix.mapInArrow(multiply, TALL_MATRIX_SCHEMA)


def compute_gram_matrix(tall_matrix: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X`` by summing per-partition results row by row."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (x.T @ x for x in map(as_matrix, batches)), np.zeros((width, width))
        )
        yield to_record_batch(np.arange(width), total)

    rows = (
        _sum_vectors_by_id(
            tall_matrix.mapInArrow(compute_partial_gram, TALL_MATRIX_SCHEMA)
        )
        .toArrow()
        .sort_by("id")
    )
    return as_matrix(rows) if len(rows) else np.zeros((width, width))


def _sum_vectors_by_id(partial_sums: DataFrame, *n_partitions: int) -> DataFrame:
    """Sum the vectors that have the same id."""
    partitioned = partial_sums.repartition(*n_partitions, "id")
    grouped_entries = partitioned.selectExpr(
        "array(id) AS target", "array(1D) AS value", "vector"
    )
    return grouped_entries.mapInArrow(_sum_block_vectors, TALL_MATRIX_SCHEMA)


def _sum_block_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc = _VectorAccumulator()
    for batch in batches:
        acc.add(batch)
    if len(acc.ids):
        yield to_record_batch(acc.ids, acc.vectors)


def _pack_tile(entries: pa.Table) -> pa.Table:
    tile = serialize_block(
        collect_lists_by_key(entries.select(["id", "target", "value"]), "id"), "zstd"
    )
    return entries[:1].select(["block", "column_part"]).append_column("tile", [[tile]])


def _pack_chunk(rows: pa.Table) -> pa.Table:
    chunk = serialize_block(rows.select(["id", "vector"]).combine_chunks(), None)
    return rows[:1].select(["part"]).append_column("piece", [[chunk]])


def _multiply(batches: Iterator[pa.RecordBatch]) -> dict[int, pa.RecordBatch]:
    """Compute the partial products for one task's tiles, keyed by row block."""
    accumulators = defaultdict(_VectorAccumulator)
    for block, tile, chunk in iter_rows(batches, "block", "tile", "piece"):
        if joined := join_on_unique_key(from_block(tile), from_block(chunk), "id"):
            accumulators[block.as_py()].add(joined)
    return {
        block: to_record_batch(acc.ids, acc.vectors)
        for block, acc in accumulators.items()
    }


def _multiply_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _multiply(batches).values()


def _multiply_to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, rows in _multiply(batches).items():
        chunk = serialize_block(pa.Table.from_batches([rows]), None)
        yield pa.record_batch({"part": pa.array([block], pa.int32()), "piece": [chunk]})


class _VectorAccumulator:
    """Running sums of ``value * vector``, grouped by ``target``."""

    def __init__(self):
        self.ids = np.empty(0, np.int64)
        self.vectors = np.empty((0, 1))

    def add(self, batch: pa.RecordBatch | pa.Table) -> None:
        vectors = as_matrix(batch)
        targets = pc.list_flatten(batch["target"]).to_numpy()
        order = np.argsort(targets, kind="stable")
        source_idx = np.arange(len(batch)).repeat(
            pc.list_value_length(batch["target"]).to_numpy()
        )[order]
        values = pc.list_flatten(batch["value"]).to_numpy()[order]

        if len(ids := np.union1d(self.ids, targets)) > len(self.ids):
            resized = np.zeros((len(ids), vectors.shape[1]))
            resized[np.searchsorted(ids, self.ids)] = self.vectors
            self.ids, self.vectors = ids, resized
        sums = self.vectors
        target_idx = np.searchsorted(ids, targets[order])
        for start in range(0, len(target_idx), _ENTRIES_PER_BATCH):
            span = slice(start, start + _ENTRIES_PER_BATCH)
            unique_idx, group_starts = np.unique(target_idx[span], return_index=True)
            sums[unique_idx] += np.add.reduceat(
                vectors[source_idx[span]] * values[span, None], group_starts
            )


def as_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the ``vector`` column of tall-matrix rows to a 2D NumPy array."""
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def to_record_batch(ids, vectors: np.ndarray) -> pa.RecordBatch:
    """Build a record batch of tall-matrix rows from ids and their vectors."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    list_array = pa.ListArray.from_arrays(offsets, vectors.ravel())
    return pa.record_batch([ids, list_array], ["id", "vector"])
