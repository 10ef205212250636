"""Exact top-k search for many queries at once.

A plain join on terms produces a row for every query, place and shared term. Instead, queries are
partitioned into blocks and places into shards, each serialized as one value of bounded size, and
the shards are staged once. A task holds one block in memory and streams a subset of the shards (a
lane). It multiplies each tile (the block joined with one shard on term) in NumPy and keeps only
each query's running top ``k``. The full set of query-place pairs is never materialized as rows,
and no tile is ever written to disk.

With many shards, queries that ``essential_terms`` pruning can resolve skip the tile search,
provided a sample shows that there are enough of them. The result is the same either way.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.scoring import SCORE_DECIMALS
from reviewrank.operators.blocks import (
    iter_rows,
    from_block,
    rebatch,
    join_on_unique_key,
    collect_lists_by_key,
    block_nested_loop_join,
    serialize_block,
)
from reviewrank.operators.essential_terms import EssentialTerms
from reviewrank.operators.joins import hash_bucket, lookup_join, filter_by_keys
from reviewrank.operators.tile_kernel import (
    TopKAccumulator,
    best_of_tile,
    best_sharers,
    score_candidates,
)
from reviewrank.session import get_parallelism, get_limit
from reviewrank.sources.scratch import stage, stage_and_count

# Approximate maximum number of shards read by one task.
_LANE_WIDTH = 64

# Minimum block size when splitting only to increase parallelism.
_MIN_BLOCK_ENTRIES = 50_000

# Number of queries sampled to decide whether pruning is worthwhile.
_SAMPLE_QUERY_COUNT = 1000

# A task buffers this many entries before splitting them into one compressed chunk per block.
_ENTRIES_PER_BATCH = 1_000_000

_BLOCK_SCHEMA = "block_no int, block binary"
_SCORE_SCHEMA = "row_id bigint, offering_id bigint, candidate_id bigint, score double"


def plain_value(value, dl, avgdl):
    """Return ``value`` unchanged, which is a posting's impact in a plain dot product."""
    return value


@dataclass(frozen=True)
class TileSearch:
    """Scores ``sum(weight * impact(value, dl, avgdl))`` over shared terms, excluding self-matches.

    ``weights`` is ``(row_id, offering_id, term, weight)`` and has ``n_entries`` rows. ``postings``
    is ``(candidate_id, term, value)``. If ``impact`` needs them, they also include ``avgdl`` per
    query and ``dl`` per place. ``impact`` must be 0 for a value of 0, and may grow at most
    proportionally to ``avgdl``. Unless ``zeros_compete`` is set, only places with a positive score
    are returned.
    """

    weights: DataFrame
    postings: DataFrame
    n_entries: int
    n_postings: int
    n_places: int
    impact: Callable = plain_value
    zeros_compete: bool = True
    # Cache of staged shards, shared with searches derived from this one.
    _stored: dict = field(default_factory=dict, compare=False, repr=False)

    @property
    def n_shards(self) -> int:
        """Number of shards needed to stay within the per-tile place and posting limits."""
        spark = self.weights.sparkSession
        shards_for_places = self.n_places / get_limit(spark, "tilePlaces")
        return ceil(
            max(
                1, shards_for_places, self.n_postings / get_limit(spark, "tilePostings")
            )
        )

    @property
    def n_blocks(self) -> int:
        """Number of blocks needed to stay within the per-tile query term limit and use all cores."""
        spark = self.weights.sparkSession
        blocks_for_cores = min(
            get_parallelism(spark) / self.n_shards, self.n_entries / _MIN_BLOCK_ENTRIES
        )
        return ceil(
            max(
                1, blocks_for_cores, self.n_entries / get_limit(spark, "tileQueryTerms")
            )
        )

    def contenders(self, k: int) -> DataFrame:
        """Return ``(row_id, offering_id, candidate_id, score)``, including each query's top ``k``."""
        cost_in_shards = get_limit(self.weights.sparkSession, "pruningShards")
        if self.n_shards <= cost_in_shards:
            return self.in_all_shards(k)
        pruner = EssentialTerms(self, k)
        resolved_ratio = pruner.settle(self.sample(_SAMPLE_QUERY_COUNT)).count() / (
            k * _SAMPLE_QUERY_COUNT
        )
        if resolved_ratio * self.n_shards <= cost_in_shards:
            return self.in_all_shards(k)
        resolved = stage(pruner.settle(self))
        unresolved = lookup_join(
            self.weights, resolved.select("row_id"), "row_id", "anti", bound=resolved
        )
        return resolved.union(self._with_weights(unresolved).in_all_shards(k))

    def in_all_shards(self, k: int) -> DataFrame:
        """Return ``contenders`` by searching every shard for every query."""
        kernel = partial(
            best_of_tile, impact=self.impact, zeros_compete=self.zeros_compete
        )
        return self._search(kernel, k, _group_by_term)

    def among_sharers(self, k: int, n_terms: int) -> DataFrame:
        """Search with each query's top ``n_terms`` by weight. Cost scales with matching places."""
        kernel = partial(best_sharers, impact=self.impact)
        return self._search(
            kernel, k, partial(_group_top_weights_by_term, n_terms=n_terms)
        )

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Compute exact scores for the distinct ``(row_id, candidate_id)`` pairs that share a term.

        Each pair is shuffled as a single id in its query's block, so no terms are duplicated.
        """
        impact = self.impact
        valid_pairs = pairs.select("row_id", "candidate_id").dropna()

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, shard in _iter_tiles(batches):
                yield from score_candidates(block, shard, impact).to_batches()

        query_rows = self.weights.unionByName(valid_pairs, allowMissingColumns=True)
        return self._tiles(query_rows, _group_by_query, _group_by_place).mapInArrow(
            score_partition, _SCORE_SCHEMA
        )

    def impact_in(self, rows: DataFrame, avgdl: float = 1.0) -> Column:
        """Return the impact of each row's ``value``, using the ``avgdl`` column if present."""
        dl = F.greatest("dl", F.lit(1)) if "dl" in rows.columns else F.lit(1)
        return self.impact(
            F.col("value"), dl, F.col("avgdl") if "avgdl" in rows.columns else avgdl
        )

    def sample(self, n_queries: int) -> "TileSearch":
        """Return this search restricted to a deterministic sample of its queries."""
        query_ids = (
            self.weights.select("row_id").distinct().orderBy(F.hash("row_id"), "row_id")
        )
        return self._with_weights(
            self.weights.join(F.broadcast(query_ids.limit(n_queries)), "row_id")
        )

    def of_places(self, candidates: DataFrame, n_places: int) -> "TileSearch":
        """Restrict the search to a staged table's ``candidate_id`` values, at most ``n_places``."""
        postings, n_postings = stage_and_count(
            filter_by_keys(self.postings, candidates, "candidate_id")
        )
        return replace(
            self, postings=postings, n_postings=n_postings, n_places=n_places
        )

    def _search(self, kernel: Callable, k: int, build_block: Callable) -> DataFrame:
        tiles = self._tiles(self.weights, build_block, _group_by_term)
        return tiles.mapInArrow(
            partial(_search_lane, kernel=kernel, k=k), _SCORE_SCHEMA
        )

    def _with_weights(self, weights: DataFrame) -> "TileSearch":
        weights, n_entries = stage_and_count(weights)
        return replace(self, weights=weights, n_entries=n_entries)

    def _tiles(
        self, query_rows: DataFrame, build_block: Callable, build_shard: Callable
    ) -> DataFrame:
        """Build the blocks and shards and cross join them into ``(block_no, block, shard)``."""
        n_blocks, n_shards = self.n_blocks, self.n_shards
        if (key := (self.postings, n_shards, build_shard)) not in self._stored:
            self._stored[key] = stage(
                _pack_blocks(self.postings, "candidate_id", n_shards, build_shard)
            )
        shards = self._stored[key].selectExpr("block AS shard")
        lanes_for_cores = ceil(get_parallelism(query_rows.sparkSession) / n_blocks)
        n_lanes = max(lanes_for_cores, ceil(n_shards / _LANE_WIDTH))
        return block_nested_loop_join(
            shards, _pack_blocks(query_rows, "row_id", n_blocks, build_block), n_lanes
        )


def _pack_blocks(
    entries: DataFrame, partition_key: str, n_blocks: int, build_block: Callable
) -> DataFrame:
    """Hash-partition the entries into ``(block_no, block)`` rows, with one task per block.

    Entries are shuffled as compressed columns, which are much smaller than the equivalent rows.
    """

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        rows = pa.concat_tables(map(from_block, chunks["block"]))
        block = serialize_block(build_block(rows), "zstd")
        return pa.table({"block_no": chunks["block_no"][:1], "block": [block]})

    bucketed = entries.withColumn(
        "block_no", hash_bucket(partition_key, n_blocks).cast("int")
    )
    chunks = bucketed.mapInArrow(_pieces, _BLOCK_SCHEMA).repartitionById(
        n_blocks, "block_no"
    )
    return chunks.groupBy("block_no").applyInArrow(merge_chunks, _BLOCK_SCHEMA)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in rebatch(batches, _ENTRIES_PER_BATCH):
        block_nos = entries["block_no"].to_numpy()
        entries = entries.drop_columns("block_no")
        order = np.argsort(block_nos, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(block_nos[order])) + 1):
            chunk = serialize_block(entries.take(rows), "zstd")
            yield pa.record_batch({"block_no": block_nos[rows[:1]], "block": [chunk]})


def _group_by_term(entries: pa.Table) -> pa.Table:
    return collect_lists_by_key(entries, "term")


def _group_top_weights_by_term(weights: pa.Table, n_terms: int) -> pa.Table:
    """Group each query's ``n_terms`` highest weights by term, breaking ties by ascending term."""
    quantized = np.rint(weights["weight"].to_numpy() * 10.0**SCORE_DECIMALS)
    keys = pa.table(
        {"row_id": weights["row_id"], "level": -quantized, "term": weights["term"]}
    )
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    row_ids = weights["row_id"].to_numpy()[order]
    rank = np.arange(len(order)) - row_ids.searchsorted(row_ids)
    return _group_by_term(weights.take(order[rank < n_terms]))


def _group_by_place(postings: pa.Table) -> pa.Table:
    return _build_sparse_vectors(postings, "candidate_id", "dl")


def _group_by_query(rows: pa.Table) -> pa.Table:
    """Build each query's vector and candidate list from a union of weight rows and pair rows."""
    is_pair = pc.field("candidate_id").is_valid()
    candidates = collect_lists_by_key(
        rows.filter(is_pair).select(["row_id", "candidate_id"]), "row_id"
    )
    weights = rows.filter(~is_pair).drop_columns("candidate_id")
    return join_on_unique_key(
        _build_sparse_vectors(weights, "row_id", "offering_id", "avgdl"),
        candidates,
        "row_id",
    )


def _build_sparse_vectors(entries: pa.Table, *key_columns: str) -> pa.Table:
    """Return one row per key, with its terms sorted by their codes in the block's dictionary."""
    terms = pc.dictionary_encode(entries["term"].combine_chunks())
    encoded = entries.drop_columns("term").append_column("term", terms)
    return collect_lists_by_key(
        encoded.take(np.argsort(terms.indices.to_numpy())), *key_columns
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield ``(block, shard)`` for tiles with queries, deserializing a task's block only once."""
    current_block_no = None
    for block_no, block, shard in iter_rows(batches, "block_no", "block", "shard"):
        if block_no.as_py() != current_block_no:
            current_block_no = block_no.as_py()
            queries = from_block(block)
        if queries:
            yield queries, from_block(shard)


def _search_lane(
    batches: Iterator[pa.RecordBatch], kernel: Callable, k: int
) -> Iterator[pa.RecordBatch]:
    top_k = TopKAccumulator(k)
    for block, shard in _iter_tiles(batches):
        if tile := join_on_unique_key(block, shard, "term"):
            top_k.add(kernel(tile, k, floors=top_k.floors))
    if top_k.found:
        yield from top_k.found.to_batches()
