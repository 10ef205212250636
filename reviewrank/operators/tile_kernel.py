"""The sparse matrix product that one task runs on one tile of a ``TileSearch``.

Rare terms are scored exactly from their postings. Common terms are first approximated with dense
float32 rows, which is several times faster, and then rescored exactly for the few places whose
estimate is within its error bound of the top k.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reviewrank.functions.scoring import SCORE_DECIMALS, SCORE_TOLERANCE

# A term is common if it occurs in at least this fraction of a shard's places.
_COMMON_FRACTION = 1 / 32

# Common terms in at least this fraction of the queries are scored in one matrix product per chunk.
_POPULAR_FRACTION = 1 / 16

# Relative width of an avgdl band. Queries in a band share one approximation of the dense rows.
_LENGTH_BAND = 0.01

# Queries are scored in chunks of about this many entries, including a fixed overhead per query.
_CHUNK_ENTRIES = 32_768
_ENTRIES_PER_QUERY = 256

# Approximate number of sparse products computed per chunk.
_CHUNK_PRODUCTS = 1 << 17

_EPSILON = float(np.finfo(np.float32).eps)
_TINY = float(np.finfo(np.float32).tiny)


def best_of_tile(
    tile: pa.Table,
    k: int,
    impact: Callable,
    zeros_compete: bool = True,
    floors: pd.Series | None = None,
) -> pa.Table:
    """Return each query's top ``k`` places and exact scores from one row of lists per shared term.

    ``floors`` maps each ``row_id`` to a score threshold. Places scoring below it may be omitted.
    """
    queries = _Queries.of(tile, floors)
    shard = _Shard(tile, impact, zeros_compete, queries.n)
    results = []
    for band in queries.bands():
        shard.estimate_for(np.median(band.avgdl))
        results += [shard.best(chunk, k) for chunk in band.chunks()]
    return _to_arrow_table(results)


def best_sharers(
    tile: pa.Table, k: int, impact: Callable, floors: pd.Series | None = None
) -> pa.Table:
    """Like ``best_of_tile`` for short posting lists, but rank only places with a matching term."""
    queries, results = _Queries.of(tile, floors), []
    posting_place, ids = pd.factorize(_flatten_column(tile, "candidate_id"), sort=True)
    dl = np.maximum(_get_value_per_vector(tile, "dl", posting_place), 1)
    value = _flatten_column(tile, "value")
    doc_freq = _get_list_lengths(tile, "candidate_id")
    offsets = np.append(0, np.cumsum(doc_freq))
    for chunk in map(
        queries.take,
        _split_into_chunks(queries.total(doc_freq[queries.term]), _CHUNK_PRODUCTS),
    ):
        entry, posting = _expand_ranges(offsets, chunk.term)
        query = chunk.query[entry]
        place = posting_place[posting]
        term_scores = chunk.weight[entry] * impact(
            value[posting], dl[place], chunk.avgdl[query]
        )
        pair, keys = pd.factorize(query * len(ids) + place)
        (query, place), score = np.divmod(keys, len(ids)), np.bincount(
            pair, term_scores
        )
        meets_threshold = score >= chunk.floor[query] - 2 * SCORE_TOLERANCE
        eligible = np.flatnonzero(
            meets_threshold & (ids[place] != chunk.own_ids[query])
        )
        top = eligible[
            _select_top_k(query[eligible], place[eligible], score[eligible], k)[0]
        ]
        top_query = query[top]
        results.append(
            (
                chunk.row_ids[top_query],
                chunk.own_ids[top_query],
                ids[place[top]],
                score[top],
            )
        )
    return _to_arrow_table(results)


def score_candidates(queries: pa.Table, places: pa.Table, impact: Callable) -> pa.Table:
    """Score the places in each query's ``candidate_id`` list that share a term with the query.

    Both tables have one row per vector. The terms of a pair's shorter vector are looked up in the
    longer one, so a very large place needs no more lookups than its queries have terms.
    """
    ids = places["candidate_id"].to_numpy()
    place = pd.Index(ids).get_indexer(_flatten_column(queries, "candidate_id"))
    query = np.repeat(
        np.arange(len(queries)), _get_list_lengths(queries, "candidate_id")
    )[place >= 0]
    place = place[place >= 0]
    weight = _flatten_column(queries, "weight")
    value = _flatten_column(places, "value")
    avgdl = _get_column_or_ones(queries, "avgdl")
    dl = np.maximum(_get_column_or_ones(places, "dl"), 1)

    score = np.zeros(len(query))
    has_shared_term = np.zeros(len(query), bool)
    for pair, entry, posting in _Terms(queries).shared_with(
        _Terms(places), query, place
    ):
        term_scores = weight[entry] * impact(
            value[posting], dl[place[pair]], avgdl[query[pair]]
        )
        np.add.at(score, pair, term_scores)
        has_shared_term[pair] = True
    query_columns = (
        queries[name].to_numpy()[query] for name in ("row_id", "offering_id")
    )
    return _to_arrow_table([(*query_columns, ids[place], score)]).filter(
        has_shared_term
    )


class TopKAccumulator:
    """Each query's running top ``k`` places, with the k-th score as its pruning threshold."""

    def __init__(self, k: int):
        self.k, self.found, self.floors = k, None, None

    def add(self, results: pa.Table) -> None:
        """Merge one tile's results into the running top ``k``."""
        if self.found:
            results = pa.concat_tables([self.found, results])
        row_id, place, score = (
            results[name].to_numpy() for name in ("row_id", "candidate_id", "score")
        )
        top, rank = _select_top_k(row_id, place, score, self.k)
        kth = top[rank == self.k - 1]
        self.found, self.floors = results.take(top), pd.Series(score[kth], row_id[kth])


class _Terms:
    """The dictionary-encoded terms of a table of vectors, sorted by code within each vector."""

    def __init__(self, vectors: pa.Table):
        terms = pc.list_flatten(vectors["term"]).combine_chunks()
        self.names = terms.dictionary
        self.term = terms.indices.to_numpy()
        self.sizes = _get_list_lengths(vectors, "term")
        self.edges = np.append(0, np.cumsum(self.sizes))
        self.keys = np.repeat(np.arange(len(vectors)) << 32, self.sizes) + self.term

    def shared_with(
        self, other: "_Terms", rows: np.ndarray, other_rows: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(pair, entry, other_entry)`` index arrays for the terms each pair shares."""
        is_shorter = self.sizes[rows] <= other.sizes[other_rows]
        yield from self._look_up(other, rows, other_rows, np.flatnonzero(is_shorter))
        for pair, other_entry, entry in other._look_up(
            self, other_rows, rows, np.flatnonzero(~is_shorter)
        ):
            yield pair, entry, other_entry

    def _look_up(
        self,
        other: "_Terms",
        rows: np.ndarray,
        other_rows: np.ndarray,
        pairs: np.ndarray,
    ) -> Iterator[tuple]:
        other_codes = pc.index_in(self.names, other.names).fill_null(-1).to_numpy()
        for chunk in _split_into_chunks(self.sizes[rows[pairs]], _CHUNK_PRODUCTS):
            range_idx, entry = _expand_ranges(self.edges, rows[pairs[chunk]])
            pair = pairs[chunk][range_idx]
            keys = (other_rows[pair] << 32) + other_codes[self.term[entry]]
            other_entry = np.minimum(other.keys.searchsorted(keys), len(other.keys) - 1)
            is_match = other.keys[other_entry] == keys
            yield pair[is_match], entry[is_match], other_entry[is_match]


@dataclass
class _Queries:
    """Sparse query vectors: four per-query arrays, then three per-entry arrays sorted by query."""

    row_ids: np.ndarray
    own_ids: np.ndarray
    avgdl: np.ndarray
    floor: np.ndarray
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def __post_init__(self):
        self.n = len(self.row_ids)
        self.edges = np.searchsorted(self.query, np.arange(self.n + 1))

    @classmethod
    def of(cls, tile: pa.Table, floors: pd.Series | None) -> "_Queries":
        query, row_ids = pd.factorize(_flatten_column(tile, "row_id"))
        own_ids, avgdl = (
            _get_value_per_vector(tile, name, query)
            for name in ("offering_id", "avgdl")
        )
        term = np.repeat(np.arange(len(tile)), _get_list_lengths(tile, "row_id"))
        order = np.argsort(query, kind="stable")
        floor = (
            pd.Series(floors, dtype=float)
            .reindex(row_ids, fill_value=-np.inf)
            .to_numpy()
        )
        entries = query[order], term[order], _flatten_column(tile, "weight")[order]
        return cls(row_ids, own_ids, avgdl, floor, *entries)

    def bands(self) -> Iterator["_Queries"]:
        band = np.floor(np.log(self.avgdl) / _LENGTH_BAND)
        return (self.take(np.flatnonzero(band == value)) for value in np.unique(band))

    def chunks(self) -> Iterator["_Queries"]:
        return map(
            self.take,
            _split_into_chunks(
                np.diff(self.edges) + _ENTRIES_PER_QUERY, _CHUNK_ENTRIES
            ),
        )

    def only(self, mask: np.ndarray) -> "_Queries":
        """Return the same queries with their entries filtered by ``mask``."""
        entries = self.query[mask], self.term[mask], self.weight[mask]
        return _Queries(self.row_ids, self.own_ids, self.avgdl, self.floor, *entries)

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.query, entry_values, self.n)

    def take(self, indices: np.ndarray) -> "_Queries":
        query, entry = _expand_ranges(self.edges, indices)
        per_query = (
            x[indices] for x in (self.row_ids, self.own_ids, self.avgdl, self.floor)
        )
        return _Queries(*per_query, query, self.term[entry], self.weight[entry])


class _Shard:
    """A tile's postings by term, with places sorted by id and common terms also as dense rows."""

    def __init__(
        self, tile: pa.Table, impact: Callable, zeros_compete: bool, n_queries: int
    ):
        self.impact = impact
        self.zeros_compete = zeros_compete
        self.place, self.ids = pd.factorize(
            _flatten_column(tile, "candidate_id"), sort=True
        )
        self.n = len(self.ids)
        self.dl = np.maximum(_get_value_per_vector(tile, "dl", self.place), 1)
        self.value = _flatten_column(tile, "value")
        self.signed = self.value.min() < 0

        doc_freq = _get_list_lengths(tile, "candidate_id")
        self.edges = np.append(0, np.cumsum(doc_freq))
        self.is_common = doc_freq >= _COMMON_FRACTION * self.n
        is_popular = self.is_common & (
            _get_list_lengths(tile, "row_id") >= _POPULAR_FRACTION * n_queries
        )
        terms = np.append(
            np.flatnonzero(is_popular), np.flatnonzero(self.is_common & ~is_popular)
        )
        self.n_popular = is_popular.sum()
        self.dense_row = np.zeros(len(tile), int)
        self.dense_row[terms] = np.arange(len(terms))
        row, posting = _expand_ranges(self.edges, terms)
        self.dense = np.zeros((self.is_common.sum(), self.n))
        self.dense[row, self.place[posting]] = self.value[posting]

    def estimate_for(self, avgdl: float) -> None:
        """Precompute the dense rows' impacts in float32 for queries close to this ``avgdl``."""
        self.rough_avgdl = avgdl
        self.rough = self.impact(self.dense, self.dl, avgdl).astype(np.float32)
        self.rough_peak = np.abs(self.rough).max(axis=1)

    def best(self, queries: _Queries, k: int) -> tuple[np.ndarray, ...]:
        """Return the output columns of ``best_of_tile`` for one chunk of queries."""
        is_common = self.is_common[queries.term]
        common = queries.only(is_common)
        rare_scores = self._sum_rare(queries.only(~is_common))
        estimate = rare_scores.astype(np.float32)
        error_bound = self._add_estimate(estimate, common)
        query, place = self._within_reach(estimate, error_bound, queries, k)
        score = rare_scores[query, place] + self._sum_common(common, query, place)

        top, _ = _select_top_k(query, place, score, k)
        top_query = query[top]
        return (
            queries.row_ids[top_query],
            queries.own_ids[top_query],
            self.ids[place[top]],
            score[top],
        )

    def _sum_rare(self, rare: _Queries) -> np.ndarray:
        """Return the exact query-by-place score matrix for the rare terms."""
        entry, posting = _expand_ranges(self.edges, rare.term)
        query = rare.query[entry]
        place = self.place[posting]
        impact = self.impact(self.value[posting], self.dl[place], rare.avgdl[query])
        sums = np.bincount(
            query * self.n + place, rare.weight[entry] * impact, rare.n * self.n
        )
        return sums.reshape(rare.n, self.n)

    def _add_estimate(self, estimate: np.ndarray, common: _Queries) -> np.ndarray:
        """Add approximate common-term scores in place and return each query's error bound."""
        row = self.dense_row[common.term]
        weight = common.weight.astype(np.float32)
        is_popular = row < self.n_popular
        query_matrix = np.zeros((common.n, self.n_popular), np.float32)
        np.add.at(
            query_matrix,
            (common.query[is_popular], row[is_popular]),
            weight[is_popular],
        )
        estimate += query_matrix @ self.rough[: self.n_popular]
        rows = row[~is_popular]
        weights = weight[~is_popular]
        offsets = common.only(~is_popular).edges
        for scores, (start, end) in zip(estimate, pairwise(offsets.tolist())):
            scores += weights[start:end] @ self.rough[rows[start:end]]
        avgdl_error = np.abs(common.avgdl / self.rough_avgdl - 1)
        rounding_error = _EPSILON * (np.diff(common.edges) + 4)
        return (avgdl_error + rounding_error) * common.total(
            np.abs(weight) * self.rough_peak[row]
        )

    def _sum_common(
        self, common: _Queries, query: np.ndarray, place: np.ndarray
    ) -> np.ndarray:
        """Return the exact common-term score of each ``(query, place)`` pair."""
        sums = np.zeros(len(query))
        for chunk in _split_into_chunks(np.diff(common.edges)[query], _CHUNK_PRODUCTS):
            pair, entry = _expand_ranges(common.edges, query[chunk])
            query_idx = query[chunk][pair]
            place_idx = place[chunk][pair]
            value = self.dense[self.dense_row[common.term[entry]], place_idx]
            impact = self.impact(value, self.dl[place_idx], common.avgdl[query_idx])
            sums[chunk] = np.bincount(pair, common.weight[entry] * impact, len(chunk))
        return sums

    def _within_reach(
        self, estimate: np.ndarray, error_bound: np.ndarray, queries: _Queries, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(query, place)`` indices whose exact score may be in the top ``k``."""
        own_place = np.minimum(np.searchsorted(self.ids, queries.own_ids), self.n - 1)
        is_in_shard = self.ids[own_place] == queries.own_ids
        self_matches = np.flatnonzero(is_in_shard), own_place[is_in_shard]
        estimate[self_matches] = -np.inf

        # The k-th highest segment maximum is a cheap lower bound on the k-th highest score.
        segment_starts = np.arange(0, self.n, max(1, self.n // (4 * k - 3)))
        segment_max = np.maximum.reduceat(estimate, segment_starts, axis=1)
        kth = np.maximum(
            np.sort(segment_max, axis=1)[:, -min(k, self.n)], queries.floor
        )
        threshold = kth - 2 * error_bound - 8 * _EPSILON * np.abs(kth) - SCORE_TOLERANCE

        # If no score is negative, only the lowest ids can win among the many places tied at 0.
        may_be_negative = queries.total(
            queries.weight != 0 if self.signed else queries.weight < 0
        )
        prune_zeros = (threshold <= 0) & (may_be_negative == 0)
        is_candidate = (
            estimate
            >= np.where(prune_zeros, _TINY, threshold).astype(np.float32)[:, None]
        )
        is_candidate[prune_zeros, : k + 1] |= self.zeros_compete
        is_candidate[self_matches] = False
        return np.divmod(np.flatnonzero(is_candidate), self.n)


def _select_top_k(
    query: np.ndarray, place: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of each query's top ``k`` pairs."""
    order = np.lexsort((place, -np.rint(score * 10.0**SCORE_DECIMALS), query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return order[rank < k], rank[rank < k]


def _to_arrow_table(results: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(chunks) for chunks in zip(*results)]
    return pa.table(columns, ["row_id", "offering_id", "candidate_id", "score"])


def _split_into_chunks(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into consecutive chunks with a total size of about ``limit``."""
    return np.split(
        np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    )


def _get_column_or_ones(table: pa.Table, column: str) -> np.ndarray:
    return (
        table[column].to_numpy()
        if column in table.column_names
        else np.ones(len(table))
    )


def _flatten_column(tile: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(tile[column]).to_numpy()


def _get_list_lengths(tile: pa.Table, column: str) -> np.ndarray:
    return pc.list_value_length(tile[column]).to_numpy().astype(np.int64)


def _get_value_per_vector(
    tile: pa.Table, column: str, vector_idx: np.ndarray
) -> np.ndarray:
    """Return the value shared by all entries of each query or place, or 1 if the column is missing."""
    values = (
        _flatten_column(tile, column) if column in tile.column_names else np.ones(1)
    )
    result = np.empty(vector_idx.max() + 1, values.dtype)
    result[vector_idx] = values
    return result


def _expand_ranges(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(i, position)`` for each position from ``offsets[indices[i]]`` up to the next offset."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    range_idx = np.repeat(np.arange(len(indices)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )
