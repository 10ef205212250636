"""Leave-one-out Okapi BM25: each query is scored against the corpus excluding its own place.

Rebuilding the index per query would cost O(queries * corpus size). Excluding a place only changes
the statistics of that place's terms, so an exact correction is applied to a single index instead.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.scoring import okapi_idf, saturated_tf
from reviewrank.functions.text import whitespace_terms
from reviewrank.operators.index import (
    CAN_MATCH,
    IS_BLANK,
    TermIndex,
    filter_to_query_places,
    get_query_places,
    join_on_shared_terms,
)
from reviewrank.operators.joins import lookup_join
from reviewrank.operators.ranking import PAIR_COLUMNS, with_rating_mse, get_top_matches
from reviewrank.operators.stored_index import StoredIndex
from reviewrank.operators.tiles import TileSearch
from reviewrank.session import get_limit
from reviewrank.sources.scratch import stage, stage_and_aggregate
from reviewrank.sources.store import Store

_WEIGHT_COLUMNS = ("row_id", "offering_id", "term", "weight", "avgdl")


@dataclass(frozen=True)
class Bm25:
    """Ranks places in a whitespace-tokenized index for ``(row_id, offering_id, text)`` queries.

    Query text is tokenized but not normalized; clean it first to ignore case, punctuation and
    plurals. Queries whose place is not in the index return no rows.
    """

    index: TermIndex
    k1: float = 1.5
    b: float = 0.75
    epsilon: float = 0.25

    def write_index(self, store: Store) -> None:
        """Write the index and its statistics so that searches read only their terms' postings."""
        StoredIndex.write(self.index, store, leave_one_out=self.leave_one_out_stats())

    def leave_one_out_stats(self) -> DataFrame:
        """Return each place's ``dl``, plus ``n_others``, ``avgdl``, ``n_terms`` and
        ``mean_raw_idf`` for the corpus excluding that place."""
        return self._stats_without(self.index.places, self.index.postings)

    def query_weights(self, queries: DataFrame) -> DataFrame:
        """Return, per query, one row for each term found in another place and for the blank term.

        Rows include ``df``, ``raw_idf``, ``idf``, the query's ``avgdl`` and the term's ``weight``
        (``query_tf * idf``).
        """
        return self._narrowed_to(queries)._query_weights(queries)

    def scores(self, queries: DataFrame) -> DataFrame:
        """Return ``n_shared`` and ``score`` for each query-candidate pair that shares a term."""
        model = self._narrowed_to(queries)
        return model._scores(
            stage(model._query_weights(queries).select(*_WEIGHT_COLUMNS))
        )

    def scores_with_zeros(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``scores`` padded with enough zero-score candidates to fill the top ``k``."""
        return self._prepare(queries, k).scores().drop("n_shared")

    def top_matches(self, queries: DataFrame, k: int = 1) -> DataFrame:
        """Return each query's top ``k`` as ``(row_id, offering_id, match_id, score, match_rank)``."""
        batch = self._prepare(queries, k)
        if batch.n_entries > get_limit(queries.sparkSession, "joinQueryTerms"):
            return get_top_matches(batch.model._in_tiles(batch).contenders(k), k)
        return get_top_matches(batch.scores().drop("n_shared"), k)

    def recommend(self, queries: DataFrame, k: int = 1) -> DataFrame:
        """Return ``top_matches`` with the rating MSE between each query's place and its match."""
        return with_rating_mse(self.top_matches(queries, k), self.index.places)

    def tile_search(self, queries: DataFrame, k: int = 1) -> TileSearch:
        """Build the tiled top-``k`` search, leaving the execution strategy to the caller."""
        batch = self._prepare(queries, k)
        return batch.model._in_tiles(batch)

    def explain(self, queries: DataFrame) -> DataFrame:
        """Return each term's score ``contribution`` for its query's top match, ``match_id``."""
        batch = self._prepare(queries, 1, "query_tf", "idf")
        index = batch.model.index
        matches = get_top_matches(batch.scores()).select("row_id", "match_id")
        match_weights = lookup_join(
            matches, batch.weights.drop("offering_id"), "row_id", bound=batch.weights
        )
        match_weights = match_weights.withColumn("offering_id", F.col("match_id"))
        shared_terms = lookup_join(
            index.postings, match_weights, ["offering_id", "term"], bound=batch.weights
        )
        contribution = _compute_term_score(self.k1, self.b)
        return index.by_place(shared_terms, index.lengths).withColumn(
            "contribution", contribution
        )

    def sweep(
        self, queries: DataFrame, grid: Iterable[tuple[float, float]]
    ) -> DataFrame:
        """Return each query's top match for every ``(k1, b)`` in the grid, using a single join."""

        def build_score_struct(k1: float, b: float) -> Column:
            score = F.sum(_compute_term_score(k1, b))
            return F.struct(
                F.lit(k1).alias("k1"), F.lit(b).alias("b"), score.alias("score")
            )

        batch = self._prepare(queries, 1)
        scores = (
            batch.model._shared_terms(batch.weights, batch.blanks)
            .groupBy(*PAIR_COLUMNS)
            .agg(
                F.array(*(build_score_struct(k1, b) for k1, b in grid)).alias(
                    "outcomes"
                )
            )
            .select(*PAIR_COLUMNS, F.inline("outcomes"))
        )
        return get_top_matches(scores, per=("row_id", "k1", "b"))

    def _narrowed_to(self, queries: DataFrame) -> "Bm25":
        return replace(self, index=self.index.narrowed_to(queries, whitespace_terms))

    def _query_weights(self, queries: DataFrame) -> DataFrame:
        def compute_query_place_stats(full_index: TermIndex) -> DataFrame:
            filtered = (
                filter_to_query_places(table, query_places)
                for table in (full_index.places, full_index.postings)
            )
            return Bm25(full_index)._stats_without(*filtered)

        index = self.index
        query_places = get_query_places(queries)
        stats = index.summary("leave_one_out", compute_query_place_stats)
        known_terms = index.known_query_terms(queries, whitespace_terms)
        terms = index.leave_own_place_out(known_terms, query_places).filter(CAN_MATCH)
        return index.by_place(terms, stats).selectExpr(
            "row_id",
            "offering_id",
            "term",
            "query_tf",
            "df",
            f"{okapi_idf('df', index.n_places - 1)} AS raw_idf",
            f"if(raw_idf < 0, {self.epsilon}D * mean_raw_idf, raw_idf) AS idf",
            "query_tf * idf AS weight",
            # If all other places are empty, only the blank term matches, so the length is arbitrary.
            "if(avgdl > 0, avgdl, 1) AS avgdl",
        )

    def _prepare(self, queries: DataFrame, k: int, *extra_columns: str) -> "_Batch":
        model = self._narrowed_to(queries)
        weights = model._query_weights(queries).select(*_WEIGHT_COLUMNS, *extra_columns)
        weights, stats = stage_and_aggregate(
            weights, "count(*) AS n", "min(weight) AS least"
        )
        blank_postings = self.index.blank_postings(k)
        if (stats.least or 0) < 0:
            # Any zero-score place can outrank a negative score, so add a second blank term that
            # matches all places. It applies only to queries with a negative weight, which already
            # match most places.
            needs_all_places = (
                f"{IS_BLANK} AND min(weight) OVER (PARTITION BY row_id) < 0"
            )
            weights = stage(
                weights.withColumn("term", F.expr(f"if({needs_all_places}, ' ', term)"))
            )
            blank_postings = blank_postings.union(
                self.index.places.selectExpr("offering_id", "' '", "1L")
            )
        return _Batch(model, weights, stats.n, blank_postings)

    def _shared_terms(
        self, weights: DataFrame, blank_postings: DataFrame | None = None
    ) -> DataFrame:
        index = self.index
        postings = index.by_place(
            index.holders(weights, blank_postings), index.lengths, key="candidate_id"
        )
        return join_on_shared_terms(postings, weights)

    def _scores(
        self, weights: DataFrame, blank_postings: DataFrame | None = None
    ) -> DataFrame:
        shared_terms = self._shared_terms(weights, blank_postings)
        score = F.sum(_compute_term_score(self.k1, self.b))
        return shared_terms.groupBy(*PAIR_COLUMNS).agg(
            F.expr("count(*) AS n_shared"), score.alias("score")
        )

    def _in_tiles(self, batch: "_Batch") -> TileSearch:
        postings = self.index.postings.unionByName(batch.blanks)
        postings = self.index.by_place(postings, self.index.lengths)
        return TileSearch(
            weights=batch.weights,
            postings=postings.withColumnsRenamed(
                {"offering_id": "candidate_id", "tf": "value"}
            ),
            n_entries=batch.n_entries,
            n_postings=self.index.totals.n_postings,
            n_places=self.index.n_places,
            impact=partial(saturated_tf, k1=self.k1, b=self.b),
        )

    def _stats_without(self, places: DataFrame, place_postings: DataFrame) -> DataFrame:
        """Compute leave-one-out statistics for each given place by adjusting the corpus totals."""
        totals = self.index.totals
        n_others = self.index.n_places - 1
        deltas = self.index.with_df(place_postings).selectExpr(
            "offering_id",
            "tf",
            "int(df = 1) AS lost",
            f"{okapi_idf('df - 1', n_others)} - {okapi_idf('df', n_others)} AS idf_change",
        )
        n_terms = f"{totals.n_terms}L - sum(lost)"
        agg_exprs = (
            "sum(tf) AS dl",
            f"{n_others}L AS n_others",
            f"try_divide({totals.n_uses}L - sum(tf), {n_others}) AS avgdl",
            f"{n_terms} AS n_terms",
            f"try_divide({totals.idf_sum!r}D + sum(idf_change), {n_terms}) AS mean_raw_idf",
        )
        zero_deltas = places.selectExpr("offering_id", "0L", "0", "0D")
        return (
            deltas.union(zero_deltas)
            .groupBy("offering_id")
            .agg(*map(F.expr, agg_exprs))
        )


@dataclass(frozen=True)
class _Batch:
    """Staged query weights and their row count, with the model and blank postings to score them."""

    model: Bm25
    weights: DataFrame
    n_entries: int
    blanks: DataFrame

    def scores(self) -> DataFrame:
        return self.model._scores(self.weights, self.blanks)


def _compute_term_score(k1: float, b: float) -> Column:
    return F.col("weight") * saturated_tf(
        F.col("tf"), F.col("dl"), F.col("avgdl"), k1, b
    )
