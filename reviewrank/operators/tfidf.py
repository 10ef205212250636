"""TF-IDF cosine similarity over a per-query corpus: the query plus every place except its own.

Replacing the query's place with the query changes the document frequency (``df``) of their terms,
and therefore every candidate's vector norm. To avoid refitting, a candidate's squared norm is
computed from three sums over a single index::

    base    over all its terms, using the df of the full index
    shift   over the terms it shares with the query, whose df increases by one
    own     over the terms it shares with the query's place, whose df decreases by one

``own`` is by far the most expensive, as a place has many more terms than a review. It lies between
0 and ``max_own``, its value if all terms were shared, so a top-k search first prunes candidates with
those two bounds and computes it only for the few that remain. Similarly, ``shift`` is at least
``min_shift``, which bounds a score by a plain dot product that can be searched in tiles.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.scoring import SCORE_TOLERANCE, smooth_idf
from reviewrank.functions.text import word_terms
from reviewrank.operators.index import IS_BLANK, TermIndex, join_on_shared_terms
from reviewrank.operators.joins import (
    is_broadcastable,
    lookup_join,
    skew_join,
    repartition_if_small,
    filter_by_keys,
)
from reviewrank.operators.ranking import PAIR_COLUMNS, with_rating_mse, get_top_matches
from reviewrank.operators.stored_index import StoredIndex
from reviewrank.operators.tiles import TileSearch
from reviewrank.sources.scratch import release_staged, stage, stage_and_count
from reviewrank.sources.store import Store

_PLACE_PAIR_KEY = ["offering_id", "candidate_id"]
_SCORE_AGGREGATES = (
    "sum(dot_factor * tf) AS dot",
    "sum(shift_factor * tf * tf) AS shift",
)

# The shortlist starts at this multiple of k and grows by the same factor on each pass.
_SHORTLIST_GROWTH = 6


@dataclass(frozen=True)
class TfIdf:
    """Ranks the places in a word-term index against ``(row_id, offering_id, text)`` queries.

    Queries whose place is not in the index return no results.
    """

    index: TermIndex

    def write_index(self, store: Store) -> None:
        """Persist the index so that ``top_matches`` reads only the terms and candidates it needs."""
        StoredIndex.write(
            self.index, store, by_place=True, squared_lengths=self._squared_lengths()
        )

    def query_weights(self, queries: DataFrame) -> DataFrame:
        """Return each query's unit vector as ``(row_id, offering_id, term, query_tf, df, weight)``.

        ``df`` includes the query itself. The blank term is included with weight 0.
        """
        index = self.index
        valid_queries = index.by_place(queries, index.places, "semi")
        terms = index.leave_own_place_out(
            index.query_terms(valid_queries, word_terms), queries
        )
        raw_weight = f"query_tf * {smooth_idf('df', index.n_places)}"
        return normalize_query_weights(
            terms.withColumn("df", F.expr("df + 1")), raw_weight
        )

    def scores(self, queries: DataFrame) -> DataFrame:
        """Return ``n_shared`` and ``score`` for each query and every other place sharing a term."""
        return self._all_scores(queries)

    def scores_with_zeros(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``scores``, padded with enough zero-score places to fill a top ``k``."""
        return self._all_scores(queries, self.index.blank_postings(k)).drop("n_shared")

    def top_matches(self, queries: DataFrame, k: int = 1) -> DataFrame:
        """Return each query's top ``k`` as ``(row_id, offering_id, match_id, score, match_rank)``."""
        if is_broadcastable(self.index.postings) and is_broadcastable(queries):
            # Pruning candidates takes two extra passes, which is not worthwhile for a small index.
            return get_top_matches(self.scores_with_zeros(queries, k), k)
        pruned_model = TfIdf(self.index.narrowed_to(queries, word_terms))
        pairs = stage(
            pruned_model._sums(
                pruned_model._query_factors(queries), self.index.blank_postings(k)
            )
        )
        return get_top_matches(self._scores_of_contenders(pairs, queries, k), k)

    def bulk_top_matches(self, queries: DataFrame, k: int = 1) -> DataFrame:
        """Compute ``top_matches`` for a large batch without materializing every query-place pair.

        A tiled search shortlists each query's places by score upper bound. If the last bound reaches
        the query's guaranteed top-``k`` score, the query is searched again with a longer shortlist.
        """
        index = self.index
        squared_norms = stage(self._squared_lengths())
        postings_with_norms = index.by_place(
            index.postings.unionByName(index.blank_postings(k)), squared_norms
        )
        value_sql = f"if({IS_BLANK}, 1D, tf / sqrt(base + min_shift)) AS value"
        postings = postings_with_norms.selectExpr(
            "offering_id AS candidate_id", "term", value_sql
        )
        squared_tfs = index.postings.selectExpr(
            "offering_id candidate_id", "term", "pow(tf, 2) value"
        )
        factors, n_entries = stage_and_count(self._query_factors(queries))
        sizes = (n_entries, index.totals.n_postings, index.n_places)
        bound_tiles, squared_tf_tiles = (
            TileSearch(factors, table, *sizes) for table in (postings, squared_tfs)
        )
        resolved_pairs, shortlist_size = [], k
        while not resolved_pairs or n_entries:
            shortlist_size *= _SHORTLIST_GROWTH
            bound_search = _build_weighted_search(
                bound_tiles, factors, "dot_factor", n_entries
            )
            shortlist = stage(
                get_top_matches(bound_search.contenders(shortlist_size), shortlist_size)
            )
            shift_search = _build_weighted_search(
                squared_tf_tiles, factors, "shift_factor", n_entries
            )
            pairs = stage(
                _compute_shortlist_sums(shortlist, shift_search, squared_norms)
            )
            last_matches = shortlist.filter(
                f"match_rank = {shortlist_size} AND score > 0"
            )
            unresolved = stage(
                last_matches.join(_compute_score_thresholds(pairs, k), "row_id").filter(
                    "score >= floor"
                )
            )
            resolved_pairs.append(pairs.join(unresolved, "row_id", "anti"))
            previous_factors = factors
            factors, n_entries = stage_and_count(
                filter_by_keys(previous_factors, unresolved, "row_id")
            )
            release_staged(previous_factors, shortlist)

        candidates = _prune_candidates(
            reduce(DataFrame.union, resolved_pairs), queries, k
        )
        own_factors = self._own_factors(queries).withColumn(
            "row_id", F.col("offering_id")
        )
        place_pairs = candidates.selectExpr(
            "offering_id AS row_id", "candidate_id"
        ).distinct()
        own_sums = _build_weighted_search(
            squared_tf_tiles, own_factors, "shift_factor", index.totals.n_postings
        ).score_pairs(place_pairs)
        return get_top_matches(
            _compute_exact_scores(
                candidates, own_sums.selectExpr(*_PLACE_PAIR_KEY, "score AS own")
            ),
            k,
        )

    def recommend(self, queries: DataFrame, k: int = 1) -> DataFrame:
        """Return ``top_matches`` with the rating MSE between the query's place and each match."""
        return with_rating_mse(self.top_matches(queries, k), self.index.places)

    def _all_scores(
        self, queries: DataFrame, blank_postings: DataFrame | None = None
    ) -> DataFrame:
        # The queries' places go through the same join as the queries, as rows with a null row_id.
        factors = self._query_factors(queries).unionByName(
            self._own_factors(queries), allowMissingColumns=True
        )
        own_sql = f"max(if(row_id IS NULL, shift, 0)) OVER (PARTITION BY {', '.join(_PLACE_PAIR_KEY)})"
        return (
            self._sums(factors, blank_postings)
            .withColumn("own", F.expr(own_sql))
            .filter("row_id IS NOT NULL")
            .selectExpr(
                *PAIR_COLUMNS, "n_shared", f"{_build_cosine_sql('own')} AS score"
            )
        )

    def _scores_of_contenders(
        self, pairs: DataFrame, queries: DataFrame, k: int
    ) -> DataFrame:
        candidates = _prune_candidates(pairs, queries, k)
        postings = self.index.postings_around(
            candidates.selectExpr("candidate_id AS offering_id")
        )
        postings = repartition_if_small(postings).withColumnRenamed(
            "offering_id", "candidate_id"
        )
        place_pairs = candidates.select(*_PLACE_PAIR_KEY).distinct()
        candidate_postings = skew_join(
            postings, place_pairs, ["candidate_id"], bound=candidates
        )
        own_factors = self._own_factors(queries)
        own_sums = (
            lookup_join(
                candidate_postings,
                own_factors,
                ["offering_id", "term"],
                bound=self.index.postings,
            )
            .groupBy(*_PLACE_PAIR_KEY)
            .agg(F.expr("sum(shift_factor * tf * tf) AS own"))
        )
        return _compute_exact_scores(candidates, own_sums)

    def _query_factors(self, queries: DataFrame) -> DataFrame:
        """Return each query term's coefficients for ``tf`` in ``dot`` and ``tf`` squared in ``shift``."""
        return self.query_weights(queries).selectExpr(
            "row_id",
            "offering_id",
            "term",
            f"weight * {smooth_idf('df', self.index.n_places)} AS dot_factor",
            f"if({IS_BLANK}, 0D, -{self._rise_on_loss()}) AS shift_factor",
        )

    def _own_factors(self, queries: DataFrame) -> DataFrame:
        """Return the coefficient for ``tf`` squared in ``own`` for each term of a query's place."""
        place_terms = self.index.terms_of_places(queries).filter("df > 1")
        return place_terms.selectExpr(
            "offering_id", "term", f"{self._rise_on_loss()} AS shift_factor"
        )

    def _sums(self, factors: DataFrame, blank_postings: DataFrame | None) -> DataFrame:
        """Aggregate ``n_shared``, ``dot`` and ``shift`` per pair, and join the candidate's squared norms."""
        factors = stage(factors)
        sums = (
            join_on_shared_terms(self.index.holders(factors, blank_postings), factors)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.expr("count(*) AS n_shared"), *map(F.expr, _SCORE_AGGREGATES))
        )
        return self.index.by_place(sums, self._squared_lengths(), key="candidate_id")

    def _squared_lengths(self) -> DataFrame:
        """Return ``(offering_id, base, max_own, min_shift)`` for every place."""
        return self.index.summary("squared_lengths", self._add_up_squares)

    def _add_up_squares(self, index: TermIndex) -> DataFrame:
        squared_weights = index.with_df(index.postings).selectExpr(
            "offering_id",
            f"{self._idf_squared('df')} * tf * tf AS base",
            f"if(df > 1, {self._rise_on_loss()} * tf * tf, 0D) AS max_own",
            f"({self._idf_squared('df + 1')} - {self._idf_squared('df')}) * tf * tf AS min_shift",
        )
        return (
            squared_weights.union(
                index.places.selectExpr("offering_id", "0D", "0D", "0D")
            )
            .groupBy("offering_id")
            .agg(
                *(F.sum(column).alias(column) for column in squared_weights.columns[1:])
            )
        )

    def _idf_squared(self, doc_freq: str) -> str:
        return f"pow({smooth_idf(doc_freq, self.index.n_places)}, 2)"

    def _rise_on_loss(self) -> str:
        """Build SQL for the increase in a term's squared IDF when its ``df`` decreases by one."""
        return f"({self._idf_squared('df - 1')} - {self._idf_squared('df')})"


def normalize_query_weights(query_terms: DataFrame, raw_weight: str) -> DataFrame:
    """Add ``weight``: the raw weight L2-normalized per query, or 0 for the blank term."""
    weight_sql = f"if({IS_BLANK}, NULL, {raw_weight})"
    norm_sql = f"sqrt(sum(pow({weight_sql}, 2)) OVER (PARTITION BY row_id))"
    return query_terms.withColumn(
        "weight", F.expr(f"coalesce({weight_sql} / {norm_sql}, 0)")
    )


def _build_weighted_search(
    search: TileSearch, factors: DataFrame, weight_col: str, n_entries: int
) -> TileSearch:
    """Return a copy of ``search`` over the same postings, weighted by a column of ``factors``."""
    weights = factors.selectExpr(
        "row_id", "offering_id", "term", f"{weight_col} AS weight"
    )
    return replace(search, weights=weights, n_entries=n_entries)


def _compute_shortlist_sums(
    shortlist: DataFrame, shift_search: TileSearch, squared_norms: DataFrame
) -> DataFrame:
    """Return ``dot``, ``shift`` and the squared norms for a shortlist scored by upper bound."""
    bounds = shortlist.selectExpr(
        "row_id", "offering_id", "match_id candidate_id", "score AS bound"
    )
    pairs = bounds.join(
        shift_search.score_pairs(bounds).hint("merge"), list(PAIR_COLUMNS), "left"
    )
    candidate_norms = squared_norms.withColumnRenamed("offering_id", "candidate_id")
    sum_exprs = "bound * sqrt(base + min_shift) AS dot", "coalesce(score, 0) AS shift"
    pairs_with_norms = skew_join(
        pairs, candidate_norms, ["candidate_id"], bound=squared_norms, unique=True
    )
    return pairs_with_norms.selectExpr(*PAIR_COLUMNS, *sum_exprs, "base", "max_own")


def _prune_candidates(pairs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Stage and return the pairs that could reach their query's top ``k`` for some value of ``own``."""
    pairs_with_thresholds = lookup_join(
        pairs, _compute_score_thresholds(pairs, k), "row_id", bound=queries
    )
    return stage(pairs_with_thresholds.filter(f"{_build_cosine_sql('0')} >= floor"))


def _compute_exact_scores(candidates: DataFrame, own_sums: DataFrame) -> DataFrame:
    score_sql = _build_cosine_sql("coalesce(own, 0)")
    return candidates.join(own_sums, _PLACE_PAIR_KEY, "left").selectExpr(
        *PAIR_COLUMNS, f"{score_sql} AS score"
    )


def _compute_score_thresholds(pairs: DataFrame, k: int) -> DataFrame:
    """Return each query's ``floor``, the minimum score a place needs to qualify for its top ``k``."""
    top_lower_bounds = get_top_matches(
        pairs.withColumn("score", F.expr(_build_cosine_sql("max_own"))), k
    )
    return top_lower_bounds.groupBy("row_id").agg(
        F.expr(f"min(score) - {SCORE_TOLERANCE} AS floor")
    )


def _build_cosine_sql(own_sql: str) -> str:
    return f"if(dot > 0, dot / sqrt(base + shift + {own_sql}), 0D)"
