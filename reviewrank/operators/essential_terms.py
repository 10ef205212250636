"""MaxScore pruning: find a query's exact top k from its rarest terms without scoring every place.

A term contributes at most its weight times its maximum impact in any place. A query's rarest terms,
up to a limit on cumulative document frequency, are *essential*, and the upper bounds of its other
terms sum to ``rest``. A place's score is bounded by ``ceiling``: ``rest`` plus the contribution of
the essential terms. Only the places with the highest upper bounds are scored. A query is resolved
if its k-th best score exceeds the bound of every unscored place, even those with no essential term.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.scoring import SCORE_TOLERANCE
from reviewrank.operators.joins import lookup_join, partial_broadcast_join, skew_join
from reviewrank.operators.ordering import top_k
from reviewrank.operators.ranking import PAIR_COLUMNS, exclude_own_place
from reviewrank.sources.scratch import stage, stage_and_count

if TYPE_CHECKING:
    from reviewrank.operators.tiles import TileSearch

# Limits per requested match: postings across a query's essential terms, and places to score.
ESSENTIAL_HOLDERS, _SCORED = 64, 2

# A score must exceed a bound by this margin, since rounded scores tie and sums are order-dependent.
_SCORE_MARGIN_SQL = f"{4 * SCORE_TOLERANCE!r}D * greatest(floor, 1)"


class EssentialTerms:
    """Per-term document frequency and maximum impact, and postings of possibly essential terms."""

    def __init__(self, search: TileSearch, k: int):
        weights, self.k = search.weights, k
        max_avgdl = (
            weights.agg(F.max("avgdl")).first()[0]
            if "avgdl" in weights.columns
            else None
        )
        max_impact = F.max(
            F.abs(search.impact_in(search.postings, max_avgdl or 1.0))
        ).alias("peak")
        self.terms = stage(
            search.postings.groupBy("term").agg(F.count("*").alias("df"), max_impact)
        )
        doc_freqs = self.terms.drop("peak")
        postings = partial_broadcast_join(
            search.postings, doc_freqs, "term", bound=self.terms, load="df"
        )
        self.postings = stage(
            postings.filter(f"df <= {ESSENTIAL_HOLDERS * k}").drop("df")
        )

    def settle(self, search: TileSearch) -> DataFrame:
        """Return the top ``k`` ``(row_id, offering_id, candidate_id, score)`` per resolved query."""
        n_scored = _SCORED * self.k
        upper_bounds = self._ceilings(search)
        top_bounds = top_k(
            upper_bounds, ["row_id"], n_scored + 1, "ceiling", "candidate_id"
        )
        candidates, n_candidates = stage_and_count(top_bounds)
        if 2 * n_candidates < search.n_places:
            # A trial run has few candidates, so avoid packing the postings of all other places.
            search = search.of_places(candidates, n_candidates)
        unscored_bound = F.expr(
            f"max(greatest(rest, if(rank > {n_scored}, ceiling, rest))) AS outside"
        )
        scored = search.score_pairs(candidates.filter(f"rank <= {n_scored}"))
        kth_score = f"max(if(rank = {self.k}, score, NULL)) OVER (PARTITION BY row_id)"
        return (
            top_k(scored, ["row_id"], self.k, "score", "candidate_id")
            .withColumn("floor", F.expr(kth_score))
            .join(candidates.groupBy("row_id").agg(unscored_bound), "row_id")
            .filter(f"floor - {_SCORE_MARGIN_SQL} > outside")
            .select(*PAIR_COLUMNS, "score")
        )

    def _ceilings(self, search: TileSearch) -> DataFrame:
        """Return ``(row_id, candidate_id, rest, ceiling)`` for places with an essential term."""
        cumulative_doc_freq = (
            "sum(df) OVER (PARTITION BY row_id ORDER BY weight = 0, df, term)"
        )
        is_essential = (
            f"weight != 0 AND {cumulative_doc_freq} <= {ESSENTIAL_HOLDERS * self.k}"
        )
        nonessential_bound = (
            "sum(if(is_essential, 0, abs(weight) * peak)) OVER (PARTITION BY row_id)"
        )
        essential_terms = (
            lookup_join(search.weights, self.terms, "term", bound=self.terms, load="df")
            .withColumn("is_essential", F.expr(is_essential))
            .withColumn("rest", F.expr(nonessential_bound))
            .filter("is_essential")
            .select(*search.weights.columns, "rest")
        )
        matches = skew_join(
            essential_terms, self.postings, ["term"], bound=self.postings
        )
        essential_score = F.sum(F.col("weight") * search.impact_in(matches))
        pairs = exclude_own_place(matches).groupBy("row_id", "candidate_id", "rest")
        return pairs.agg((F.col("rest") + essential_score).alias("ceiling"))
