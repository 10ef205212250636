"""Exact reciprocal rank fusion without ranking every place for every query.

The best match has a fused score above ``1 / (offset + 1)``, which a place ranked low by every model
cannot reach. It must therefore be near the top of at least one ranking, and its rank in the others
is computed by counting the places that outrank it.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.scoring import score_sort_key
from reviewrank.operators.joins import lookup_join
from reviewrank.operators.ordering import with_row_numbers, top_k
from reviewrank.operators.ranking import get_top_matches
from reviewrank.sources.scratch import stage

RANK_OFFSET = 60

_FUSED_DECIMALS = 12
_CANDIDATE_COLUMNS = ("row_id", "offering_id", "match_id")


def compute_fusion_depth(n_models: int, offset: int = RANK_OFFSET) -> int:
    """Return the depth within which at least one ranking must contain the best fused match."""
    return n_models * (offset + 1) - offset


def fuse_rankings(
    scores: Mapping[str, DataFrame],
    places: DataFrame,
    n_places: int,
    offset: int = RANK_OFFSET,
) -> DataFrame:
    """Return each query's best place by ``sum(1 / (offset + rank))``, with every ``<model>_rank``.

    ``scores`` maps each model to its ``scores_with_zeros`` for k = ``compute_fusion_depth``. Any
    other pair of a query and one of the ``places`` scores 0.
    """
    depth = compute_fusion_depth(len(scores), offset)
    tagged_scores = (
        rows.withColumn("model", F.lit(model)) for model, rows in scores.items()
    )
    all_scores = stage(reduce(DataFrame.unionByName, tagged_scores))
    top_matches = get_top_matches(all_scores, depth, per=("row_id", "model"))
    candidates = _prune_candidates(top_matches, len(scores), depth, offset)
    model_candidates = candidates.withColumn("model", F.explode(F.lit(list(scores))))

    rank_exprs = (
        F.expr(f"max(rank) FILTER (WHERE model = '{m}') AS {m}_rank") for m in scores
    )
    fused = (
        _compute_exact_ranks(model_candidates, all_scores, places, n_places)
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(*rank_exprs, F.expr(f"sum(1 / ({offset} + rank)) AS score"))
    )
    return top_k(
        fused, ["row_id"], 1, "score", "match_id", decimals=_FUSED_DECIMALS
    ).drop("rank")


def _prune_candidates(
    top_matches: DataFrame, n_models: int, depth: int, offset: int
) -> DataFrame:
    """Keep the candidates that could rank first if their unknown ranks were all ``depth + 1``."""
    lower_bound = f"sum(1 / ({offset} + match_rank))"
    upper_bound = f"{lower_bound} + ({n_models} - count(*)) / {offset + depth + 1}"
    return (
        top_matches.repartition("row_id")
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.expr(f"{lower_bound} AS at_least"), F.expr(f"{upper_bound} AS at_most"))
        .withColumn("assured", F.expr("max(at_least) OVER (PARTITION BY row_id)"))
        .filter(f"at_most >= assured - 1e-{_FUSED_DECIMALS}")
        .select(*_CANDIDATE_COLUMNS)
    )


def _compute_exact_ranks(
    candidates: DataFrame, scores: DataFrame, places: DataFrame, n_places: int
) -> DataFrame:
    """Rank each candidate as if all other places scored 0, then correct for nonzero scores."""
    id_positions = with_row_numbers(
        places.selectExpr("offering_id AS match_id"), "match_id", "n_lower_ids"
    )
    match_scores = scores.selectExpr(
        "model", "row_id", "candidate_id AS match_id", "score"
    )
    base_ranks = stage(
        candidates.join(match_scores, ["model", "row_id", "match_id"], "left")
        .join(id_positions, "match_id")
        .selectExpr(
            *_CANDIDATE_COLUMNS,
            "model",
            f"{score_sort_key('coalesce(score, 0)')} AS level",
            f"""CASE WHEN level > 0 THEN 0
                     WHEN level < 0 THEN {n_places - 1}
                     ELSE n_lower_ids - int(offering_id < match_id) END AS zeros_ahead""",
        )
    )

    def outranks(other_score: str) -> str:
        return f"int({other_score} > level OR ({other_score} = level AND candidate_id < match_id))"

    correction = f"sum({outranks(score_sort_key('score'))} - {outranks('0')})"
    return (
        lookup_join(
            scores.drop("offering_id"),
            base_ranks,
            ["model", "row_id"],
            bound=base_ranks,
        )
        .groupBy(*_CANDIDATE_COLUMNS, "model")
        .agg(F.expr(f"1 + max(zeros_ahead) + {correction} AS rank"))
    )
