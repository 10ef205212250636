"""Rank candidates by score and evaluate matches by comparing the two places' ratings."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.scoring import format_per_aspect, rating_mse
from reviewrank.operators.joins import hash_bucket, lookup_join, skew_join
from reviewrank.operators.ordering import top_k
from reviewrank.session import get_parallelism
from reviewrank.sources.scratch import stage_and_count

# Key columns of a scored query-candidate pair.
PAIR_COLUMNS = ("row_id", "offering_id", "candidate_id")

# Output columns for jobs that report evaluated matches.
RECOMMENDATION_COLUMNS = ("row_id", "offering_id", "match_id", "score", "mse")
RANKED_RECOMMENDATION_COLUMNS = ("row_id", "match_rank", "match_id", "score", "mse")
REVIEW_RECOMMENDATION_COLUMNS = (
    "row_id AS review_id",
    "offering_id",
    "match_id",
    "score",
    "mse",
)

_MSE = rating_mse("{0}", "match_{0}")

_PAIRS_PER_TASK = 4_000_000

# Use several shards per task to reduce skew from hash partitioning.
_SHARDS_PER_TASK = 8


def get_top_matches(
    scores: DataFrame, k: int = 1, per: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return each query's top ``k`` as ``match_rank`` and ``match_id``; the lowest id wins ties."""
    ranked = top_k(scores, per, k, "score", "candidate_id", "match_rank")
    return ranked.withColumnRenamed("candidate_id", "match_id")


def exclude_own_place(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose candidate is the query's own place."""
    return pairs.filter("candidate_id != offering_id")


def attach_query_ratings(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Join queries to their mean ratings in staged ``places``, dropping unmatched queries."""
    means = places.select("offering_id", *format_per_aspect("{0}"))
    return lookup_join(queries, means, "offering_id", bound=places, load="n_reviews")


def attach_match_ratings(matches: DataFrame, places: DataFrame) -> DataFrame:
    """Add the mean ratings of each recommended place as ``match_<aspect>``."""
    means = places.selectExpr(
        "offering_id AS match_id", *format_per_aspect("{0} AS match_{0}")
    )
    # Even a place with few reviews can be a hot key: every empty query matches the lowest id.
    return skew_join(matches, means, ["match_id"], bound=places)


def with_rating_mse(matches: DataFrame, places: DataFrame) -> DataFrame:
    """Add both places' mean ratings and the ``mse`` between them. Ratings never affect ranking."""
    joined = attach_query_ratings(attach_match_ratings(matches, places), places)
    return joined.withColumn("mse", F.expr(_MSE))


def compute_all_candidate_errors(queries: DataFrame, means: DataFrame) -> DataFrame:
    """Compute ``(row_id, candidate_id, mse)`` for each query against every place but its own.

    The output is a cross join of queries and places, so no recommender uses it. Places are sharded
    and queries are replicated to every shard, giving each task a balanced, bounded workload.
    """
    places, n_places = stage_and_count(means)
    n_pairs = queries.count() * n_places
    n_tasks = max(
        get_parallelism(queries.sparkSession), ceil(n_pairs / _PAIRS_PER_TASK)
    )
    n_shards = n_tasks * _SHARDS_PER_TASK
    query_ratings = attach_query_ratings(
        queries.select("row_id", "offering_id"), places
    )
    replicated_queries = query_ratings.withColumn(
        "shard", F.expr(f"explode(sequence(0L, {n_shards - 1}L))")
    )
    candidates = (
        places.selectExpr(
            "offering_id AS candidate_id", *format_per_aspect("{0} AS match_{0}")
        )
        .withColumn("shard", hash_bucket("candidate_id", n_shards))
        .repartition(n_tasks, "shard")
    )
    pairs = exclude_own_place(
        replicated_queries.join(candidates.hint("shuffle_hash"), "shard")
    )
    return pairs.selectExpr("row_id", "candidate_id", f"{_MSE} AS mse")
