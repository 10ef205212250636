"""Validate, flatten, number and sample raw reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions import ratings
from reviewrank.operators.ordering import get_row_numbers_for_keys, with_running_totals
from reviewrank.schemas import ASPECTS
from reviewrank.sources.scratch import scratch_scope, stage

SAMPLE_SIZE = 100
SAMPLE_SEED = 42


def with_stars(reviews: DataFrame) -> DataFrame:
    """Add ``stars``, the parsed ratings map, which is null for malformed ratings."""
    return reviews.withColumn("stars", ratings.parse_aspect_ratings(F.col("ratings")))


def with_verdict(reviews: DataFrame, aspects: Sequence[str] = ASPECTS) -> DataFrame:
    """Add ``stars`` and ``verdict``, which marks a review valid or gives the rejection reason."""
    return with_stars(reviews).withColumn(
        "verdict", ratings.validation_status(F.col("stars"), aspects)
    )


def filter_exact_aspects(
    reviews: DataFrame, aspects: Sequence[str] = ASPECTS
) -> DataFrame:
    """Filter to reviews that rate exactly ``aspects``, leaving their ratings unparsed."""
    return reviews.filter(ratings.has_exact_aspects(F.col("ratings"), aspects))


def flatten_ratings(
    valid_reviews: DataFrame, aspects: Sequence[str] = ASPECTS
) -> DataFrame:
    """Replace the ``ratings`` column of valid reviews with one column per aspect."""
    columns = {
        aspect: ratings.extract_aspect_rating("ratings", aspect) for aspect in aspects
    }
    return valid_reviews.withColumns(columns).drop("ratings")


def get_valid_reviews(
    reviews: DataFrame, aspects: Sequence[str] = ASPECTS
) -> DataFrame:
    """Return reviews that rate exactly ``aspects``, with one column per aspect."""
    return flatten_ratings(filter_exact_aspects(reviews, aspects), aspects)


def get_reviews_with_place(
    reviews: DataFrame, aspects: Sequence[str] = ASPECTS
) -> DataFrame:
    """Return valid reviews with a non-null ``offering_id``. Profiles are built from these."""
    return get_valid_reviews(reviews.filter(F.col("offering_id").isNotNull()), aspects)


def get_rejected_reviews(
    reviews: DataFrame, aspects: Sequence[str] = ASPECTS
) -> DataFrame:
    """Return invalid reviews unchanged, with the rejection reason added as ``verdict``."""
    is_valid = ratings.has_exact_aspects(F.col("ratings"), aspects)
    return with_verdict(reviews.filter(~is_valid.eqNullSafe(True)), aspects).drop(
        "stars"
    )


def assign_row_ids(reviews: DataFrame) -> DataFrame:
    """Add ``row_id``, a 0-based row number ordered by ascending ``review_id``."""
    with scratch_scope(reviews.sparkSession):
        ids = stage(reviews.select("review_id"))
        return with_running_totals(
            reviews, "review_id", {"row_id": F.lit(1)}, outline=ids
        )


def sample_reviews(
    reviews: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample ``size`` reviews without replacement, each with its ``row_id`` in the full input.

    Rows are ordered by a seeded hash of the id, so file order and partitioning have no effect.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("review_id").cast("string")))
    sample = stage(reviews.orderBy(digest, "review_id").limit(size))
    sampled_ids = [row.review_id for row in sample.select("review_id").collect()]
    return sample.withColumn(
        "row_id", get_row_numbers_for_keys(reviews, "review_id", sampled_ids)
    )


def as_queries(reviews: DataFrame) -> DataFrame:
    """Convert reviews to queries, using ``review_id`` as the query's ``row_id``."""
    return reviews.select(F.col("review_id").alias("row_id"), "offering_id", "text")
