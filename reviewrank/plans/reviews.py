"""Validate reviews by their ratings, and report on the rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.ratings import STATUS_KEPT, STATUS_MALFORMED
from reviewrank.operators.reviews import (
    SAMPLE_SEED,
    SAMPLE_SIZE,
    assign_row_ids,
    filter_exact_aspects,
    flatten_ratings,
    get_rejected_reviews,
    sample_reviews,
    with_stars,
    with_verdict,
)
from reviewrank.schemas import ASPECTS
from reviewrank.sources.scratch import resolve_output_dir
from reviewrank.sources.store import Store
from reviewrank.sources.tables import read_table


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each well-formed ratings literal into one row per aspect with its star rating."""
    reviews = with_stars(read_table(spark, data_dir, "reviews"))
    # explode_outer keeps Spark from parsing each literal again just to test for emptiness.
    ratings = reviews.select(
        "review_id", F.explode_outer("stars").alias("aspect", "stars")
    )
    return ratings.filter("aspect IS NOT NULL")


def prepare_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reviews that rate exactly the seven aspects to a wide table with row IDs.

    Rejected reviews go to a quarantine table with the reason. Returns the stored valid reviews.
    """
    reviews = read_table(spark, data_dir, "reviews")
    valid = flatten_ratings(assign_row_ids(filter_exact_aspects(reviews)))
    store = Store(spark, f"{resolve_output_dir(spark, output_dir)}/prepared")
    store.replace(
        {
            "kept": valid.select(
                "review_id", "row_id", "offering_id", *ASPECTS, "title", "text"
            ),
            "quarantine": get_rejected_reviews(reviews),
        }
    )
    return store.read("kept")


def sample_queries(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw the deterministic sample of valid reviews on which all models are evaluated."""
    valid = filter_exact_aspects(read_table(spark, data_dir, "reviews"))
    sample = sample_reviews(
        valid.select("review_id", "offering_id", "text"), size, seed
    )
    return sample.select("review_id", "row_id", "offering_id", "text")


def rating_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews and distinct places for each set of rated aspects."""
    reviews = with_stars(read_table(spark, data_dir, "reviews"))
    well_formed = F.col("stars").isNotNull().alias("well_formed")
    key_set = F.concat_ws("|", F.sort_array(F.map_keys("stars"))).alias("key_set")
    return reviews.groupBy(well_formed, key_set).agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("offering_id").alias("n_places"),
    )


def filter_loss_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per place how many reviews fail validation, and the effect on its overall rating."""
    reviews = with_verdict(
        read_table(spark, data_dir, "reviews").filter("offering_id IS NOT NULL")
    )
    status = F.col("verdict")
    overall = F.col("stars")["overall"]
    return reviews.groupBy("offering_id").agg(
        F.count_if(status == STATUS_KEPT).alias("n_kept"),
        F.count_if(status == STATUS_MALFORMED).alias("n_malformed"),
        F.count_if(~status.isin(STATUS_KEPT, STATUS_MALFORMED)).alias("n_other_keys"),
        F.avg(F.when(status == STATUS_KEPT, overall)).alias("overall_kept"),
        F.avg(overall).alias("overall_all"),
    )
