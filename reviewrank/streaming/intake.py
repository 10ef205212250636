"""Validate incoming reviews and incrementally update place ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.dates import utc_month
from reviewrank.functions.ratings import STATUS_KEPT
from reviewrank.operators.key_ranges import RangePartitionedTable
from reviewrank.operators.profiles import compute_aspect_means
from reviewrank.operators.reviews import (
    get_valid_reviews,
    get_reviews_with_place,
    get_rejected_reviews,
)
from reviewrank.sources.scratch import resolve_output_dir
from reviewrank.sources.store import Store
from reviewrank.sources.tables import stream_table
from reviewrank.streaming.runner import maintain_aggregate, run_stream


def stream_review_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route each incoming review to the ``kept`` or ``quarantine`` table exactly once.

    Returns the validation status (``verdict`` column) of every review in both tables.
    """
    store = Store(spark, f"{resolve_output_dir(spark, output_dir)}/intake")
    reviews = stream_table(spark, data_dir, "reviews")

    def route_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        tables = {
            "kept": get_valid_reviews(batch_df),
            "quarantine": get_rejected_reviews(batch_df),
        }
        store.append(tables, batch_id)

    run_stream(reviews, store, route_batch, interval=interval)
    valid_df = store.read("kept").select(
        "review_id", "offering_id", F.lit(STATUS_KEPT).alias("verdict")
    )
    return valid_df.unionByName(store.read("quarantine").select(*valid_df.columns))


def stream_place_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each place's seven mean aspect ratings as reviews arrive."""
    table = RangePartitionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/place_means", ["offering_id"]
    )
    means = compute_aspect_means(
        get_reviews_with_place(stream_table(spark, data_dir, "reviews"))
    )
    return maintain_aggregate(means, table, interval)


def stream_monthly_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each place's overall rating by month to detect drift from its all-time mean."""
    key_cols = ["offering_id", "month_start"]
    table = RangePartitionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/monthly_ratings", key_cols
    )
    reviews = get_reviews_with_place(
        stream_table(spark, data_dir, "reviews").filter("posted_at IS NOT NULL")
    )
    grouped = reviews.withColumn("month_start", utc_month(F.col("posted_at"))).groupBy(
        *key_cols
    )
    ratings = grouped.agg(
        F.count("*").alias("n_reviews"), F.avg("overall").alias("overall")
    )
    return maintain_aggregate(ratings, table, interval)
