"""Build, store and refresh the profile of each place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.dates import utc_day_start
from reviewrank.operators.profiles import (
    CHUNK_CHARS,
    ProfileTable,
    assemble_profiles,
    with_part_text,
    build_profile_parts,
    build_profile_chunks,
)
from reviewrank.operators.retention import RetainedIndex
from reviewrank.operators.reviews import get_reviews_with_place
from reviewrank.plans.inputs import Inputs
from reviewrank.schemas import ASPECTS
from reviewrank.sources.csv import read_export, write_csv
from reviewrank.sources.scratch import resolve_output_dir, stage
from reviewrank.sources.store import Store

CHUNKS_EXPORT = "profile_pieces_csv"


def aspect_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's seven mean aspect ratings, used to evaluate all recommendations."""
    return Inputs(spark, data_dir).means()


def build_place_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per place with its mean ratings and concatenated raw review text."""
    reviews = get_reviews_with_place(Inputs(spark, data_dir).table("reviews"))
    return assemble_profiles(build_profile_parts(reviews), reviews)


def materialize_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the cleaned profiles for both recommenders, reusing stored ones if complete."""
    parts = load_or_build_profile_parts(
        Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return assemble_profiles(parts).drop("n_reviews")


def place_profile_parts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaned profile text in parts of bounded size, regardless of a place's review count.

    To reconstruct a place's profile, concatenate its non-null texts with spaces in ``part`` order.
    """
    parts = load_or_build_profile_parts(
        Inputs(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return with_part_text(parts).select("offering_id", "part", "n_reviews", "text")


def export_profile_pieces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned: bool = True,
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Export the profiles as CSV in small numbered chunks and read the export back.

    A place's text is never collected into a single value, so it can be arbitrarily large. Writes
    ``profile_pieces_csv`` under ``output_dir``. A cleaned export can be passed as ``source`` to
    ``recommend_from_profiles_csv``.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    if cleaned:
        parts = load_or_build_profile_parts(inputs, output_dir)
    else:
        parts = build_profile_parts(get_reviews_with_place(inputs.table("reviews")))
    chunks = build_profile_chunks(parts, piece_chars)
    export_root = f"{output_dir}/{CHUNKS_EXPORT}"
    write_csv(chunks, export_root)
    return read_export(spark, export_root, chunks.schema)


def refresh_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2023-12-01",
) -> DataFrame:
    """Merge reviews posted on or after the UTC date ``since`` into the stored profiles.

    If no profiles are stored, they are first built from all other reviews. Returns every profile
    with ``n_new`` (its review count in the batch) and a ``status`` of new, updated or unchanged.
    """
    inputs = Inputs(spark, data_dir)
    reviews = inputs.table("reviews")
    cleaner = inputs.cleaner()
    in_batch = F.col("posted_at") >= utc_day_start(since)
    batch = stage(get_reviews_with_place(reviews.filter(in_batch)))

    profiles = _get_profile_table(spark, resolve_output_dir(spark, output_dir))
    profiles.ensure(
        get_reviews_with_place(reviews.filter(~in_batch | F.isnull("posted_at"))),
        cleaner,
    )
    profiles.merge(batch, cleaner)

    new_review_counts = batch.groupBy("offering_id").agg(F.count("*").alias("n_new"))
    status_expr = "CASE n_new WHEN 0 THEN 'unchanged' WHEN n_reviews THEN 'new' ELSE 'updated' END"
    return (
        assemble_profiles(profiles.read())
        .join(new_review_counts, "offering_id", "left")
        .fillna({"n_new": 0})
        .selectExpr(
            "offering_id", f"{status_expr} AS status", "n_new", *ASPECTS, "text"
        )
    )


def expire_old_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: str = "2020-01-01",
) -> DataFrame:
    """Remove reviews posted before a UTC cutoff date from the stored index and mean ratings.

    If these are not stored yet, they are first built from all reviews. Reviews with a null
    timestamp are retained. Returns each place's expired and remaining review counts, with its
    updated term counts and mean ratings.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, f"{resolve_output_dir(spark, output_dir)}/retained_index")
    index = RetainedIndex(store, inputs.cleaner())
    reviews = get_reviews_with_place(inputs.reviews())
    index.ensure(reviews)
    index.withdraw(reviews.filter(F.col("posted_at") < utc_day_start(before)))
    return index.by_place()


def load_or_build_profile_parts(inputs: Inputs, output_dir: str) -> DataFrame:
    """Load cleaned profile parts from ``output_dir``, building them if missing or incomplete."""
    profiles = _get_profile_table(inputs.spark, output_dir)
    profiles.ensure(get_reviews_with_place(inputs.table("reviews")), inputs.cleaner())
    return profiles.read()


def _get_profile_table(spark: SparkSession, output_dir: str) -> ProfileTable:
    return ProfileTable(spark, f"{output_dir}/profiles")
