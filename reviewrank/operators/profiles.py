"""Place profiles: each place's mean ratings and concatenated review text.

Text can be heavily skewed towards one place, so profiles are built and stored in *parts*. A part
covers a place's reviews within one id range. It holds their texts as ``passages``, sorted by id,
and the sum and count of each rating. Search and refresh operate on parts. Only an explicit call to
``assemble_profiles`` concatenates all of a place's text into a single value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.text import chunk_text
from reviewrank.operators.cleaning import Cleaner
from reviewrank.operators.joins import lookup_join, partition_by
from reviewrank.operators.key_ranges import RangePartitionedTable
from reviewrank.schemas import ASPECTS
from reviewrank.session import get_limit
from reviewrank.sources.scratch import stage

# Review ids are unique, so this also caps the number of reviews per part.
IDS_PER_PART = 8192

# Chunks of about this length fit the default field size limit of common CSV readers.
CHUNK_CHARS = 65_536

_PART_KEY = ["offering_id", "part"]
_TOTAL_COLUMNS = [
    "n_reviews",
    *(f"{aspect}_{agg}" for aspect in ASPECTS for agg in ("sum", "count")),
]


def compute_aspect_means(
    reviews: DataFrame, aspects: Sequence[str] = ASPECTS
) -> DataFrame:
    """Compute ``n_reviews`` and each aspect's mean per place, from batch or streaming reviews."""
    means = (F.expr(f"avg(`{aspect}`) AS `{aspect}`") for aspect in aspects)
    return reviews.groupBy("offering_id").agg(F.count("*").alias("n_reviews"), *means)


def build_rating_aggregates() -> list[Column]:
    """Build sum and count aggregates over reviews. Unlike means, these can be merged later."""
    totals = (f"{agg}({a}) AS {a}_{agg}" for a in ASPECTS for agg in ("sum", "count"))
    return [F.count("*").alias("n_reviews"), *map(F.expr, totals)]


def build_merge_aggregates() -> list[Column]:
    """Build aggregates that merge the partial totals from ``build_rating_aggregates``."""
    return [F.expr(f"sum({column}) AS {column}") for column in _TOTAL_COLUMNS]


def compute_means_from_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Like ``compute_aspect_means``, but from partial ``build_rating_aggregates`` totals."""
    means = (
        F.expr(f"try_divide(sum({a}_sum), sum({a}_count)) AS {a}") for a in ASPECTS
    )
    return totals.groupBy("offering_id").agg(
        F.sum("n_reviews").alias("n_reviews"), *means, *extra_aggs
    )


def build_profile_parts(
    reviews: DataFrame, cleaner: Cleaner | None = None
) -> DataFrame:
    """Group valid reviews that have an ``offering_id`` into parts, optionally cleaning the text."""
    reviews = _with_part(reviews.select("offering_id", "review_id", *ASPECTS, "text"))
    if cleaner is not None:
        # A single shuffle both parallelizes the cleaning and groups the reviews into parts.
        cleaned = cleaner.clean_text(partition_by(reviews, *_PART_KEY))
        reviews = cleaned.withColumn("text", F.nullif("text", F.lit("")))
    passages = F.sort_array(F.collect_list(F.struct("review_id", "text")))
    return reviews.groupBy(*_PART_KEY).agg(
        *build_rating_aggregates(), passages.alias("passages")
    )


def with_part_text(parts: DataFrame) -> DataFrame:
    """Add ``text``: a part's non-null texts concatenated in id order, or null if it has none."""
    texts = F.array_compact("passages.text")
    return parts.withColumn("text", F.when(F.size(texts) > 0, F.array_join(texts, " ")))


def assemble_profiles(parts: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Return each place's ``n_reviews``, mean ratings and non-null texts concatenated in id order.

    Raises ``ValueError`` naming the largest place if its text exceeds the single-value size limit.
    Pass ``texts`` to run that check on a cheaper source of the same ``(offering_id, text)`` rows.
    """
    max_bytes = get_limit(parts.sparkSession, "profileBytes")
    n_bytes = F.expr("sum(octet_length(text) + 1) - 1 AS n_bytes")
    sizes = (
        (explode_reviews(parts) if texts is None else texts)
        .groupBy("offering_id")
        .agg(n_bytes)
    )
    if (
        largest := sizes.filter(f"n_bytes > {max_bytes}")
        .orderBy(F.desc("n_bytes"))
        .first()
    ):
        raise ValueError(
            f"Place {largest.offering_id} has {largest.n_bytes} bytes of text, but one value holds "
            f"{max_bytes} at most. Use place_profile_parts, which gives the same text in parts."
        )
    sorted_texts = F.sort_array(F.collect_list(F.struct("part", "text")))["text"]
    return compute_means_from_totals(
        with_part_text(parts), F.array_join(sorted_texts, " ").alias("text")
    )


def build_profile_chunks(parts: DataFrame, n_chars: int = CHUNK_CHARS) -> DataFrame:
    """Split profiles of any size into short ``(offering_id, part, piece, <means>, text)`` rows.

    Concatenating a place's chunks by ``part`` and ``piece`` gives its profile plus one trailing
    space. Words are never split. A part without text produces one row with null text.
    """
    means = stage(compute_means_from_totals(parts))
    exploded_chunks = F.posexplode_outer(
        chunk_text(F.concat("text", F.lit(" ")), n_chars)
    )
    chunks = with_part_text(parts).select(
        *_PART_KEY, exploded_chunks.alias("piece", "text")
    )
    joined = lookup_join(
        chunks.fillna({"piece": 0}), means, "offering_id", bound=means, load="n_reviews"
    )
    return joined.select(*_PART_KEY, "piece", *ASPECTS, "text")


def explode_reviews(parts: DataFrame) -> DataFrame:
    """Explode parts into one ``(offering_id, part, review_id, text)`` row per review."""
    return parts.select(*_PART_KEY, F.inline("passages"))


class ProfileTable(RangePartitionedTable):
    """Cleaned profile parts, range-partitioned by review id so new reviews touch few partitions."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["part", "offering_id"])

    def ensure(self, reviews: DataFrame, cleaner: Cleaner) -> None:
        """Build the table from ``reviews`` unless a complete table already exists."""
        if not self.store.exists():
            self.replace(build_profile_parts(reviews, cleaner))

    def merge(self, reviews: DataFrame, cleaner: Cleaner) -> None:
        """Clean and insert reviews that are not yet stored, rewriting only affected partitions."""
        batch = _with_part(reviews)
        keys = batch.select(*_PART_KEY).distinct()
        existing_parts = self.read(around=batch).join(keys, _PART_KEY, "semi")
        new_parts = build_profile_parts(
            batch.join(explode_reviews(existing_parts), "review_id", "anti"), cleaner
        )
        merged = (
            existing_parts.withColumn("is_new", F.lit(False))
            .unionByName(new_parts.withColumn("is_new", F.lit(True)))
            .groupBy(*_PART_KEY)
            .agg(
                *build_merge_aggregates(),
                F.sort_array(F.flatten(F.collect_list("passages"))).alias("passages"),
                F.bool_or("is_new").alias("is_new"),
            )
        )
        self.upsert(merged.filter("is_new").drop("is_new"))


def _with_part(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn(
        "part", F.shiftright("review_id", IDS_PER_PART.bit_length() - 1)
    )
