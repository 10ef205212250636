"""Tokenize and clean review text, and compute vocabulary statistics."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.text import keep_alphabetic, tokens, word_terms
from reviewrank.operators.cleaning import Cleaner, default_stop_words, remove_stop_words
from reviewrank.operators.joins import hash_bucket, lookup_join
from reviewrank.operators.plurals import build_noun_exceptions, score_plural_candidates
from reviewrank.operators.statistics import summarize_groups
from reviewrank.plans.inputs import Inputs
from reviewrank.sources.scratch import resolve_output_dir, stage
from reviewrank.sources.tables import ensure_table

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# Sketches are merged in this many groups first, so that no task has to merge them all.
_MERGE_GROUPS = 256


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into ``tokens``, keep the alphabetic ``words``, then remove stop words."""
    inputs = Inputs(spark, data_dir)
    tokenized = inputs.reviews().select("review_id", tokens("text").alias("tokens"))
    alphabetic = tokenized.withColumn("words", keep_alphabetic("tokens"))
    return remove_stop_words(alphabetic, inputs.table("stop_words"), "review_id")


def lemmatize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each content word in the reviews to its noun lemma, and count its occurrences."""
    inputs = Inputs(spark, data_dir)
    return (
        inputs.cleaner()
        .lemmatize(inputs.vocabulary())
        .select("word", "lemma", "n_uses")
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review's text for search."""
    inputs = Inputs(spark, data_dir)
    cleaned = inputs.cleaner().clean(inputs.reviews().select("review_id", "text"))
    return cleaned.selectExpr(
        "review_id",
        "array_join(lemmas, ' ') AS clean_text",
        "bigint(size(lemmas)) AS n_words",
    )


def derive_word_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, min_uses: int = 5
) -> DataFrame:
    """Create the stop word, noun exception and noun lexicon tables under ``output_dir``.

    The stop words are common English ones. In place of a dictionary, the lexicon holds all other
    words that occur at least ``min_uses`` times. The exceptions prevent lemmatizing a frequent word
    to a singular used in different contexts, so ``rooms`` becomes ``room`` but ``news`` is
    unchanged. Existing tables are not overwritten. Returns the lexicon.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    stop_words = ensure_table(default_stop_words(spark), output_dir, "stop_words")
    plural_scores = score_plural_candidates(inputs.content_words(stop_words))
    ensure_table(build_noun_exceptions(plural_scores), output_dir, "noun_exceptions")
    frequent_words = inputs.vocabulary().filter(F.col("n_uses") >= min_uses)
    nouns = Cleaner.from_stop_words(stop_words).lemmatize(frequent_words).select("word")
    return ensure_table(nouns, output_dir, "noun_lexicon")


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raw terms per place and overall, for index sizing."""
    reviews = Inputs(spark, data_dir).reviews().filter("offering_id IS NOT NULL")
    terms = reviews.select(
        "offering_id", F.explode_outer(word_terms("text")).alias("term")
    )
    places = stage(
        terms.groupBy("offering_id").agg(
            F.count("term").alias("n_uses"),
            F.hll_sketch_agg("term", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    merged = F.hll_union_agg("sketch")
    groups = places.groupBy(hash_bucket("offering_id", _MERGE_GROUPS)).agg(
        merged.alias("sketch")
    )
    return places.select(
        "offering_id",
        "n_uses",
        F.hll_sketch_estimate("sketch").alias("n_terms"),
        groups.agg(F.hll_sketch_estimate(merged)).scalar().alias("corpus_terms"),
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find stop word candidates: terms with a relative frequency of at least ``share``.

    A single pass builds fixed-size sketches, so the vocabulary is never shuffled. They overestimate
    by less than ``share / 4``: no frequent term is missed, and none below ``share / 2`` is listed.
    """
    inputs = Inputs(spark, data_dir)
    max_tracked = ceil(16 / share)
    terms = inputs.reviews().select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        F.explode(word_terms("text")).alias("term"),
    )
    # Spark cannot merge zero sketches, so always emit group 0, even if no review has a term.
    group_sketches = summarize_groups(
        terms,
        {"group": [0]},
        F.expr("count(term) AS total"),
        F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {max_tracked}) AS merged"
    frequent_terms = (
        group_sketches.selectExpr("sum(total) AS total", merge_expr)
        .selectExpr(
            "total", f"inline(approx_top_k_estimate(merged, {ceil(2 / share)}))"
        )
        .filter(f"item IS NOT NULL AND count >= {0.75 * share}D * total")
        .selectExpr("item AS term", "count AS n_uses")
    )
    stop_words = inputs.table("stop_words").selectExpr(
        "word AS term", "true AS is_stop_word"
    )
    flagged = lookup_join(
        frequent_terms, stop_words.distinct(), "term", "left", bound=stop_words
    )
    return flagged.fillna({"is_stop_word": False})
