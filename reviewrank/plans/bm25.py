"""Jobs that build the BM25 index and compute statistics and recommendations from it."""

from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewrank.functions.text import whitespace_terms, words
from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.cleaning import Cleaner
from reviewrank.operators.index import (
    IS_BLANK,
    TermIndex,
    count_terms,
    retokenize_postings,
)
from reviewrank.operators.joins import lookup_join
from reviewrank.operators.ranking import (
    RECOMMENDATION_COLUMNS,
    RANKED_RECOMMENDATION_COLUMNS,
    REVIEW_RECOMMENDATION_COLUMNS,
    with_rating_mse,
)
from reviewrank.operators.reviews import as_queries
from reviewrank.operators.selective import CandidateIndex, Tolerance
from reviewrank.operators.statistics import summarize_groups
from reviewrank.operators.tiles import TileSearch
from reviewrank.plans.inputs import Inputs
from reviewrank.session import map_concurrently
from reviewrank.sources.scratch import resolve_output_dir, short_lived_shuffles, stage

K1_GRID = (0.9, 1.5, 2.1)
B_GRID = (0.4, 0.75, 1.0)

NEAR_BEST = Tolerance(share=0.9, relative=0.1)

_CANDIDATE_INDEX_NAME = "bm25_candidates"


def build_bm25_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the shared BM25 index and return its term counts with each place's document length.

    If ``output_dir`` is ``data_dir``, all search jobs use this index until the tables change.
    """
    index = Inputs(spark, data_dir).store_bm25_index(
        resolve_output_dir(spark, output_dir)
    )
    return index.by_place(index.postings, index.lengths)


def corpus_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's document and total frequency, with the corpus size and ``avgdl``."""
    index = Inputs(spark, data_dir).bm25_index()
    avgdl = f"try_divide({index.totals.n_uses}L, n_places)"
    return index.terms.selectExpr(
        "*", f"{index.n_places}L AS n_places", f"{avgdl} AS avgdl"
    )


def leave_one_out_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each place, the corpus statistics with that place excluded."""
    return Bm25(Inputs(spark, data_dir).bm25_index()).leave_one_out_stats()


def bm25_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDF of each query term, excluding the query's own place from the corpus."""
    inputs = Inputs(spark, data_dir)
    weights = Bm25(inputs.bm25_index()).query_weights(inputs.queries())
    terms = weights.filter(f"NOT {IS_BLANK}").dropDuplicates(["offering_id", "term"])
    return terms.selectExpr(
        "offering_id AS excluded_id", "term", "df", "raw_idf", "idf"
    )


def bm25_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every other place that shares a term with a query, for downstream ranking."""
    inputs = Inputs(spark, data_dir)
    return Bm25(inputs.bm25_index()).scores(inputs.queries()).drop("offering_id")


def recommend_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the most similar other place for each query by BM25, with its rating error."""
    inputs = Inputs(spark, data_dir)
    return (
        Bm25(inputs.bm25_index())
        .recommend(inputs.queries())
        .selectExpr(*RECOMMENDATION_COLUMNS)
    )


def top_places_bm25(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List each query's ``k`` most similar other places by BM25, with their rating errors."""
    inputs = Inputs(spark, data_dir)
    return (
        Bm25(inputs.bm25_index())
        .recommend(inputs.queries(), k)
        .selectExpr(*RANKED_RECOMMENDATION_COLUMNS)
    )


def search_bm25_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Like ``top_places_bm25``, but use the index under ``output_dir``, writing it if needed.

    Only the partitions that contain query terms are read.
    """
    inputs = Inputs(spark, data_dir)
    model = Bm25(inputs.store_bm25_index(resolve_output_dir(spark, output_dir)))
    return model.recommend(inputs.queries(), k).selectExpr(
        *RANKED_RECOMMENDATION_COLUMNS
    )


def explain_bm25_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query term's contribution to the BM25 score of the recommended place."""
    inputs = Inputs(spark, data_dir)
    contributions = Bm25(inputs.bm25_index()).explain(inputs.queries())
    return contributions.selectExpr(
        "row_id",
        "term",
        "match_id",
        "query_tf",
        "tf AS match_tf",
        "idf",
        "contribution",
    )


def evaluate_all_reviews_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate exact BM25 search on every retained review instead of a sample."""
    inputs = Inputs(spark, data_dir)
    with short_lived_shuffles(spark):
        matches = Bm25(inputs.bm25_index()).recommend(as_queries(inputs.placed_texts()))
    return matches.selectExpr(*REVIEW_RECOMMENDATION_COLUMNS)


def build_candidate_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the candidates for ``approx_recommend_bm25``: hubs and each term's top postings.

    If ``output_dir`` is ``data_dir``, that job uses them, with the search effort calibrated here,
    until the tables change. Returns each term's indexed places, ranked by ``impact``.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.derived_store(
        resolve_output_dir(spark, output_dir), _CANDIDATE_INDEX_NAME
    )
    if not store.exists():
        search = _build_all_reviews_search(inputs, inputs.bm25_index())
        CandidateIndex.build(search, 1, NEAR_BEST).write(store)
    impact_lists = store.read("impact_lists").filter("trim(term) != ''")
    return impact_lists.select("term", F.posexplode("holders")).selectExpr(
        "term",
        "pos + 1 AS impact_rank",
        "col.candidate_id AS offering_id",
        "col.impact",
    )


def approx_recommend_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate best BM25 match for every retained review without scoring all places.

    At least 90% of matches score within 10% of the optimum. Scores are exact. If there is no
    persisted candidate index, one is built for this run.
    """
    inputs = Inputs(spark, data_dir)
    index = inputs.bm25_index()
    store = inputs.stored_with_tables(_CANDIDATE_INDEX_NAME)
    search = _build_all_reviews_search(inputs, index)
    candidates = (
        CandidateIndex.open(store)
        if store
        else CandidateIndex.build(search, 1, NEAR_BEST)
    )
    return with_rating_mse(candidates.top_matches(search), index.places).selectExpr(
        *REVIEW_RECOMMENDATION_COLUMNS
    )


def bm25_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the mean rating error and count changed matches over a grid of ``k1`` and ``b``."""
    inputs = Inputs(spark, data_dir)
    model = Bm25(inputs.bm25_index())
    grid = list(product(K1_GRID, B_GRID))
    matches = with_rating_mse(model.sweep(inputs.queries(), grid), model.index.places)
    is_default = (F.col("k1") == model.k1) & (F.col("b") == model.b)
    default_match = F.max(F.when(is_default, F.col("match_id"))).over(
        Window.partitionBy("row_id")
    )
    return summarize_groups(
        matches.withColumn("changed", F.col("match_id") != default_match),
        {"k1": K1_GRID, "b": B_GRID},
        F.count("mse").alias("n"),
        F.avg("mse").alias("mean_mse"),
        F.count_if("changed").alias("n_changed"),
    )


def cleaning_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each cleaning stage affects vocabulary size and BM25's rating error.

    No cleaning rule crosses a whitespace boundary, so the reviews are read once and each stage's
    term counts are derived from the raw counts.
    """
    inputs = Inputs(spark, data_dir)
    queries = inputs.queries()
    raw_index = TermIndex.build(
        count_terms(inputs.placed_texts(), whitespace_terms), inputs.means()
    )
    word_postings = raw_index.postings.withColumn(
        "word", F.explode(words("term"))
    ).drop("term")

    def tokenize_words() -> tuple[TermIndex, DataFrame]:
        word_queries = queries.withColumn("text", F.array_join(words("text"), " "))
        return raw_index.split_by(words), word_queries

    def apply_cleaner(cleaner: Cleaner) -> tuple[TermIndex, DataFrame]:
        lemmas = cleaner.lemmatize(word_postings).withColumnRenamed("lemma", "term")
        index = raw_index.with_postings(retokenize_postings(lemmas, whitespace_terms))
        return index, stage(cleaner.clean_text(queries))

    stages = {
        "raw": lambda: (raw_index, queries),
        "words": tokenize_words,
        "content_words": lambda: apply_cleaner(
            Cleaner.from_stop_words(inputs.table("stop_words"))
        ),
        "lemmas": lambda: apply_cleaner(inputs.cleaner()),
    }

    def evaluate_stage(name: str) -> DataFrame:
        index, stage_queries = stages[name]()
        matches = Bm25(index).recommend(stage_queries)
        stage_columns = (f"'{name}' AS stage", f"{index.totals.n_terms}L AS n_terms")
        return stage(
            matches.selectExpr(
                *stage_columns, "count(mse) AS n", "avg(mse) AS mean_mse"
            )
        )

    return reduce(DataFrame.union, map_concurrently(spark, evaluate_stage, stages))


def query_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each review's raw and cleaned terms, and how many can match another place."""
    inputs = Inputs(spark, data_dir)
    reviews = inputs.placed_texts()

    def explode_terms(texts: DataFrame, is_raw: bool) -> DataFrame:
        term = F.explode_outer(whitespace_terms("text"))
        return texts.withColumns({"term": term, "is_raw": F.lit(is_raw)}).drop("text")

    clean_terms = stage(explode_terms(inputs.cleaner().lemmas(reviews), is_raw=False))
    # A term occurs in another place unless its min and max offering_id both equal the review's.
    aggs = (
        "min(offering_id) AS lowest",
        "max(offering_id) AS highest",
        "count(*) AS n_uses",
    )
    term_stats = stage(clean_terms.groupBy("term").agg(*map(F.expr, aggs)))
    can_match = "(lowest != offering_id OR highest != offering_id)"

    terms = explode_terms(reviews, is_raw=True).unionByName(clean_terms)
    return (
        lookup_join(terms, term_stats, "term", "left", bound=term_stats, load="n_uses")
        .groupBy("review_id")
        .agg(
            F.expr("count_if(is_raw AND term IS NOT NULL) AS n_raw"),
            F.expr(f"count_if(is_raw AND {can_match}) AS n_raw_matched"),
            F.expr("count_if(NOT is_raw AND term IS NOT NULL) AS n_clean"),
            F.expr(f"count_if(NOT is_raw AND {can_match}) AS n_clean_matched"),
        )
    )


def _build_all_reviews_search(inputs: Inputs, index: TermIndex) -> TileSearch:
    search = Bm25(index).tile_search(as_queries(inputs.placed_texts()))
    return replace(search, postings=stage(search.postings))
