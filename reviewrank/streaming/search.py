"""Incrementally update the search index and serve incoming queries."""

from pyspark.sql import DataFrame, SparkSession

from reviewrank.functions.text import whitespace_terms
from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.index import TermIndex, merge_postings, count_terms
from reviewrank.operators.joins import repartition_if_small
from reviewrank.operators.profiles import (
    build_merge_aggregates,
    compute_means_from_totals,
    build_rating_aggregates,
)
from reviewrank.operators.ranking import RECOMMENDATION_COLUMNS
from reviewrank.operators.reviews import get_reviews_with_place
from reviewrank.plans.inputs import Inputs
from reviewrank.sources.scratch import resolve_output_dir, scratch_scope, stage
from reviewrank.sources.store import Store
from reviewrank.sources.tables import stream_table
from reviewrank.streaming.runner import run_stream


def stream_term_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the search index so new reviews are searchable without a rebuild.

    Counts are additive, so each batch appends its partial counts and the stream is stateless.
    Returns each place's terms with their term frequency (``tf``) and document frequency (``df``).
    """
    store = Store(spark, f"{resolve_output_dir(spark, output_dir)}/live_index")
    cleaner = Inputs(spark, data_dir).cleaner()

    def index_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        reviews = get_reviews_with_place(repartition_if_small(batch_df))
        postings = count_terms(cleaner.lemmas(reviews), whitespace_terms)
        totals = reviews.groupBy("offering_id").agg(*build_rating_aggregates())
        store.append({"postings": postings, "ratings": totals}, batch_id)
        if store.needs_compaction():
            postings = merge_postings(store.read("postings"))
            totals = (
                store.read("ratings")
                .groupBy("offering_id")
                .agg(*build_merge_aggregates())
            )
            store.replace({"postings": postings, "ratings": totals}, batch_id)

    run_stream(
        stream_table(spark, data_dir, "reviews"), store, index_batch, interval=interval
    )
    index = live_index(store)
    return index.with_df(index.postings).select("offering_id", "term", "tf", "df")


def live_index(store: Store) -> TermIndex:
    """Build a searchable index from the latest snapshot written by ``stream_term_index``."""
    postings, ratings = store.read_together("postings", "ratings")
    return TermIndex.build(merge_postings(postings), compute_means_from_totals(ratings))


def stream_recommend_bm25(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Recommend places for incoming queries using the stored BM25 index, building it if needed."""
    output_dir = resolve_output_dir(spark, output_dir)
    model = Bm25(Inputs(spark, data_dir).store_bm25_index(output_dir))
    store = Store(spark, f"{output_dir}/answers")

    def recommend_batch(queries: DataFrame, batch_id: int | None) -> None:
        with scratch_scope(spark):
            recommendations = model.recommend(stage(queries))
            store.append(
                {"answers": recommendations.selectExpr(*RECOMMENDATION_COLUMNS)},
                batch_id,
            )

    run_stream(
        stream_table(spark, data_dir, "eval_queries"),
        store,
        recommend_batch,
        interval=interval,
    )
    return store.read("answers")
