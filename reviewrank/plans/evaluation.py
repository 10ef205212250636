"""Resumable evaluation jobs and maintenance of their shared results table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.dates import utc_day_start
from reviewrank.functions.text import whitespace_terms, word_terms
from reviewrank.operators import ranking
from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.evaluation import Evaluation
from reviewrank.operators.index import TermIndex, count_terms
from reviewrank.operators.joins import filter_by_keys
from reviewrank.operators.profiles import compute_means_from_totals, explode_reviews
from reviewrank.operators.results import (
    ResultsTable,
    get_earliest_errors,
    get_latest_errors,
    get_pending_queries,
)
from reviewrank.operators.reviews import SAMPLE_SEED, SAMPLE_SIZE
from reviewrank.operators.statistics import comparison
from reviewrank.operators.tfidf import TfIdf
from reviewrank.plans.inputs import Inputs
from reviewrank.plans.profiles import load_or_build_profile_parts
from reviewrank.plans.reviews import sample_queries
from reviewrank.schemas import ASPECTS, MODELS, TABLE_SCHEMAS
from reviewrank.session import run_concurrently, memoize
from reviewrank.sources.csv import current_export, scan_csv, write_csv
from reviewrank.sources.scratch import new_scratch_path, resolve_output_dir, stage

log = logging.getLogger(__name__)


def run_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Evaluate both recommenders end to end on the same sample, starting from raw reviews.

    Writes ``profiles``, ``results`` and ``results_csv`` under ``output_dir``. Each step is skipped
    if its output is complete, so an interrupted run can be resumed. Returns the sample's rating
    errors by query index, with each model's mean.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    parts, sample = run_concurrently(
        spark,
        lambda: load_or_build_profile_parts(Inputs(spark, data_dir), output_dir),
        lambda: sample_queries(spark, data_dir, size, seed),
    )
    queries = sample.filter("offering_id IS NOT NULL")

    def build_index() -> TermIndex:
        postings = count_terms(explode_reviews(parts), whitespace_terms)
        return TermIndex.build(postings, compute_means_from_totals(parts))

    all_results = _evaluate_both_models(
        ResultsTable(spark, f"{output_dir}/results"), queries, build_index
    )
    errors = filter_by_keys(all_results, sample, "row_id")
    export_dir, report = run_concurrently(
        spark,
        lambda: write_csv(errors, f"{output_dir}/results_csv"),
        lambda: comparison(errors),
    )
    log.info("Exported the results to %s", export_dir)
    return report


def resume_from_results_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Resume both models' evaluations from a results CSV and export the completed results as CSV.

    Reads ``source``, defaulting to ``results_csv`` under ``output_dir``. If that export is missing,
    it is initialized from ``prior_results``, or as an empty table. A model's column may be absent
    from the CSV.
    """
    inputs = Inputs(spark, data_dir)
    export_root = f"{resolve_output_dir(spark, output_dir)}/results_csv"

    def export_results(df: DataFrame) -> str:
        return write_csv(df.withColumnRenamed("em1_mse", "EM1_mse"), export_root)

    source = (
        source
        or current_export(spark, export_root)
        or export_results(inputs.open_results(None).read(MODELS))
    )
    prior_results = stage(scan_csv(spark, source, TABLE_SCHEMAS["prior_results"]))
    results = ResultsTable(spark, new_scratch_path(spark, "results"), prior_results)
    completed_results = _evaluate_both_models(
        results, inputs.queries(), inputs.bm25_index
    )
    return scan_csv(
        spark, export_results(completed_results), TABLE_SCHEMAS["prior_results"]
    )


def evaluate_bm25_resumable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the pending BM25 queries and upsert their errors into the results table."""
    inputs = Inputs(spark, data_dir)
    results = inputs.open_results(output_dir)
    return Evaluation(results, "bm25", lambda: Bm25(inputs.bm25_index())).run(
        inputs.queries()
    )


def evaluate_tfidf_resumable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the pending TF-IDF queries and upsert their errors into the results table."""
    inputs = Inputs(spark, data_dir)
    results = inputs.open_results(output_dir)
    return Evaluation(results, "em1", lambda: TfIdf(inputs.tfidf_index())).run(
        inputs.queries()
    )


def pending_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the queries that each model has not yet evaluated."""
    inputs = Inputs(spark, data_dir)
    queries = inputs.queries()
    return get_pending_queries(
        queries, inputs.open_results(output_dir).read(around=queries)
    )


def upsert_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each model's latest errors into the results table, inserting rows for new queries."""
    inputs = Inputs(spark, data_dir)
    results = inputs.open_results(output_dir)
    results.merge(get_latest_errors(inputs.table("metric_updates")))
    return results.read()


def upsert_recent_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2024-03-25",
) -> DataFrame:
    """Upsert errors measured on or after the UTC date ``since`` and return the affected rows.

    If the results table does not exist, it is first backfilled with the earlier measurements.
    After that, only the key ranges of the recently measured queries are read and written.
    """
    inputs = Inputs(spark, data_dir)
    results = inputs.open_results(output_dir)
    updates = inputs.table("metric_updates")
    is_recent = F.col("finished_at") >= utc_day_start(since)
    if not results.table.store.exists():
        results.merge(get_latest_errors(updates.filter(~is_recent)))
    recent_errors = stage(get_latest_errors(updates.filter(is_recent)))
    results.merge(recent_errors)
    return filter_by_keys(results.read(around=recent_errors), recent_errors, "row_id")


def append_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "bm25",
) -> DataFrame:
    """Append the model's earliest error for each query not already in the results table."""
    inputs = Inputs(spark, data_dir)
    results = inputs.open_results(output_dir)
    results.append(get_earliest_errors(inputs.table("metric_updates"), [model]))
    return results.read()


def add_model_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "em2",
) -> DataFrame:
    """Add a new model's column to the results schema and populate it with the latest errors."""
    inputs = Inputs(spark, data_dir)
    results = inputs.open_results(output_dir)
    results.merge(get_latest_errors(inputs.table("metric_updates"), [model]))
    return results.read()


def attach_query_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each query to its place's mean ratings, the ground truth for evaluating its matches."""
    inputs = Inputs(spark, data_dir)
    rated_queries = ranking.attach_query_ratings(
        inputs.queries(), stage(inputs.means())
    )
    return rated_queries.select("row_id", "offering_id", "text", *ASPECTS)


def candidate_rating_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating MSE for all query-candidate pairs so any ranker can be evaluated by lookup."""
    inputs = Inputs(spark, data_dir)
    return ranking.compute_all_candidate_errors(inputs.queries(), inputs.means())


def _evaluate_both_models(
    results: ResultsTable, queries: DataFrame, build_index: Callable[[], TermIndex]
) -> DataFrame:
    """Evaluate both models concurrently from one pass over the text and return all results.

    BM25 errors are persisted as soon as they are computed.
    """
    get_index = memoize(build_index)
    bm25 = Evaluation(results, "bm25", lambda: Bm25(get_index()))
    tfidf = Evaluation(results, "em1", lambda: TfIdf(get_index().split_by(word_terms)))
    spark = queries.sparkSession
    _, tfidf_errors = run_concurrently(
        spark, lambda: bm25.run(queries), lambda: tfidf.score(queries)
    )
    return tfidf.store(tfidf_errors)
