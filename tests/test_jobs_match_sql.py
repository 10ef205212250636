"""Tests that every job with an exact result matches its DuckDB reference query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from reviewrank.plans import (
    bm25,
    bm25_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    reviews,
    reviews_sql,
    text,
    text_sql,
    wording,
    wording_sql,
)
from reviewrank.streaming import (
    intake,
    intake_sql,
    measurements,
    measurements_sql,
    search,
    search_sql,
)
from tests.support import assert_matches_sql, sample_data_dir

SQL_BY_JOB = {
    evaluation.run_model_comparison: evaluation_sql.MODEL_COMPARISON,
    ingest.export_reviews_csv: ingest_sql.EXPORTED_REVIEWS,
    reviews.parse_ratings: reviews_sql.PARSED_RATINGS,
    reviews.prepare_reviews: reviews_sql.PREPARED_REVIEWS,
    reviews.sample_queries: reviews_sql.SAMPLED_QUERIES,
    reviews.rating_key_census: reviews_sql.RATING_KEY_COUNTS,
    reviews.filter_loss_by_place: reviews_sql.FILTER_LOSS_BY_PLACE,
    text.tokenize_reviews: text_sql.TOKENIZED_REVIEWS,
    text.lemmatize_vocabulary: text_sql.LEMMATIZED_VOCABULARY,
    text.clean_reviews: text_sql.CLEANED_REVIEWS,
    wording.learn_abbreviations: wording_sql.LEARNED_ABBREVIATIONS,
    wording.split_review_sentences: wording_sql.REVIEW_SENTENCES,
    wording.correct_review_spelling: wording_sql.CORRECTED_REVIEWS,
    wording.plural_evidence: wording_sql.PLURAL_EVIDENCE,
    wording.aspect_opinion_terms: wording_sql.ASPECT_OPINION_TERMS,
    profiles.aspect_means: profiles_sql.ASPECT_MEANS,
    profiles.build_place_profiles: profiles_sql.RAW_PROFILES,
    profiles.materialize_profiles: profiles_sql.CLEANED_PROFILES,
    profiles.refresh_profiles: profiles_sql.REFRESHED_PROFILES,
    profiles.place_profile_parts: profiles_sql.PROFILE_PARTS,
    profiles.export_profile_pieces: profiles_sql.PROFILE_PIECES,
    profiles.expire_old_reviews: profiles_sql.PROFILES_AFTER_EXPIRY,
    bm25.build_bm25_index: bm25_sql.BM25_INDEX,
    bm25.corpus_term_stats: bm25_sql.CORPUS_TERM_STATS,
    bm25.leave_one_out_stats: bm25_sql.LEAVE_ONE_OUT_STATS,
    bm25.bm25_idf: bm25_sql.BM25_IDF,
    bm25.bm25_scores: bm25_sql.BM25_SCORES,
    bm25.recommend_bm25: bm25_sql.BM25_RECOMMENDATIONS,
    bm25.top_places_bm25: bm25_sql.BM25_TOP_PLACES,
    bm25.search_bm25_index: bm25_sql.BM25_TOP_PLACES,
    bm25.explain_bm25_match: bm25_sql.BM25_MATCH_EXPLANATIONS,
    bm25.evaluate_all_reviews_bm25: bm25_sql.BM25_FOR_ALL_REVIEWS,
    bm25.bm25_parameter_sweep: bm25_sql.BM25_PARAMETER_SWEEP,
    bm25.cleaning_ablation: bm25_sql.CLEANING_ABLATION,
    bm25.query_term_coverage: bm25_sql.QUERY_TERM_COVERAGE,
    evaluation.evaluate_bm25_resumable: evaluation_sql.RESULTS_AFTER_BM25,
    evaluation.evaluate_tfidf_resumable: evaluation_sql.RESULTS_AFTER_TFIDF,
    evaluation.resume_from_results_csv: evaluation_sql.RESULTS_AFTER_BOTH,
    evaluation.pending_queries: evaluation_sql.PENDING_QUERIES,
    evaluation.upsert_results: evaluation_sql.UPSERTED_RESULTS,
    evaluation.upsert_recent_results: evaluation_sql.RECENTLY_MEASURED_RESULTS,
    evaluation.append_results: evaluation_sql.APPENDED_RESULTS,
    evaluation.add_model_column: evaluation_sql.WIDENED_RESULTS,
    evaluation.attach_query_ratings: evaluation_sql.QUERY_RATINGS,
    evaluation.candidate_rating_mse: evaluation_sql.CANDIDATE_RATING_ERRORS,
    reports.compare_models: reports_sql.ERRORS_BY_QUERY_INDEX,
    reports.mean_mse: reports_sql.MEAN_ERRORS,
    reports.mse_distribution: reports_sql.ERROR_DISTRIBUTION,
    reports.paired_model_test: reports_sql.PAIRED_MODEL_TEST,
    reports.worst_query_influence: reports_sql.WORST_QUERY_INFLUENCE,
    reports.error_by_place: reports_sql.ERRORS_BY_PLACE,
    intake.stream_review_intake: intake_sql.REVIEW_VERDICTS,
    intake.stream_place_means: profiles_sql.ASPECT_MEANS,
    intake.stream_monthly_ratings: intake_sql.MONTHLY_RATINGS,
    search.stream_term_index: search_sql.TERM_INDEX,
    search.stream_recommend_bm25: bm25_sql.BM25_RECOMMENDATIONS,
    measurements.stream_results_upsert: evaluation_sql.UPSERTED_RESULTS,
    measurements.stream_daily_model_error: measurements_sql.DAILY_MODEL_ERRORS,
}

# Empty input matters most for jobs that always return rows or build their plan from data statistics.
EMPTY_INPUT_JOBS = [
    evaluation.run_model_comparison,
    ingest.export_reviews_csv,
    reviews.prepare_reviews,
    text.tokenize_reviews,
    profiles.refresh_profiles,
    profiles.expire_old_reviews,
    evaluation.resume_from_results_csv,
    bm25.build_bm25_index,
    bm25.bm25_parameter_sweep,
    reports.compare_models,
    reports.mean_mse,
    reports.mse_distribution,
    reports.paired_model_test,
    reports.worst_query_influence,
    search.stream_term_index,
    measurements.stream_results_upsert,
    evaluation.upsert_recent_results,
    bm25.search_bm25_index,
    wording.split_review_sentences,
    wording.correct_review_spelling,
    wording.plural_evidence,
    wording.aspect_opinion_terms,
]

CASES = [(job, data) for data in ("generated", "odd_rows") for job in SQL_BY_JOB]
CASES += [(job, "no_rows") for job in EMPTY_INPUT_JOBS]


@pytest.fixture(scope="module")
def folders(odd_rows, no_rows) -> dict[str, str]:
    return {
        "generated": sample_data_dir("sf0.001"),
        "odd_rows": odd_rows,
        "no_rows": no_rows,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since query planning dominates small jobs' runtime."""
    items = (item for item in request.session.items if item.module is request.module)
    selected_cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(6)

    def run_job(job, data: str):
        return job(spark, folders[data]).toArrow()

    yield {
        (case["job"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "data"), CASES)
def test_job_matches_reference_sql(job, data, results, folders):
    assert_matches_sql(results[job, data].result(), SQL_BY_JOB[job], folders[data])
