"""Test that streams match batch results regardless of micro-batch boundaries, order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.ranking import RECOMMENDATION_COLUMNS
from reviewrank.plans.bm25_sql import BM25_RECOMMENDATIONS
from reviewrank.plans.evaluation_sql import UPSERTED_RESULTS
from reviewrank.plans.profiles_sql import ASPECT_MEANS
from reviewrank.plans.reports import mean_mse
from reviewrank.sources import files, store
from reviewrank.sources.tables import read_table
from reviewrank.streaming import intake, measurements, search
from reviewrank.streaming.intake_sql import MONTHLY_RATINGS, REVIEW_VERDICTS
from reviewrank.streaming.measurements_sql import DAILY_MODEL_ERRORS
from reviewrank.streaming.search_sql import TERM_INDEX
from tests.corpora import EDGE_CASE_TABLES
from tests.support import add_file, assert_matches_sql, write_tables

STREAMS = {
    intake.stream_review_intake: ("reviews", REVIEW_VERDICTS),
    intake.stream_place_means: ("reviews", ASPECT_MEANS),
    intake.stream_monthly_ratings: ("reviews", MONTHLY_RATINGS),
    search.stream_term_index: ("reviews", TERM_INDEX),
    search.stream_recommend_bm25: ("eval_queries", BM25_RECOMMENDATIONS),
    measurements.stream_results_upsert: ("metric_updates", UPSERTED_RESULTS),
    measurements.stream_daily_model_error: ("metric_updates", DAILY_MODEL_ERRORS),
}


@pytest.mark.parametrize("job", STREAMS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, set_limits, monkeypatch, tmp_path, job
):
    table, sql = STREAMS[job]
    # Split rows round-robin, newest first, so late rows and duplicates land in later batches.
    batches = [EDGE_CASE_TABLES[table][::-1][offset::3] for offset in range(3)]
    data_dir = write_tables(tmp_path / "in", **EDGE_CASE_TABLES | {table: batches[0]})
    add_file(data_dir, table, batches[1])
    output_dir = str(tmp_path / "out")
    set_limits(bytesPerBatch=1)
    monkeypatch.setattr(store, "MAX_ADDED_VERSIONS", 2)

    create_marker = files.create_marker
    failure_points = ["after", "before"]

    def fail_on_second_batch(session, path: str) -> None:
        failure_point = (
            failure_points.pop() if failure_points and "-batch1/" in path else None
        )
        if failure_point != "before":
            create_marker(session, path)
        if failure_point:
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(files, "create_marker", fail_on_second_batch)
    while failure_points:
        with pytest.raises(Exception, match="stopped by the test"):
            job(spark, data_dir, output_dir)
    add_file(data_dir, table, batches[2])
    assert_matches_sql(job(spark, data_dir, output_dir).toArrow(), sql, data_dir)


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    Path(tmp_path, "reviews.parquet").mkdir()
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    assert intake.stream_place_means(spark, data_dir, output_dir).isEmpty()
    write_tables(tmp_path, **EDGE_CASE_TABLES)
    means_df = intake.stream_place_means(spark, data_dir, output_dir)
    assert_matches_sql(means_df.toArrow(), ASPECT_MEANS, data_dir)


def test_running_stream_ingests_new_files_and_reports_include_them(spark, tmp_path):
    updates = EDGE_CASE_TABLES["metric_updates"]
    data_dir = write_tables(
        tmp_path / "in", **EDGE_CASE_TABLES | {"metric_updates": updates[:5]}
    )
    output_dir = str(tmp_path / "out")
    with ThreadPoolExecutor(1) as pool:
        job = measurements.stream_results_upsert
        future = pool.submit(job, spark, data_dir, output_dir, "100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(data_dir, "metric_updates", updates[5:])
            # The first call may return after a file listing that started before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result().toArrow(), UPSERTED_RESULTS, data_dir)
    assert [row.n for row in mean_mse(spark, data_dir, output_dir).collect()] == [7, 5]


def test_streamed_index_is_searchable(spark, odd_rows, tmp_path):
    search.stream_term_index(spark, odd_rows, str(tmp_path))
    model = Bm25(search.live_index(store.Store(spark, f"{tmp_path}/live_index")))
    recommendations_df = model.recommend(
        read_table(spark, odd_rows, "eval_queries")
    ).selectExpr(*RECOMMENDATION_COLUMNS)
    assert_matches_sql(recommendations_df.toArrow(), BM25_RECOMMENDATIONS, odd_rows)
