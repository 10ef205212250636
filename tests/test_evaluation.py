"""Tests that evaluations resume without recomputation and result merges are idempotent."""

import logging
from math import nan

import pytest

from reviewrank.operators.bm25 import Bm25
from reviewrank.operators.results import ResultsTable
from reviewrank.operators.tfidf import TfIdf
from reviewrank.plans import evaluation, reports
from reviewrank.plans.reviews import sample_queries
from reviewrank.schemas import TABLE_SCHEMAS
from reviewrank.sources.csv import read_export
from tests.corpora import WORKED_EXAMPLE
from tests.support import as_rows, assert_same_rows, make_df, write_tables


def stop(*_):
    raise InterruptedError


def test_resumed_run_scores_only_pending_queries(spark, tmp_path, monkeypatch, caplog):
    # The stored MSE values are fake, so recomputing any of them would fail the test.
    prior_results = [(0, 10, 9.0, None), (1, 10, nan, 0.5), (99, 70, 1.0, 1.5)]
    tables = WORKED_EXAMPLE | {"eval_queries": WORKED_EXAMPLE["eval_queries"][:3]}
    data_dir = write_tables(tmp_path / "in", **tables, prior_results=prior_results)
    output_dir = str(tmp_path / "out")
    expected = [
        (0, 10, 9.0, None),
        (1, 10, 0.178571, 0.5),
        (2, 20, 8.0, None),
        (99, 70, 1.0, 1.5),
    ]

    with caplog.at_level(logging.INFO, "reviewrank"):
        results = evaluation.evaluate_bm25_resumable(spark, data_dir, output_dir)
    assert_same_rows(results, expected, tolerance=1e-6)
    assert "Mean bm25 error over 4 queries: 4.544643" in caplog.text

    monkeypatch.setattr(Bm25, "recommend", stop)
    assert_same_rows(
        evaluation.evaluate_bm25_resumable(spark, data_dir, output_dir), results
    )
    pending = evaluation.pending_queries(spark, data_dir, output_dir)
    assert_same_rows(pending, [("em1", 0, 10, True), ("em1", 2, 20, True)])


def test_interrupted_comparison_resumes_from_saved_results(
    spark, worked_example, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TfIdf, "recommend", stop)
        evaluation.run_model_comparison(spark, worked_example, str(tmp_path))
    partial_means = reports.mean_mse(spark, worked_example, str(tmp_path))
    assert_same_rows(
        partial_means, [("bm25", 8, 0, 2.035714), ("em1", 0, 8, None)], tolerance=1e-6
    )

    monkeypatch.setattr(Bm25, "recommend", stop)
    results = evaluation.run_model_comparison(spark, worked_example, str(tmp_path))
    summary = results.select("row_id", "query_index", "bm25_mean", "em1_mean")
    assert_same_rows(summary, [(i, i + 1, 2.0357, 1.8884) for i in range(8)])

    monkeypatch.setattr(TfIdf, "recommend", stop)
    rerun_results = evaluation.run_model_comparison(
        spark, worked_example, str(tmp_path)
    )
    assert_same_rows(rerun_results, results)
    exported = read_export(
        spark, f"{tmp_path}/results_csv", TABLE_SCHEMAS["prior_results"]
    )
    assert_same_rows(exported, results.select(*exported.columns))


@pytest.mark.parametrize(
    "job",
    [evaluation.upsert_results, evaluation.append_results, evaluation.add_model_column],
)
def test_merging_updates_is_idempotent(spark, odd_rows, tmp_path, job):
    first_run = job(spark, odd_rows, str(tmp_path))
    second_run = job(spark, odd_rows, str(tmp_path))
    assert second_run.columns == first_run.columns
    assert_same_rows(second_run, as_rows(first_run))


def test_merge_evolves_schema_for_new_model(spark, tmp_path):
    results = ResultsTable(spark, str(tmp_path))
    assert results.read(["bm25"]).columns == ["row_id", "offering_id", "bm25_mse"]

    schema = "row_id bigint, offering_id bigint, {}_mse double"
    results.merge(make_df(spark, [(1, 10, 0.5), (2, 20, 0.25)], schema.format("bm25")))
    results.merge(make_df(spark, [(2, 99, 1.0), (3, 30, 2.0)], schema.format("em1")))
    results.merge(make_df(spark, [(2, 99, None)], schema.format("bm25")))
    assert_same_rows(
        results.read(), [(1, 10, 0.5, None), (2, 20, 0.25, 1.0), (3, 30, None, 2.0)]
    )


def test_comparison_reports_only_current_sample(spark, worked_example, tmp_path):
    for seed in (1, 2):
        report = evaluation.run_model_comparison(
            spark, worked_example, str(tmp_path), 3, seed
        )
        sample = sample_queries(spark, worked_example, 3, seed)
        assert_same_rows(report.select("row_id"), sample.select("row_id"))
    assert ResultsTable(spark, f"{tmp_path}/results").read().count() > 3
