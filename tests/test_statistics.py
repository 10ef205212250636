"""Test summary statistics of stored model errors against NumPy."""

import numpy as np
import pytest

from reviewrank.operators import statistics
from reviewrank.plans import reports
from reviewrank.schemas import TABLE_SCHEMAS
from tests.support import assert_same_rows, make_df, read_rows, sample_data_dir


def results(spark, bm25, em1):
    rows = [
        (row_id, 1, bm25_mse, em1_mse)
        for row_id, (bm25_mse, em1_mse) in enumerate(zip(bm25, em1))
    ]
    return make_df(spark, rows, TABLE_SCHEMAS["prior_results"])


@pytest.mark.parametrize("n", [1, 2, 901, 902])
def test_median_is_exact_with_many_tied_errors(spark, n):
    rng = np.random.default_rng(n)
    errors = np.where(rng.random(n) < 1 / 3, 0.0, rng.lognormal(size=n))
    summary_df = statistics.summarize_error_distribution(
        results(spark, errors.tolist(), [None] * n)
    )
    stddev = errors.std(ddof=1) if n > 1 else None
    expected = ("bm25", n, errors.min(), np.median(errors), errors.max(), stddev)
    assert_same_rows(summary_df, [expected, ("em1", 0, None, None, None, None)])


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark):
    data_dir = sample_data_dir("sf0.1")
    stored_errors = np.array(
        [row[2:] for row in read_rows(data_dir, "prior_results")], float
    )
    errors = {
        model: np.sort(e[~np.isnan(e)])
        for model, e in zip(("bm25", "em1"), stored_errors.T)
    }
    rows = reports.approx_mse_quantiles(spark, data_dir).collect()
    assert len(rows) == 10
    for model, percentile, n, mse in rows:
        ranks = np.flatnonzero(errors[model] == mse) + 1
        assert n == len(errors[model])
        assert np.abs(ranks - n * percentile / 100).min() <= n / 1000 + 1


def test_quantiles_are_null_for_empty_input(spark, no_rows):
    expected = [
        (model, pct, 0, None)
        for model in ("bm25", "em1")
        for pct in reports.PERCENTILES
    ]
    assert_same_rows(reports.approx_mse_quantiles(spark, no_rows), expected)


@pytest.mark.parametrize("n", [50, 3000])
def test_bootstrap_interval_approximates_row_resampling(spark, n):
    rng = np.random.default_rng(n)
    bm25 = rng.lognormal(sigma=1.5, size=n)
    em1 = rng.lognormal(size=n)
    diffs = bm25 - em1
    resampled_means = [rng.choice(diffs, n).mean() for _ in range(20_000)]

    results_df = results(spark, [*bm25.tolist(), None], [*em1.tolist(), 1.0])
    actual = statistics.bootstrap_mean_difference(results_df).first()
    assert (actual.n_pairs, actual.mean_diff) == (n, pytest.approx(diffs.mean()))
    margin = 0.25 * diffs.std(ddof=1) / n**0.5
    assert actual[2:] == pytest.approx(
        np.percentile(resampled_means, [2.5, 97.5]), abs=margin
    )
    assert_same_rows(
        statistics.bootstrap_mean_difference(results_df.repartition(3)),
        [actual],
        tolerance=1e-12,
    )


def test_bootstrap_interval_requires_at_least_two_pairs(spark):
    assert_same_rows(
        statistics.bootstrap_mean_difference(results(spark, [], [])),
        [(0, None, None, None)],
    )
    assert_same_rows(
        statistics.bootstrap_mean_difference(results(spark, [3.0], [1.0])),
        [(1, 2.0, None, None)],
    )


def test_opposite_outliers_both_widen_the_bootstrap_interval(spark):
    rng = np.random.default_rng(0)
    bm25, em1 = rng.uniform(0, 0.5, (2, 60))
    bm25[21], em1[32] = 6.3, 5.7
    diffs = bm25 - em1
    expected = np.percentile(rng.choice(diffs, (100_000, 60)).mean(axis=1), [2.5, 97.5])
    actual = statistics.bootstrap_mean_difference(
        results(spark, bm25.tolist(), em1.tolist())
    ).first()
    assert actual[2:] == pytest.approx(expected, abs=0.25 * diffs.std(ddof=1) / 60**0.5)


@pytest.mark.parametrize("outlier", [1e17, np.inf])
def test_mean_is_accurate_after_removing_extreme_outlier(spark, outlier):
    worst_df = statistics.get_worst_queries(
        results(spark, [outlier, 0.3, 0.2, 0.1], [1.0] * 4)
    )
    means_df = worst_df.filter("model_name = 'bm25'").select(
        "worst_rank", "bm25_mean_after"
    )
    assert_same_rows(means_df, [(1, 0.2), (2, 0.15), (3, 0.1), (4, None)])
