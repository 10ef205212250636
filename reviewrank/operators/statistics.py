"""Summary statistics and model comparison tests for a results table. Missing errors are null."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from math import e, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.operators.ordering import with_row_numbers, with_running_totals
from reviewrank.operators.results import unpivot_errors
from reviewrank.schemas import MODELS, error_column
from reviewrank.sources.scratch import stage

_QUANTILE_ACCURACY = 10_000

# Number of rows resampled per matrix multiplication.
_BLOCK_SIZE = 16

# Inverse CDF lookup table that maps each 16-bit integer to a Poisson(1) count.
_POISSON_CDF = np.cumsum([1 / (e * factorial(count)) for count in range(12)])
_POISSON_QUANTILES = _POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(float)


def _aggregate_per_model(
    results: DataFrame, models: Sequence[str], agg_template: str
) -> DataFrame:
    """Compute one row of aggregates per model in a single pass, even if the table is empty.

    ``agg_template`` is SQL with ``{0}`` as a placeholder for the model's error column.
    """
    model_structs = (
        f"struct('{m}' AS model_name, {agg_template.format(error_column(m))})"
        for m in models
    )
    return results.selectExpr(f"array({', '.join(model_structs)}) AS models").select(
        F.inline("models")
    )


def summarize_groups(
    df: DataFrame, groups: Mapping[str, Sequence], *aggregates: Column
) -> DataFrame:
    """Aggregate by the given columns, with a row for every combination of their listed values.

    A null-filled placeholder row is added for each combination, so the aggregates must ignore nulls.
    """
    combinations = df.sparkSession.range(1, numPartitions=1).drop("id")
    for column, values in groups.items():
        combinations = combinations.withColumn(column, F.explode(F.lit(list(values))))
    return (
        df.unionByName(combinations, allowMissingColumns=True)
        .groupBy(*groups)
        .agg(*aggregates)
    )


def compute_mean_errors(
    results: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return ``(model_name, n, n_missing, mean_mse)``; the mean is null for a model with no data."""
    agg_template = (
        "count({0}) AS n, count_if({0} IS NULL) AS n_missing, avg({0}) AS mean_mse"
    )
    return _aggregate_per_model(results, models, agg_template)


def comparison(results: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Add a 1-based ``query_index`` in ``row_id`` order, and each ``<model>_mean`` to 4 decimals."""
    means = F.struct(
        *(F.round(F.avg(error_column(m)), 4).alias(f"{m}_mean") for m in models)
    )
    return (
        with_row_numbers(results, "row_id", "position")
        .withColumns(
            {"query_index": F.col("position") + 1, "means": results.agg(means).scalar()}
        )
        .select("row_id", "query_index", *results.drop("row_id").columns, "means.*")
    )


def approximate_quantiles(
    results: DataFrame, percentiles: Sequence[int], models: Sequence[str] = MODELS
) -> DataFrame:
    """Return ``(model_name, pct, n, mse)``: observed errors within n/10,000 ranks of each percentile."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_sql = f"percentile_approx({{0}}, array({probabilities}), {_QUANTILE_ACCURACY}) AS found"
    return (
        _aggregate_per_model(results, models, "count({0}) AS n, " + quantiles_sql)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("at", "pct"))
        .select("model_name", "pct", "n", F.get("found", "at").alias("mse"))
    )


def summarize_error_distribution(
    results: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return exact ``(model_name, n, min_mse, median_mse, max_mse, stddev_mse)`` statistics.

    Spark's built-in median collects every value in one task. To avoid that, this counts each distinct
    value, computes range-partitioned running totals, and selects the values at the middle ranks.
    """
    dispersion_sql = (
        "min({0}) AS min_mse, max({0}) AS max_mse, stddev_samp({0}) AS stddev_mse"
    )
    model_stats = _aggregate_per_model(
        results, models, "count({0}) AS n, " + dispersion_sql
    )
    errors = unpivot_errors(results, models).filter("mse IS NOT NULL")
    count_exprs = (
        F.count_if(F.col("model_name") == model).alias(model) for model in models
    )
    value_counts = stage(errors.groupBy("mse").agg(*count_exprs))
    ranked = with_running_totals(
        value_counts, "mse", {f"{model}_below": F.col(model) for model in models}
    )
    rank_ranges = (
        f"struct('{m}' AS model_name, {m}_below AS below, {m} AS copies)"
        for m in models
    )
    medians = (
        ranked.selectExpr("mse", f"inline(array({', '.join(rank_ranges)}))")
        .join(F.broadcast(model_stats.select("model_name", "n")), "model_name")
        .filter("copies > 0 AND below <= n div 2 AND (n - 1) div 2 < below + copies")
        .groupBy("model_name")
        .agg(F.avg("mse").alias("median_mse"))
    )
    return model_stats.join(medians, "model_name", "left").select(
        "model_name", "n", "min_mse", "median_mse", "max_mse", "stddev_mse"
    )


def _get_paired_errors(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Keep rows with errors for both models and add their difference (first - second) as ``gap``."""
    first, second = map(error_column, models)
    return results.dropna(subset=[first, second]).withColumn(
        "gap", F.col(first) - F.col(second)
    )


def paired_t_test(results: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Compute wins, ties and the paired t statistic over the queries that both models completed."""
    first, second = (F.col(error_column(model)) for model in models)
    summary = _get_paired_errors(results, models).agg(
        F.count("*").alias("n_pairs"),
        F.count_if(first < second).alias(f"{models[0]}_wins"),
        F.count_if(first > second).alias(f"{models[1]}_wins"),
        F.count_if(first == second).alias("n_ties"),
        F.avg("gap").alias("mean_diff"),
        F.try_divide(F.stddev_samp("gap"), F.sqrt(F.count("*"))).alias("std_error"),
    )
    return summary.withColumn("t_stat", F.try_divide("mean_diff", "std_error"))


def bootstrap_mean_difference(
    results: DataFrame,
    models: Sequence[str] = MODELS,
    replicates: int = 4000,
    seed: int = 42,
) -> DataFrame:
    """Return ``(n_pairs, mean_diff, ci_low, ci_high)``: a 95% CI for the mean error difference.

    Uses a Poisson bootstrap with partial aggregation in each task, so the table is read once and
    only sums are shuffled. Each pair's weights are seeded by its ``row_id``, so a rerun or a
    retried task gives the same interval.
    """

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sample_sizes = np.zeros((2, replicates))
        for block in (
            b[start : start + _BLOCK_SIZE]
            for b in batches
            for start in range(0, len(b), _BLOCK_SIZE)
        ):
            weights = _sample_poisson(block["key"].to_numpy(), replicates)
            is_finite = np.isfinite(diffs := block["gap"].to_numpy())
            totals += np.where(is_finite, diffs, 0) @ weights
            totals += np.where(weights[~is_finite] > 0, diffs[~is_finite, None], 0).sum(
                axis=0
            )
            sample_sizes += weights.sum(axis=0)
        yield pa.record_batch(
            {"replicate": np.arange(replicates), "total": totals, "n": sample_sizes}
        )

    pairs = _get_paired_errors(results, models).select(
        F.xxhash64(F.lit(seed), "row_id").alias("key"), "gap"
    )
    means = (
        pairs.mapInArrow(resample, "replicate bigint, total double, n double")
        .groupBy("replicate")
        .agg(F.try_divide(F.sum("total"), F.sum("n")).alias("mean"))
    )
    interval = means.agg(F.percentile("mean", [0.025, 0.975])).scalar()
    return (
        pairs.selectExpr("count(*) AS n_pairs", "avg(gap) AS mean_diff")
        .withColumn("interval", F.when(F.col("n_pairs") > 1, interval))
        .selectExpr(
            "n_pairs",
            "mean_diff",
            "`interval`[0] AS ci_low",
            "`interval`[1] AS ci_high",
        )
    )


def _sample_poisson(keys: np.ndarray, n: int) -> np.ndarray:
    """Draw ``n`` Poisson(1) samples per key, four from each output of that key's SplitMix64 stream."""
    steps = np.arange(1, n // 4 + 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = keys.view(np.uint64)[:, None] + steps
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return _POISSON_QUANTILES.take((bits ^ (bits >> 31)).view(np.uint16)[:, :n])


def get_worst_queries(
    results: DataFrame, k: int = 10, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return each model's ``k`` worst queries, with all models' means after each cumulative removal.

    The remaining errors are summed directly, since subtracting a huge outlier would lose precision.
    """
    error_columns = [error_column(model) for model in models]
    complete_rows = results.dropna(subset=error_columns)

    def get_worst_with_remainder(model: str) -> DataFrame:
        mse = F.col(error_column(model))
        worst = complete_rows.orderBy(mse.desc(), "row_id").limit(k)
        sums = (F.sum(column).alias(column) for column in error_columns)
        remainder = complete_rows.join(F.broadcast(worst), "row_id", "anti").agg(
            F.expr("count(*) n"), *sums
        )
        worst_with_counts = worst.withColumns({"mse": mse, "n": F.lit(1)})
        combined = worst_with_counts.unionByName(remainder, allowMissingColumns=True)
        return combined.withColumn("model_name", F.lit(model))

    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc_nulls_last("mse"), "row_id"
    )
    following_rows = rank_window.rowsBetween(1, Window.unboundedFollowing)
    means_after = (
        F.try_divide(F.sum(c).over(following_rows), F.sum("n").over(following_rows))
        for c in error_columns
    )
    return (
        reduce(DataFrame.unionByName, map(get_worst_with_remainder, models))
        .select(
            "model_name",
            F.row_number().over(rank_window).alias("worst_rank"),
            "row_id",
            "mse",
            *(
                mean.alias(f"{model}_mean_after")
                for model, mean in zip(models, means_after)
            ),
        )
        .filter("mse IS NOT NULL")
    )
