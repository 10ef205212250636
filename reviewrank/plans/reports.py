"""Error reports on the results stored under ``output_dir``, falling back to ``prior_results``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.operators import statistics
from reviewrank.plans.inputs import Inputs
from reviewrank.schemas import MODELS, error_column

PERCENTILES = (25, 50, 75, 90, 99)


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return both models' errors by query index, with each model's mean, for plotting."""
    return statistics.comparison(
        _read_results(spark, data_dir, output_dir).drop("offering_id")
    )


def mean_mse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each model's mean error over the whole results table."""
    return statistics.compute_mean_errors(_read_results(spark, data_dir, output_dir))


def mse_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact error distribution statistics per model, since outliers can skew the mean."""
    return statistics.summarize_error_distribution(
        _read_results(spark, data_dir, output_dir)
    )


def approx_mse_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the quartiles and the upper tail of each model's errors in one pass."""
    return statistics.approximate_quantiles(
        _read_results(spark, data_dir, output_dir), PERCENTILES
    )


def paired_model_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether TF-IDF outperforms BM25, reporting wins, ties and a paired t-statistic."""
    return statistics.paired_t_test(_read_results(spark, data_dir, output_dir))


def bootstrap_model_difference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the difference in the models' mean errors."""
    return statistics.bootstrap_mean_difference(
        _read_results(spark, data_dir, output_dir)
    )


def worst_query_influence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """List each model's ``k`` highest-error queries and how removing them affects both means."""
    return statistics.get_worst_queries(_read_results(spark, data_dir, output_dir), k)


def error_by_place(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each model's mean error by place, with the place's review count and overall rating."""
    mean_exprs = [F.avg(error_column(model)).alias(f"{model}_mean") for model in MODELS]
    by_place = _read_results(spark, data_dir, output_dir).groupBy("offering_id")
    errors = by_place.agg(F.count("*").alias("n_queries"), *mean_exprs)
    places = (
        Inputs(spark, data_dir).means().select("offering_id", "n_reviews", "overall")
    )
    return errors.join(places, "offering_id", "left").fillna({"n_reviews": 0})


def _read_results(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return Inputs(spark, data_dir).open_results(output_dir).read(MODELS)
