"""Ingest streaming error metrics, handling late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.dates import utc_date
from reviewrank.operators.key_ranges import RangePartitionedTable
from reviewrank.operators.results import get_latest_errors, nan_as_null
from reviewrank.plans.inputs import Inputs
from reviewrank.sources.scratch import resolve_output_dir, scratch_scope, stage
from reviewrank.sources.tables import stream_table
from reviewrank.streaming.runner import run_stream


def stream_results_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming error metrics into the results table.

    Streaming state holds the latest measurements per query, so stale updates that arrive out of
    order have no effect. Each batch rewrites only the key ranges of the queries it contains.
    """
    results = Inputs(spark, data_dir).open_results(output_dir)
    latest_errors = get_latest_errors(stream_table(spark, data_dir, "metric_updates"))
    run_stream(
        latest_errors, results.table.store, results.merge_batch, "update", interval
    )
    return results.read()


def stream_daily_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the daily mean error and failed measurement count for each model.

    Duplicates can arrive arbitrarily late, so each batch is deduplicated before its shuffle and
    anti-joined against the stored IDs. New IDs are committed together with the updated daily sums.
    IDs are range-partitioned: a batch reads only matching ranges and rewrites only changed ones.
    """
    updates = stream_table(spark, data_dir, "metric_updates")
    seen_ids = RangePartitionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_errors", ["update_id"]
    )

    def update_daily_totals(batch_df: DataFrame, batch_id: int | None) -> None:
        with scratch_scope(spark):
            new_df, store_exists = (
                stage(nan_as_null(batch_df, "mse").distinct()),
                seen_ids.store.exists(),
            )
            if store_exists:
                new_df = stage(
                    new_df.join(seen_ids.read(around=new_df), "update_id", "anti")
                )
            metric_exprs = (
                "int(isnotnull(mse)) AS n",
                "1 - n AS n_failed",
                "mse AS total",
            )
            daily_df = new_df.withColumn("finished_on", utc_date(F.col("finished_at")))
            daily_df = daily_df.selectExpr("model_name", "finished_on", *metric_exprs)
            if store_exists:
                daily_df = daily_df.unionByName(seen_ids.store.read("days"))
            sum_exprs = (
                F.sum(column).alias(column) for column in ("n", "n_failed", "total")
            )
            daily_df = daily_df.groupBy("model_name", "finished_on").agg(*sum_exprs)
            seen_ids.update(
                new_df.select("update_id"), DataFrame.union, batch_id, days=daily_df
            )

    run_stream(updates, seen_ids.store, update_daily_totals, interval=interval)
    return (
        seen_ids.store.read("days")
        .withColumn("mean_mse", F.try_divide("total", "n"))
        .drop("total")
    )
