"""Write a stream to a store with exactly-once semantics.

Spark's checkpoint records the files in each micro-batch and replays the last batch on restart.
The store commits the batch ID together with the data, so replayed batches can be detected.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewrank.operators.key_ranges import RangePartitionedTable
from reviewrank.sources.store import Store


def run_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, int | None], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` on each micro-batch not yet committed to the store.

    Without an ``interval``, process all available files and return, which suits scheduled jobs.
    With a trigger interval such as ``"1 minute"``, poll for new files until the query is stopped.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # A replayed batch must still be executed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .foreachBatch(write_if_uncommitted)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.exists():
        # No input files yet. Write an empty batch so the output tables exist and can be read.
        write_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), None)


def maintain_aggregate(
    aggregate_df: DataFrame, table: RangePartitionedTable, interval: str | None = None
) -> DataFrame:
    """Materialize a streaming aggregate by upserting the groups changed in each micro-batch.

    No watermark is set because late rows must always be counted; state holds one row per group.
    """
    run_stream(aggregate_df, table.store, table.upsert, "update", interval)
    return table.read()
