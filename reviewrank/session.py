"""SparkSession configuration, and helpers to run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many small plans, so cache their generated code and disable call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Thresholds for choosing between equivalent plans. Override with spark.reviewrank.<name>.
LIMITS = {
    # Maximum total file size of a table to broadcast.
    "broadcastBytes": 8 << 20,
    # Target rows per salt bucket of a join key in a shuffled lookup join.
    "rowsPerSalt": 1_000_000,
    # BM25 uses a plain join for up to this many total query terms, and tiled scoring above it.
    "joinQueryTerms": 20_000,
    # Size limits for one bulk search tile. Together these need a few hundred MB per task.
    "tilePlaces": 4096,
    "tilePostings": 1_200_000,
    "tileQueryTerms": 1_000_000,
    # Break-even point for essential-term pruning, which costs as much as this many shard searches.
    "pruningShards": 32,
    # Postings per partition of a stored index. A search reads only the partitions with its terms.
    "partPostings": 1_000_000,
    # Size at which a key range of a stored table is split. An update rewrites whole ranges.
    "rangeBytes": 128 << 20,
    # Maximum size of a CSV file read by a single task.
    "csvFileBytes": 128 << 20,
    # Review tokens per stored block of a topic model. Each takes four bytes.
    "topicBlockTerms": 16_000_000,
    # Maximum size of a place's text as a single value. Spark's own limit is just under 2 GiB.
    "profileBytes": 2_000_000_000,
    # Maximum places per cell in the nearest-neighbour search over ratings.
    "cellPlaces": 1024,
    # Rows per sparse matrix block. One task sums the products for each block.
    "matrixBlockRows": 32_768,
    # Maximum text size for shuffling passage seeds in one pass. Larger inputs are scanned twice,
    # with half of the seeds shuffled in each pass.
    "seedPassBytes": 2 << 30,
    # Maximum input size per streaming micro-batch.
    "bytesPerBatch": 64 << 30,
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. Jobs also run on any other classic session."""
    builder = SparkSession.builder.appName("reviewrank")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def get_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of the ``LIMITS``, or its default."""
    return int(spark.conf.get(f"spark.reviewrank.{name}", str(LIMITS[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run a few independent actions concurrently, so one's last tasks overlap another's first.

    All actions run to completion even if one fails. They inherit the caller's job group and
    context variables.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        inherit = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to a few items using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def memoize(func: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches its result."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper
