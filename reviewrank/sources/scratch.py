"""Stage intermediate tables in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, Observation, Row, SparkSession
from pyspark.sql import functions as F

from reviewrank.session import get_shuffle_partitions
from reviewrank.sources.files import resolve_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_dir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for this application under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/reviewrank-{app_id}/{label}-{uuid.uuid4().hex}"


def stage(
    frame: DataFrame, replaces: DataFrame | None = None, by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame in the checkpoint directory and read it back.

    This avoids recomputation, truncates lineage and provides size statistics for join planning.
    If ``replaces`` is given, its staged files are deleted after the write.
    If ``by`` is given, the table is bucketed by that column to avoid a shuffle when joining on it.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    # Disable dictionary encoding so Spark does not underestimate the size of repetitive tables.
    writer = (frame.repartition(by) if by else frame).write
    writer = writer.option("parquet.enable.dictionary", False)
    if by:
        staged_df = _write_bucketed(spark, writer, by, path)
    else:
        writer.parquet(path)
        staged_df = spark.read.schema(frame.schema).parquet(path)
    _staged_in_scope.get([]).append(path)
    _staged_folders[staged_df] = path
    if replaces is not None:
        release_staged(replaces)
    return staged_df


def stage_and_aggregate(frame: DataFrame, *aggregates: str) -> tuple[DataFrame, Row]:
    """Stage a DataFrame and compute SQL aggregates over it in the same pass."""
    observation = Observation()
    staged_df = stage(frame.observe(observation, *map(F.expr, aggregates)))
    return staged_df, Row(**observation.get)


def stage_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows in the same pass."""
    staged_df, metrics = stage_and_aggregate(frame, "count(*) AS n")
    return staged_df, metrics.n


def release_staged(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. Other DataFrames are ignored."""
    for frame in frames:
        if staged_path := _staged_folders.pop(frame, None):
            _delete_dir(frame.sparkSession, staged_path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query."""
    # Concurrent contexts share one stack, so the last to exit restores the original setting.
    with _cleanup_lock:
        previous_settings = _previous_cleanup_settings.setdefault(spark, [])
        previous_settings.append(spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_settings.pop())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``stage`` wrote within this scope.

    Tables staged outside a scope persist, like Spark checkpoints, as a result may depend on them.
    """
    staged_paths = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staged_path in staged_paths:
            _delete_dir(spark, staged_path)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete the intermediate tables it staged."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stage, build())


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def _write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, key: str, path: str
) -> DataFrame:
    # Bucketing metadata requires a catalog table. The DataFrame and its files survive the drop.
    name = f"reviewrank_stage_{uuid.uuid4().hex}"
    writer.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
        name, "parquet", path=path
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="reviewrank-")


def _delete_dir(spark: SparkSession, staged_path: str) -> None:
    fs, hadoop_path = resolve_path(spark, staged_path)
    fs.delete(hadoop_path, True)
