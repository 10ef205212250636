"""Read and write input tables at ``<data_dir>/<name>.parquet`` (a single file or a directory)."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewrank.schemas import TABLE_SCHEMAS
from reviewrank.session import get_limit
from reviewrank.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Atomically create an input table and read it back, failing if it already exists."""
    spark = df.sparkSession
    path = table_path(data_dir, name)
    if files.exists(spark, path):
        raise FileExistsError(f"The table {path} already exists")
    temp_path = f"{data_dir}/.{name}-{uuid.uuid4().hex}"
    df.write.parquet(temp_path)
    files.rename(spark, temp_path, path)
    return read_table(spark, data_dir, name)


def ensure_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Read an input table, creating it from ``df`` if it does not exist."""
    if files.exists(df.sparkSession, table_path(data_dir, name)):
        return read_table(df.sparkSession, data_dir, name)
    return create_table(df, data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema and a batch size limit."""
    batch_bytes = get_limit(spark, "bytesPerBatch")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
