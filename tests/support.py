"""Helpers for building small inputs and comparing tables."""

import io
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reviewrank.functions.text import Tokenizer
from reviewrank.operators.index import TermIndex, count_terms
from reviewrank.schemas import ASPECTS, TABLE_SCHEMAS

# Limits that force small inputs to use the query plans meant for tables too large to broadcast.
LARGE_DATA_LIMITS = {
    "broadcastBytes": -1,
    "rowsPerSalt": 3,
    "tilePlaces": 7,
    "tileQueryTerms": 40,
    "cellPlaces": 16,
    "matrixBlockRows": 32,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_data_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def stars(*values) -> str:
    """Build a complete ratings literal; a single value applies to all aspects."""
    return repr(
        dict(zip(ASPECTS, values * len(ASPECTS) if len(values) == 1 else values))
    )


def utc(*fields: int) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(*fields, tzinfo=UTC)


def make_review(
    review_id, offering_id, text="", ratings=stars(3), posted_at=None
) -> tuple:
    """Build a row for the reviews table."""
    return (review_id, offering_id, ratings, None, text, posted_at)


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows under a schema such as ``"id bigint, text string"``."""
    column_defs = map(str.split, schema.split(","))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name]) for name, type_name in column_defs
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame via Arrow so that its size is known and it needs no Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_term_index(
    spark: SparkSession, documents: dict[int, str], tokenizer: Tokenizer
) -> TermIndex:
    """Build a term index from already cleaned texts, for places without ratings."""
    texts_df = make_df(
        spark, list(documents.items()), "offering_id bigint, text string"
    )
    places_df = texts_df.selectExpr("offering_id", "bigint(length(text)) AS n_reviews")
    return TermIndex.build(count_terms(texts_df, tokenizer), places_df)


def add_file(data_dir: Path | str, table: str, rows: list[tuple]) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table]), table_dir / f"_{file_name}"
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read the rows of an input table without Spark."""
    return as_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Measure the ``rows`` and ``bytes`` shuffled or written by jobs in this block, totalled on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first, and those wrote no data.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["rows"] += stage.shuffleWriteRecords() + stage.outputRecords()
            metrics["bytes"] += stage.shuffleWriteBytes() + stage.outputBytes()


def as_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables contain the same rows in any order, with floats within a tolerance."""
    actual_rows, expected_rows = (
        sorted(as_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row!r:.600}, wanted {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a job's columns, types and rows match the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
