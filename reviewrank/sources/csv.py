"""CSV I/O for files with a header, multiline quoted fields, doubled quotes and no other escapes."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reviewrank.session import get_limit
from reviewrank.sources.csv_ranges import read_in_ranges
from reviewrank.sources.store import Store

# Spark's defaults would treat backslashes and NULs as escapes, and trim spaces when writing.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(
    spark: SparkSession, path: str, schema_ddl: str, number_as: str | None = None
) -> DataFrame:
    """Read the declared columns from a CSV file, or a directory of files with the same header.

    Columns are matched by name, ignoring case and order, and undeclared ones are dropped. Missing
    columns and empty fields are null. A value of the wrong type fails the job. The declared column
    ``number_as`` is not read, but filled with a zero-based record index in file order.

    Fields may span lines. Spark's multiline reader cannot split files, so it is used only for small
    files that need no record index. Other files are read in parallel by byte range.
    """
    schema = StructType.fromDDL(schema_ddl)
    header = [
        name or ""
        for name in _create_reader(spark).csv(path, header=False).first() or ()
    ]
    positions = {name.lower(): i for i, name in enumerate(header)}
    matched = {
        name: positions[name.lower()]
        for name in schema.names
        if name.lower() in positions
    }
    if number_as or _max_file_size(spark, path) > get_limit(spark, "csvFileBytes"):
        raw = read_in_ranges(spark, path, header, sorted(set(matched.values())))
        columns = {name: raw[f"field{i}"] for name, i in matched.items()}
        columns[number_as] = raw["record_no"]
    else:
        string_schema = StructType([StructField(name, StringType()) for name in header])
        raw = _create_reader(spark).csv(path, string_schema)
        columns = {name: raw[i] for name, i in matched.items()}
    return raw.select(
        *(
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def write_csv(df: DataFrame, root: str) -> str:
    """Export a DataFrame as CSV and return the output directory.

    Once complete, the export replaces the previous version under ``root``, including for recursive
    reads. The previous version is hidden rather than deleted, and other files are left untouched.
    """
    store = Store(df.sparkSession, root)
    with store.new_version() as version_dir:
        df.write.options(**_DIALECT, lineSep="\n").csv(version_dir)
    store.hide_superseded()
    return version_dir


def current_export(spark: SparkSession, root: str) -> str | None:
    """Return the directory of the latest ``write_csv`` export under ``root``, if any."""
    store = Store(spark, root)
    return store.newest() if store.exists() else None


def read_export(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """Read the latest ``write_csv`` export under ``root``."""
    return _create_reader(spark).csv(Store(spark, root).newest(), schema, lineSep="\n")


def _max_file_size(spark: SparkSession, path: str) -> int:
    return (
        spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
    )


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        **_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
