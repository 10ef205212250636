"""CSV ingestion and export jobs for reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.operators.deliveries import (
    REQUIRED_COLUMNS,
    parse_csv_files,
    parse_csv_chunks,
)
from reviewrank.operators.joins import repartition_if_small
from reviewrank.schemas import TABLE_SCHEMAS
from reviewrank.sources.csv import read_export, scan_csv, write_csv
from reviewrank.sources.scratch import resolve_output_dir, stage
from reviewrank.sources.store import Store
from reviewrank.sources.tables import create_table, read_table


def ingest_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming CSV files into a typed table and quarantine malformed records.

    ``(file_id, record_no)`` preserves arrival order. Reruns skip files that were already ingested.
    Returns all records ingested so far, with an ``accepted`` flag.
    """
    store = Store(spark, f"{resolve_output_dir(spark, output_dir)}/deliveries")
    incoming_files = read_table(spark, data_dir, "review_files")
    if store.exists():
        incoming_files = incoming_files.join(store.read("files"), "file_id", "anti")
    records = stage(parse_csv_files(repartition_if_small(incoming_files)))
    key_cols = ["file_id", "record_no"]
    store.append(
        {
            "accepted": records.filter("reason IS NULL").select(
                *key_cols, *REQUIRED_COLUMNS
            ),
            "quarantine": records.filter("reason IS NOT NULL").select(
                *key_cols, "reason", "record"
            ),
            "files": incoming_files.select("file_id"),
        }
    )
    accepted, rejected = store.read_together("accepted", "quarantine")
    return (
        rejected.select(*key_cols, F.lit(False).alias("accepted"))
        .unionByName(
            accepted.withColumn("accepted", F.lit(True)), allowMissingColumns=True
        )
        .select(*key_cols, "accepted", *REQUIRED_COLUMNS)
    )


def import_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a single large CSV file, stored as chunks in ``review_dump``, into a typed table.

    Chunks are parsed in parallel, and ``review_id`` is assigned in file order. Rerunning the import
    overwrites the table.
    """
    store = Store(spark, f"{resolve_output_dir(spark, output_dir)}/imported")
    store.replace(
        {
            "reviews": parse_csv_chunks(
                repartition_if_small(read_table(spark, data_dir, "review_dump"))
            )
        }
    )
    return store.read("reviews")


def create_reviews_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Create the ``reviews`` table from a well-formed CSV file or a directory of such files.

    Each file is read in parallel, even with multiline fields. ``review_id`` is assigned in file
    order. An existing table is never overwritten.
    """
    records = scan_csv(spark, source, TABLE_SCHEMAS["reviews"], number_as="review_id")
    return create_table(records, data_dir, "reviews")


def create_results_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Create the ``prior_results`` table from exported results so evaluations can resume from it.

    A model's column may be absent from the file. An existing table is never overwritten.
    """
    return create_table(
        scan_csv(spark, source, TABLE_SCHEMAS["prior_results"]),
        data_dir,
        "prior_results",
    )


def export_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all reviews as CSV, superseding any earlier export, and read the export back.

    All values round-trip unchanged, except that empty strings are read back as null.
    """
    reviews = read_table(spark, data_dir, "reviews").drop("posted_at")
    export_root = f"{resolve_output_dir(spark, output_dir)}/reviews_csv"
    write_csv(repartition_if_small(reviews), export_root)
    return read_export(spark, export_root, reviews.schema)
