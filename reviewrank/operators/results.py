"""The results table: one row per query, with one column of rating errors per model."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.operators.key_ranges import RangePartitionedTable
from reviewrank.schemas import ERROR_SUFFIX, MODELS, error_column


def get_error_columns(results: DataFrame) -> list[str]:
    """Return the names of the per-model error columns."""
    return [name for name in results.columns if name.endswith(ERROR_SUFFIX)]


def nan_as_null(results: DataFrame, *columns: str) -> DataFrame:
    """Normalize missing values from NaN to null in ``columns`` (default: all error columns)."""
    names = columns or get_error_columns(results)
    return results.withColumns({name: F.nanvl(name, F.lit(None)) for name in names})


def ensure_metric_column(results: DataFrame, model: str) -> DataFrame:
    """Add an all-null error column for ``model`` if the column is missing."""
    if error_column(model) in results.columns:
        return results
    return results.withColumn(error_column(model), F.lit(None).cast("double"))


def get_completed_ids(results: DataFrame, model: str) -> DataFrame:
    """Return the ``row_id`` of every query that has a stored error for ``model``."""
    with_metric = ensure_metric_column(results, model)
    return with_metric.filter(F.col(error_column(model)).isNotNull()).select("row_id")


def get_pending_queries(
    queries: DataFrame, results: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return ``(model_name, row_id, offering_id, has_row)`` for each error not yet stored."""
    results = reduce(ensure_metric_column, models, results)
    stored = results.drop("offering_id").withColumn("has_row", F.lit(True))
    joined = queries.select("row_id", "offering_id").join(stored, "row_id", "left")
    errors = unpivot_errors(joined.fillna({"has_row": False}), models)
    return errors.filter("mse IS NULL").select(
        "model_name", "row_id", "offering_id", "has_row"
    )


def unpivot_errors(results: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Unpivot to one row per query and model, adding ``model_name`` and ``mse``."""
    entries = (
        entry for model in models for entry in (F.lit(model), error_column(model))
    )
    return results.select(
        "*", F.explode(F.create_map(*entries)).alias("model_name", "mse")
    )


def get_latest_errors(updates: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Return each model's latest valid error per query, with the place from the latest of those.

    ``updates`` may be batch or streaming. Duplicate and out-of-order updates do not affect the
    result.
    """
    return _deduplicate_updates(updates, models, F.max_by)


def get_earliest_errors(
    updates: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Like ``get_latest_errors``, but return the earliest measurements."""
    return _deduplicate_updates(updates, models, F.min_by)


def _deduplicate_updates(
    updates: DataFrame, models: Sequence[str], agg_func: Callable[[str, Column], Column]
) -> DataFrame:
    model_name = F.col("model_name")
    valid_updates = nan_as_null(updates, "mse").filter(
        model_name.isin(*models) & F.col("mse").isNotNull()
    )
    sort_key = F.struct("finished_at", "update_id")
    errors = (
        agg_func("mse", F.when(model_name == m, sort_key)).alias(error_column(m))
        for m in models
    )
    return valid_updates.groupBy("row_id").agg(
        agg_func("offering_id", sort_key).alias("offering_id"), *errors
    )


def merge_errors(
    results: DataFrame, errors: DataFrame, how: str = "full", keep_place: bool = True
) -> DataFrame:
    """Upsert ``errors`` into ``results`` by ``row_id``, overwriting only with non-null values.

    Existing queries keep their other errors and, with ``keep_place``, their ``offering_id``.
    ``how="right"`` returns only the queries present in ``errors``.
    """
    for column in get_error_columns(errors):
        results = ensure_metric_column(results, column.removesuffix(ERROR_SUFFIX))
    updates = errors.toDF(
        *(name if name == "row_id" else f"new_{name}" for name in errors.columns)
    )
    merged_cols = {
        name: F.coalesce(f"new_{name}", name) for name in get_error_columns(errors)
    }
    place_cols = ["offering_id", "new_offering_id"]
    merged_cols["offering_id"] = F.coalesce(
        *(place_cols if keep_place else reversed(place_cols))
    )
    return (
        results.join(updates, "row_id", how)
        .withColumns(merged_cols)
        .select(*results.columns)
    )


class ResultsTable:
    """Stored results, range-partitioned by ``row_id`` so updates rewrite only affected partitions.

    Until the first write completes, reads return ``initial``, or an empty table if it is omitted.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: DataFrame | None = None
    ):
        if initial is None:
            initial = (
                spark.range(0).selectExpr("id AS row_id", "id AS offering_id").limit(0)
            )
        self.table = RangePartitionedTable(
            spark, root, ["row_id"], nan_as_null(initial)
        )

    def read(
        self, models: Sequence[str] = (), around: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, adding any missing error columns for ``models``.

        If ``around`` is given, read only the partitions that could contain those queries.
        """
        return reduce(ensure_metric_column, models, self.table.read(around))

    def merge(self, errors: DataFrame) -> None:
        """Upsert ``(row_id, offering_id, <model>_mse, ...)`` rows using ``merge_errors``."""
        self.table.update(errors, merge_errors)

    def merge_batch(self, errors: DataFrame, batch_id: int | None) -> None:
        """Upsert one micro-batch from a ``get_latest_errors`` stream.

        Only rows in ``initial`` keep their ``offering_id``, so the result does not depend on which
        batch first inserted a query.
        """
        updates = merge_errors(
            self.table.initial.select("row_id", "offering_id"), errors, "right"
        )
        self.table.update(updates, partial(merge_errors, keep_place=False), batch_id)

    def append(self, errors: DataFrame) -> None:
        """Insert rows for new queries, matching columns by name. Existing rows are unchanged."""
        new_rows = errors.join(self.read(around=errors), "row_id", "anti")
        self.table.update(
            new_rows, partial(DataFrame.unionByName, allowMissingColumns=True)
        )

    def pending(self, queries: DataFrame, model: str) -> DataFrame:
        """Return the queries that have no stored error for ``model``."""
        return queries.join(
            get_completed_ids(self.read(around=queries), model), "row_id", "anti"
        )

    def create(self, models: Sequence[str]) -> None:
        """Write the initial results with a column per model, unless the table already exists."""
        if not self.table.store.exists():
            self.table.replace(self.read(models))
