"""A range-partitioned table whose updates read and rewrite only the affected key ranges.

Each range is a Parquet directory. Every table version has a manifest of its directories, so
unchanged ranges are shared with earlier versions, and reads are plain scans with no merge step.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewrank.operators.joins import stored_bytes
from reviewrank.operators.ordering import get_range_index
from reviewrank.session import run_concurrently, get_limit
from reviewrank.sources import files
from reviewrank.sources.scratch import scratch_scope, stage
from reviewrank.sources.store import Store

_MANIFEST_FILE = "_RANGES.json"
_MIN_KEY = -(2**63)

# Maps each range's lower bound to its directory, relative to the table root.
type Ranges = dict[int, str]


class RangePartitionedTable:
    """A table with one row per non-null ``key``, range-partitioned by the first key column.

    That column must be an integer. Reads return ``initial`` until the first write completes. Ranges
    that exceed ``rangeBytes`` are split at key quantiles, so gaps between keys do not matter.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        initial: DataFrame | None = None,
    ):
        self.spark, self.store = spark, Store(spark, root)
        self.key, self.initial = list(key), initial

    def ranges(self) -> Ranges:
        """Return the current ranges. Older directories not listed here can be deleted."""
        return self._listing()[0]

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the ranges that cover the keys in ``around``."""
        if self.initial is not None and not self.store.exists():
            return self.initial
        ranges, schema = self._listing()
        return self._scan(
            ranges if around is None else self._touched(ranges, around), schema
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        with scratch_scope(self.spark):
            if stored_bytes(rows) > get_limit(self.spark, "rangeBytes"):
                rows = stage(rows)
            self._write(rows, self._split([_MIN_KEY], rows), {}, batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace rows with existing keys and insert rows with new keys."""

        def merge(existing: DataFrame, new: DataFrame) -> DataFrame:
            return existing.join(new, self.key, "anti").unionByName(
                new, allowMissingColumns=True
            )

        self.update(rows, merge, batch_id)

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        **extra_tables: DataFrame,
    ) -> None:
        """Rewrite the ranges affected by ``changes`` with ``merge(existing, changes)``.

        ``merge`` may add columns, which are null in other ranges. Any ``extra_tables`` are
        committed in the same version.
        """
        with scratch_scope(self.spark):
            changes = stage(changes)
            if self.store.exists():
                ranges, schema = self._listing()
                affected = self._touched(ranges, changes)
                existing = self._scan(affected, schema)
            else:
                ranges = affected = {}
                existing = changes.limit(0) if self.initial is None else self.initial
            unchanged = {
                bound: path for bound, path in ranges.items() if bound not in affected
            }
            lower_bounds = self._split(
                sorted(affected) if ranges else [_MIN_KEY], existing, changes
            )
            self._write(
                merge(existing, changes),
                lower_bounds,
                unchanged,
                batch_id,
                **extra_tables,
            )

    def _listing(self) -> tuple[Ranges, StructType]:
        manifest = json.loads(
            files.read_text(self.spark, f"{self.store.newest()}/{_MANIFEST_FILE}")
        )
        return dict(manifest["ranges"]), StructType.fromJson(manifest["schema"])

    def _scan(self, ranges: Ranges, schema: StructType) -> DataFrame:
        paths = (f"{self.store.root}/{path}" for path in ranges.values())
        return self.spark.read.schema(schema).parquet(*paths)

    def _lowest(self, lower_bounds: list[int]) -> Column:
        """Map each row to its range's lower bound. Keys below the first range map to that range."""
        range_index = get_range_index(F.col(self.key[0]), lower_bounds[1:])
        return F.get(F.lit(lower_bounds), range_index).cast("bigint").alias("lowest")

    def _touched(self, ranges: Ranges, rows: DataFrame) -> Ranges:
        affected = (
            rows.select(self._lowest(sorted(ranges))).distinct().collect()
            if ranges
            else []
        )
        return {row.lowest: ranges[row.lowest] for row in affected}

    def _split(
        self, lower_bounds: list[int], existing: DataFrame, *added: DataFrame
    ) -> list[int]:
        """Split ranges that would exceed the size limit into ranges of about half the limit."""
        n_bytes = sum(map(stored_bytes, (existing, *added)))
        limit = get_limit(self.spark, "rangeBytes")
        if n_bytes <= limit or not lower_bounds:
            return lower_bounds
        keys = existing.select(self.key[0])
        for table in added:
            keys = keys.union(table.select(self.key[0]))
        row_counts = dict(keys.groupBy(self._lowest(lower_bounds)).count().collect())
        max_rows = max(2, sum(row_counts.values()) * limit / n_bytes)
        oversized = [bound for bound, n_rows in row_counts.items() if n_rows > max_rows]
        if not oversized:
            return lower_bounds
        n = ceil(2 * sum(row_counts[bound] for bound in oversized) / max_rows)
        quantiles = F.percentile_approx(
            self.key[0], [i / n for i in range(1, n)], 10 * n
        )
        (split_points,) = (
            keys.filter(self._lowest(lower_bounds).isin(oversized))
            .agg(quantiles)
            .first()
        )
        return sorted({*lower_bounds, *split_points})

    def _write(
        self,
        rows: DataFrame,
        lower_bounds: list[int],
        kept: Ranges,
        batch_id: int | None,
        **extra_tables,
    ) -> None:
        def write_rows(output_dir: str) -> None:
            if len(lower_bounds) == 1:
                rows.write.parquet(f"{output_dir}/lowest={lower_bounds[0]}")
            elif lower_bounds:
                partitioned = rows.select("*", self._lowest(lower_bounds)).hint(
                    "rebalance", "lowest"
                )
                sorted_rows = partitioned.sortWithinPartitions("lowest", *self.key)
                sorted_rows.write.partitionBy("lowest").parquet(output_dir)

        with self.store.new_version(batch_id=batch_id) as path:
            extra_writes = (
                partial(extra_tables[name].write.parquet, f"{path}/{name}")
                for name in extra_tables
            )
            run_concurrently(
                self.spark, partial(write_rows, f"{path}/rows"), *extra_writes
            )
            version = path.rpartition("/")[2]
            ranges = dict(kept)
            for name in files.list_names(self.spark, f"{path}/rows"):
                if name.startswith("lowest="):
                    ranges[int(name.removeprefix("lowest="))] = f"{version}/rows/{name}"
            manifest = {
                "ranges": sorted(ranges.items()),
                "schema": rows.schema.jsonValue(),
            }
            files.write_text(
                self.spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest)
            )
