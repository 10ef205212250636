"""A persisted ``TermIndex``, laid out so that searches benefit from partition pruning.

Postings and term statistics are hash-partitioned by term and sorted by term within each partition.
Place-level statistics are precomputed and stored as one row per place. Models that also compare
whole places can store a second copy of the postings, hash-partitioned by place.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.text import Tokenizer
from reviewrank.operators.index import TermIndex, filter_to_query_places
from reviewrank.operators.joins import hash_bucket, filter_by_keys
from reviewrank.session import get_limit, map_concurrently
from reviewrank.sources import files
from reviewrank.sources.scratch import stage
from reviewrank.sources.store import Store

# Cap the partition count, since opening an index lists every partition directory.
_MAX_PARTS = 32_768

# The partition key of each partitioned table.
_PARTITION_KEYS = {"postings": "term", "terms": "term", "place_postings": "offering_id"}


@dataclass(frozen=True)
class StoredIndex(TermIndex):
    """A ``TermIndex`` backed by stored ``tables``, keyed by table name."""

    tables: Mapping[str, DataFrame]

    @staticmethod
    def write(
        index: TermIndex,
        store: Store,
        by_place: bool = False,
        **extra_tables: DataFrame,
    ) -> None:
        """Write the index and any extra tables; readers see the previous version until it commits."""
        n_partitions = ceil(
            index.totals.n_postings / get_limit(store.spark, "partPostings")
        )
        n_partitions = min(max(n_partitions, 1), _MAX_PARTS)
        tables = {
            name: getattr(index, name)
            for name in ("postings", "terms", "places", "lengths")
        }
        tables |= {
            "totals": index.totals_table().withColumn("n_parts", F.lit(n_partitions)),
            **extra_tables,
        }
        if by_place:
            tables["place_postings"] = index.with_df(index.postings)

        def write_table(name: str) -> None:
            table = tables[name]
            key = _PARTITION_KEYS.get(name)
            if key is None or n_partitions == 1:
                table.write.parquet(f"{version_dir}/{name}")
            else:
                table = table.withColumn("part", hash_bucket(key, n_partitions)).hint(
                    "rebalance", "part"
                )
                sorted_table = table.sortWithinPartitions("part", key)
                sorted_table.write.partitionBy("part").parquet(f"{version_dir}/{name}")

        with store.new_version() as version_dir:
            map_concurrently(store.spark, write_table, tables)

    @classmethod
    def open(cls, store: Store) -> "StoredIndex":
        """Load the latest version of the index."""
        spark, version_dir = store.spark, store.newest()
        names = [
            name for name in files.list_names(spark, version_dir) if name[0] not in "_."
        ]
        dataframes = map_concurrently(
            spark, lambda name: spark.read.parquet(f"{version_dir}/{name}"), names
        )
        tables = dict(zip(names, dataframes))
        base_tables = (
            tables[name].drop("part")
            for name in ("postings", "terms", "places", "lengths")
        )
        return cls(*base_tables, tables["totals"].first(), tables)

    def narrowed_to(self, queries: DataFrame, tokenizer: Tokenizer) -> TermIndex:
        """Prune the index to the query terms, unless they span more than half of the partitions."""
        if self.totals.n_parts == 1:
            return self
        query_terms = stage(
            queries.select(F.explode(tokenizer("text")).alias("term")).distinct()
        )
        partition_ids = self._parts_of(query_terms, "term")
        if 2 * len(partition_ids) > self.totals.n_parts:
            return self

        def read_filtered(name: str) -> DataFrame:
            return stage(
                filter_by_keys(self._read(name, partition_ids), query_terms, "term")
            )

        postings, terms = map_concurrently(
            queries.sparkSession, read_filtered, ["postings", "terms"]
        )
        return replace(
            self, postings=postings.select(self.postings.columns), terms=terms
        )

    def summary(self, name: str, build: Callable[[TermIndex], DataFrame]) -> DataFrame:
        """Return the named stored table, or compute it from the full index with ``build``."""
        return self.tables[name] if name in self.tables else build(self._whole())

    def postings_around(self, place_ids: DataFrame) -> DataFrame:
        """Return the postings, pruned to these places' partitions if ``place_postings`` exists."""
        if "place_postings" not in self.tables:
            return self._whole().postings
        return self._place_parts(place_ids).select(self.postings.columns)

    def terms_of_places(self, place_ids: DataFrame) -> DataFrame:
        """Return these places' terms, preferring ``place_postings``, which already includes ``df``."""
        if "place_postings" not in self.tables:
            return self._whole().terms_of_places(place_ids)
        return filter_to_query_places(self._place_parts(place_ids), place_ids)

    def _whole(self) -> TermIndex:
        postings, terms = (
            self.tables[name].drop("part") for name in ("postings", "terms")
        )
        return TermIndex(postings, terms, self.places, self.lengths, self.totals)

    def _place_parts(self, place_ids: DataFrame) -> DataFrame:
        if self.totals.n_parts == 1:
            return self.tables["place_postings"]
        return self._read("place_postings", self._parts_of(place_ids, "offering_id"))

    def _parts_of(self, table: DataFrame, key: str) -> list[int]:
        # Hashes depend on the data type, so cast the keys to match the stored column.
        keys = table.select(F.col(key).cast(self.postings.schema[key].dataType))
        partition_ids = keys.select(
            hash_bucket(key, self.totals.n_parts).alias("part")
        ).distinct()
        return [row.part for row in partition_ids.collect()]

    def _read(self, name: str, partition_ids: list[int]) -> DataFrame:
        return self.tables[name].filter(F.col("part").isin(partition_ids)).drop("part")
