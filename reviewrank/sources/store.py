"""Versioned output tables with atomic commits, which stay readable if a write is interrupted.

Data is never overwritten or deleted. Each write goes to a new numbered directory, which becomes
visible to readers only once its commit marker exists::

    <root>/00000001-full/<table>/part-*.parquet
    <root>/00000001-full/_COMPLETE
    <root>/00000002-added-batch7/<table>/part-*.parquet
    <root>/00000002-added-batch7/_COMPLETE

A ``full`` version supersedes all earlier versions and an ``added`` version appends to them. A store
supports one writer at a time and any number of concurrent readers.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewrank.session import map_concurrently
from reviewrank.sources import files

# Readers open every appended version, so compact once there are this many.
MAX_ADDED_VERSIONS = 16

_COMMIT_MARKER = "_COMPLETE"
_VERSION_NAME = re.compile(
    r"(?P<number>\d{8})-(?P<kind>full|added)(?:-batch(?P<batch>\d+))?"
)


@dataclass(frozen=True)
class Version:
    """A committed write and the ID of the micro-batch that produced it, if any."""

    path: str
    is_full: bool
    batch_id: int | None


@dataclass(frozen=True)
class Store:
    """A directory of Parquet tables that are versioned and committed together."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self._newest_first())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        committed_ids = (
            v.batch_id for v in self._newest_first() if v.batch_id is not None
        )
        return batch_id <= next(committed_ids, -1)

    def live_versions(self) -> list[Version]:
        """Return the latest full version and all subsequent appends, oldest first."""
        versions = []
        for version in self._newest_first():
            versions.append(version)
            if version.is_full:
                break
        if not versions:
            raise FileNotFoundError(f"No complete version in {self.root}")
        return versions[::-1]

    def newest(self) -> str:
        """Return the path of the latest committed version."""
        return self.live_versions()[-1].path

    def needs_compaction(self) -> bool:
        """Return whether the number of live versions exceeds the compaction threshold."""
        return len(self.live_versions()) > MAX_ADDED_VERSIONS

    def read(self, table: str) -> DataFrame:
        """Read a table across all live versions."""
        return self.read_together(table)[0]

    def read_together(self, *tables: str) -> list[DataFrame]:
        """Read several tables from a consistent snapshot, even during a concurrent write."""
        return map_concurrently(
            self.spark, partial(self._read, self.live_versions()), tables
        )

    def replace(
        self, tables: Mapping[str, DataFrame], batch_id: int | None = None
    ) -> None:
        """Atomically replace all tables."""
        self._write(tables, "full", batch_id)

    def append(
        self, tables: Mapping[str, DataFrame], batch_id: int | None = None
    ) -> None:
        """Atomically append rows to all tables."""
        self._write(tables, "added", batch_id)

    @contextmanager
    def new_version(
        self, kind: str = "full", batch_id: int | None = None
    ) -> Iterator[str]:
        """Yield the path for a new version and commit it if the write succeeds."""
        next_version = 1 + max(
            (int(match["number"]) for match in self._names()), default=0
        )
        batch_suffix = "" if batch_id is None else f"-batch{batch_id}"
        path = f"{self.root}/{next_version:08d}-{kind}{batch_suffix}"
        yield path
        files.create_marker(self.spark, f"{path}/{_COMMIT_MARKER}")

    def hide_superseded(self) -> None:
        """Prefix superseded and uncommitted version directories with a dot so readers skip them."""
        live_paths = {version.path for version in self.live_versions()}
        for match in self._names():
            if (path := f"{self.root}/{match[0]}") not in live_paths:
                files.rename(self.spark, path, f"{self.root}/.{match[0]}")

    def _read(self, versions: Sequence[Version], table: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{version.path}/{table}" for version in versions)
        )

    def _write(
        self, tables: Mapping[str, DataFrame], kind: str, batch_id: int | None
    ) -> None:
        with self.new_version(kind, batch_id) as path:
            map_concurrently(
                self.spark, lambda t: tables[t].write.parquet(f"{path}/{t}"), tables
            )

    def _names(self) -> list[re.Match]:
        matches = map(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.root))
        return [match for match in matches if match]

    def _newest_first(self) -> Iterator[Version]:
        for match in reversed(self._names()):
            if files.exists(self.spark, f"{self.root}/{match[0]}/{_COMMIT_MARKER}"):
                batch_id = int(match["batch"]) if match["batch"] else None
                yield Version(
                    f"{self.root}/{match[0]}", match["kind"] == "full", batch_id
                )
