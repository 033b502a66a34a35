"""Versioned Parquet tables, where each update writes a new snapshot."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from fareground.sources.filesystem import entry_names, glob_paths


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table stored in ``version-N/ATTEMPT`` directories under ``path``.

    A snapshot is committed once Spark writes its ``_SUCCESS`` marker. An interrupted write therefore
    leaves the previous version readable, and a restarted job or retried micro-batch can safely rewrite
    the same version. Assumes a single writer at a time. Snapshots are never deleted, because a reader
    may still be using them.
    """

    spark: SparkSession
    path: str

    def _candidates(self, before: int | None) -> Iterator[int]:
        """Yield candidate versions, latest first. Trying ``before - 1`` first saves streams a directory listing."""
        if before:
            yield before - 1
        version_dirs = (
            name
            for name in entry_names(self.spark, self.path)
            if name.startswith("version-")
        )
        versions = sorted(
            (int(name.removeprefix("version-")) for name in version_dirs), reverse=True
        )
        yield from (
            version for version in versions if before is None or version < before
        )

    def _newest(self, before: int | None) -> tuple[int, str | None]:
        for version in self._candidates(before):
            if success_markers := glob_paths(
                self.spark, f"{self.path}/version-{version}/*/_SUCCESS"
            ):
                return version, max(success_markers).removesuffix("/_SUCCESS")
        return -1, None

    def next_version(self) -> int:
        """Return the version number for the next batch write."""
        return self._newest(None)[0] + 1

    def read_before(self, version: int | None) -> DataFrame | None:
        """Read the latest committed snapshot before ``version``, or return None if there is none."""
        _, snapshot_path = self._newest(version)
        return self.spark.read.parquet(snapshot_path) if snapshot_path else None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        df = self.read_before(None)
        if df is None:
            raise FileNotFoundError(f"No complete version of the table at {self.path}")
        return df

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the full snapshot for ``version``."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/version-{version}/{time.time_ns()}")

    def with_changes(
        self, changes: DataFrame, keys: Sequence[str], version: int
    ) -> DataFrame:
        """Return the snapshot before ``version`` with ``changes`` upserted on ``keys``.

        Keys must be unique on both sides, and matching is null-safe. ``changes`` is read only once, as
        required for the micro-batches of a stateful stream.
        """
        previous = self.read_before(version)
        if previous is None:
            return changes
        previous = previous.select(*changes.columns, lit(False).alias("is_change"))
        combined = changes.withColumn("is_change", lit(True)).unionByName(previous)
        latest_values = [
            max_by(name, "is_change").alias(name)
            for name in changes.columns
            if name not in keys
        ]
        return combined.groupBy(*keys).agg(*latest_values).select(*changes.columns)
