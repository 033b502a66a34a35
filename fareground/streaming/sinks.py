"""Checkpointed sinks for streaming queries that can recover after a restart."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareground.sources.snapshots import SnapshotTable

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_store_settings(stays_running: bool) -> dict[str, str]:
    """Return RocksDB settings that keep state on executor disks instead of the heap, backed by the checkpoint.

    Changelog checkpointing speeds up micro-batches, but the changelog is replayed on every start, so it is
    only enabled for long-running jobs.
    """
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": str(
            stays_running
        ).lower(),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session. Queries started inside the block keep them after it exits."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class Output:
    """Output location, trigger and state configuration for a streaming job.

    Attributes:
        path: Base directory for tables and checkpoints. Must be accessible from every executor.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job processes
            all available data and then stops, which suits scheduled runs.
        state_partitions: Number of state store partitions. Defaults to the session's shuffle partitions
            and cannot be changed after the first run.
    """

    path: str
    interval: str | None = None
    state_partitions: int | None = None

    def table_path(self, name: str) -> str:
        """Return the storage path of table ``name``."""
        return f"{self.path}/{name}"

    def snapshots(self, spark: SparkSession, name: str) -> SnapshotTable:
        """Return the snapshot table ``name``, for results that are versioned per micro-batch."""
        return SnapshotTable(spark, self.table_path(name))

    def appended(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the rows appended to table ``name`` by committed micro-batches."""
        return spark.read.parquet(self.table_path(name))

    def append(
        self, df: DataFrame, name: str, large_state: bool = False
    ) -> StreamingQuery:
        """Append ``df`` to the Parquet table ``name`` with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", self.table_path(name))
        return self._start(df.sparkSession, writer, name, large_state)

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its id. A batch may be reprocessed after a failure."""
        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._start(df.sparkSession, writer, name, large_state)

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        name: str,
        large_state: bool,
    ) -> StreamingQuery:
        settings = (
            _state_store_settings(stays_running=bool(self.interval))
            if large_state
            else {}
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _override_settings(spark, settings):
            return (
                writer.option("checkpointLocation", f"{self.path}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
            )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in active_queries:
            query.stop()
