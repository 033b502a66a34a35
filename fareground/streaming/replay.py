"""Replay stored tables through a streaming job to backfill its results or test it on real data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from fareground.scratch import new_scratch_path
from fareground.sources.filesystem import make_directory, glob_paths, move
from fareground.streaming.inbox import read_parquet_stream
from fareground.streaming.sinks import Output, await_all

DELIVERIES = 3


class _ReplaySource:
    """A streaming file source that replays all rows of a table, unchanged, in randomly assigned staged batches."""

    def __init__(self, table: DataFrame, n_batches: int) -> None:
        self._spark = table.sparkSession
        self._folder = new_scratch_path(self._spark, "replay")
        self._empty = table.limit(0)
        batched_df = table.withColumn("delivery", floor(rand(0) * n_batches))
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder}/waiting")
        make_directory(self._spark, f"{self._folder}/inbox")
        self.stream = read_parquet_stream(
            self._spark, f"{self._folder}/inbox", table.schema
        )

    def deliver(self, batch_index: int) -> None:
        """Move all files of one staged batch into the input directory in a single rename."""
        source = f"{self._folder}/waiting/delivery={batch_index}"
        target = f"{self._folder}/inbox/{batch_index}"
        if glob_paths(self._spark, source):
            move(self._spark, source, target)
        else:
            self._empty.write.parquet(target)


def replay(
    job: Callable[..., Sequence[StreamingQuery]],
    *tables: DataFrame,
    deliveries: int = DELIVERIES,
) -> Output:
    """Replay ``tables`` through ``job(*streams, output)`` in ``deliveries`` batches and return the output.

    The job starts after each batch arrives and stops once it has processed all available data, so every
    run after the first resumes from the checkpoint.
    """
    spark = tables[0].sparkSession
    output = Output(
        new_scratch_path(spark, "stream"),
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    sources = [_ReplaySource(table, deliveries) for table in tables]
    for batch_index in range(deliveries):
        for source in sources:
            source.deliver(batch_index)
        await_all(job(*[source.stream for source in sources], output))
    return output
