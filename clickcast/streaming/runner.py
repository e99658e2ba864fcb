"""Helpers for starting streaming queries with exactly-once sinks.

With a trigger `interval` such as "1 minute", a query runs until it is stopped. Without one, it
processes all available data and terminates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickcast.runtime import cached
from clickcast.sources.batch_table import BatchTable


@dataclass(frozen=True)
class StreamJob:
    """A set of streaming queries and a function that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return their output."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that writes to `folder`, with its checkpoint in a sibling directory."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}-progress")
        .trigger(**trigger)
        .start()
    )


def append_to_files(df: DataFrame, folder: str, interval: str | None) -> StreamJob:
    """Append to Parquet using Spark's file sink, whose metadata log hides uncommitted batches."""
    query = start(
        df.writeStream.format("parquet").option("path", folder), folder, interval
    )
    return StreamJob(
        [query], lambda: df.sparkSession.read.schema(df.schema).parquet(folder)
    )


def write_to_table(
    df: DataFrame,
    folder: str,
    schema: str,
    interval: str | None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Write each micro-batch to a `BatchTable` after `prepare`, an optional batch transform."""
    table = BatchTable(df.sparkSession, folder, schema, merge)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch_no:
            # A replayed batch is not rewritten, but must still run for its state to be committed.
            batch_df.write.format("noop").mode("append").save()
        elif prepare:
            with cached(batch_df):
                table.write(batch_id, prepare(batch_df))
        else:
            table.write(batch_id, batch_df)

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob([start(writer, folder, interval)], table.read)
