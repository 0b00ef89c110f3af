"""Stream sinks and triggers shared by the stream jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# The telemetry jobs' processing-time trigger.
EVERY_TWO_SECONDS = {"processingTime": "2 seconds"}
# Process what is available now, in as many micro-batches as the source limits allow, then stop.
AVAILABLE_NOW = {"availableNow": True}


@dataclass(frozen=True)
class Sink:
    """Where a stream's rows go: ``console`` (untruncated), ``parquet`` (a folder) or ``memory`` (a table name)."""

    kind: str = "console"
    path: str | None = None
    name: str | None = None


CONSOLE = Sink("console")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Use ``partitions`` shuffle partitions for queries started inside the block.

    A stream query copies the session's settings when it starts, and its first
    start fixes the number of state partitions in the checkpoint; later starts on
    that checkpoint keep it whatever the session says. The session setting is
    restored on leaving the block.
    """
    if partitions is None:
        yield
        return
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def launch(writer: DataStreamWriter, spark: SparkSession, trigger: dict[str, object] | None,
           partitions: int | None = None, wrap: Callable[[Callable[[], StreamingQuery]], StreamingQuery] | None = None) -> StreamingQuery:
    """Start a configured writer with its trigger and number of state partitions."""
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(spark, partitions):
        return wrap(writer.start) if wrap else writer.start()


def start(sdf: DataFrame, sink: Sink, checkpoint: str, trigger: dict[str, object] | None = None, output_mode: str = "append",
          partitions: int | None = None) -> StreamingQuery:
    """Start ``sdf`` into ``sink`` with its checkpoint; reusing the checkpoint resumes the query.

    ``partitions`` sets the number of state partitions for a first start (see
    :func:`state_partitions`); by default the session's shuffle partitions apply.
    """
    writer = sdf.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if sink.kind == "console":
        writer = writer.format("console").option("truncate", "false").option("numRows", str(2**31 - 1))
    elif sink.kind == "parquet":
        if not sink.path:
            raise ValueError("a parquet sink needs a path")
        writer = writer.format("parquet").option("path", sink.path)
    elif sink.kind == "memory":
        writer = writer.format("memory").queryName(sink.name or "stream_rows")
    else:
        raise ValueError(f"unknown sink kind {sink.kind!r}")
    return launch(writer, sdf.sparkSession, trigger, partitions)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
