"""Replay jobs: stored telemetry lines published as fresh events, and the stream jobs fed by them.

The telemetry CSV export is read with its header (every column text), taken
in ``line_no`` order, and replayed in a loop: event ``i`` is line ``i mod N``
stamped ``start + 10 ms * i``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.json import to_json_object
from tessera.functions.text import parse_long
from tessera.plans import streams as S
from tessera.schemas import READING_COLUMNS
from tessera.session import cut_lineage, scratch_dir, use_utc
from tessera.sources.quoted_csv import read_quoted_csv
from tessera.sources.topics import Topic, publish_stream
from tessera.streaming.replay import STEP_MILLIS, device_events, publish_events, replay, replay_stream, stop_after, telemetry_events, telemetry_message
from tessera.streaming.sinks import AVAILABLE_NOW, EVERY_TWO_SECONDS, Sink, run_to_end

# Start of the telemetry replays: 2026-03-02T00:00:00 UTC in epoch milliseconds.
REPLAY_START_MILLIS = 1772409600000
TELEMETRY_TOPIC = "source-events"
DEVICE_TOPIC = "my-source-topic"


def _lines(spark: SparkSession, readings_csv: str) -> DataFrame:
    use_utc(spark)
    lines = read_quoted_csv(spark, readings_csv)
    return lines.withColumn("line_no", parse_long("line_no"))


def _replayed(spark: SparkSession, readings_csv: str, passes: int, n: int | None, start_millis: int, step_millis: int,
              fields: list[str] | None = None) -> DataFrame:
    """The replayed lines, with only these ``fields`` if given, since lines are written once while they are numbered."""
    lines = _lines(spark, readings_csv)
    return replay(lines.select("line_no", *fields) if fields else lines, "line_no", n, start_millis, step_millis, passes=passes)


def telemetry_replay_iso(
    spark: SparkSession,
    readings_csv: str,
    topic: Topic,
    n: int | None = None,
    start_millis: int = REPLAY_START_MILLIS,
    step_millis: int = STEP_MILLIS,
    segments: int = 1,
) -> DataFrame:
    """Publish telemetry lines as full JSON events with a fresh ISO event time.

    ``n`` defaults to two passes over the lines. Each message is the JSON object
    {ts, device, co, humidity, light, lpg, motion, smoke, temp}, every value a
    string (null as empty text). Returns the published events: seq and value.
    """
    replayed = _replayed(spark, readings_csv, 2, n, start_millis, step_millis)
    events = cut_lineage(telemetry_events(replayed, [c for c in READING_COLUMNS if c != "ts"]))
    publish_events(events, topic, F.col("value"), segments=segments)
    return events.select("seq", "value")


def device_replay_millis(
    spark: SparkSession,
    readings_csv: str,
    topic: Topic,
    n: int | None = None,
    start_millis: int = REPLAY_START_MILLIS,
    step_millis: int = STEP_MILLIS,
    segments: int = 1,
) -> DataFrame:
    """Publish telemetry lines as narrow events {ts: epoch ms, device}; ``n`` defaults to two passes.

    Returns the published events: seq, ts and device (null devices as empty text).
    """
    replayed = _replayed(spark, readings_csv, 2, n, start_millis, step_millis)
    events = cut_lineage(device_events(replayed).withColumn("event_millis", F.col("ts")))
    publish_events(events, topic, to_json_object(["ts", "device"]), segments=segments)
    return events.select("seq", "ts", "device")


def stream_replay(
    spark: SparkSession,
    readings: DataFrame,
    topic: Topic,
    checkpoint: str,
    events_per_second: int = 100,
    n: int | None = None,
    trigger: dict[str, object] | None = EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """Replay telemetry lines continuously as fresh JSON events, at a steady rate, in a loop in ``line_no`` order.

    The job runs until it is stopped, or until it has published ``n`` events. On a file topic an event's offset
    is its number. An event is stamped with the moment when it was due.
    """
    use_utc(spark)
    fields = [c for c in READING_COLUMNS if c != "ts"]
    events = replay_stream(readings.select("line_no", *fields), "line_no", events_per_second, n)
    messages = events.select("seq", telemetry_message(F.col("event_time"), fields).alias("value"))
    query = publish_stream(messages, topic, checkpoint, trigger=trigger, offset=F.col("seq"))
    return query if n is None else stop_after(query, n, events_per_second)


def replay_windowed_mean(spark: SparkSession, readings_csv: str, workdir: str | None = None, segments: int = 2,
                         partitions: int | None = None) -> DataFrame:
    """One pass of the telemetry replay through the windowed-mean stream job.

    The replay is published in ``segments`` appends; after each the stream job
    runs on the same checkpoint and processes what has arrived. Returns the
    emitted windows: only those the watermark closed.
    """
    base = workdir or scratch_dir(spark, "replay-windows")
    topic = Topic(TELEMETRY_TOPIC, path=f"{base}/topic")
    sink = Sink("parquet", path=f"{base}/windows")
    replayed = _replayed(spark, readings_csv, 1, None, REPLAY_START_MILLIS, STEP_MILLIS)
    events = cut_lineage(telemetry_events(replayed, [c for c in READING_COLUMNS if c != "ts"]))
    _publish_and_run(
        events, topic, F.col("value"), segments,
        lambda: S.windowed_temp_mean_stream(spark, topic, f"{base}/checkpoint", sink, AVAILABLE_NOW, "earliest", partitions=partitions),
    )
    return spark.read.parquet(sink.path)


def replay_count_latency(spark: SparkSession, readings_csv: str, workdir: str | None = None, segments: int = 2,
                         partitions: int | None = None) -> DataFrame:
    """One pass of the narrow replay through the running-count stream and the latency monitor.

    The clock is fixed at the end of the replay (start + 10 ms * N), so each
    output's latency is how far its event lies before that moment.
    """
    base = workdir or scratch_dir(spark, "replay-latency")
    source = Topic(DEVICE_TOPIC, path=f"{base}/topic")
    counts = Topic("my-sink-topic", path=f"{base}/counts")
    replayed = _replayed(spark, readings_csv, 1, None, REPLAY_START_MILLIS, STEP_MILLIS, ["device"])
    events = cut_lineage(device_events(replayed).withColumn("event_millis", F.col("ts")))
    total = _publish_and_run(events, source, to_json_object(["ts", "device"]), segments,
                             lambda: S.device_count_stream(spark, source, counts, f"{base}/count-checkpoint", AVAILABLE_NOW, "earliest", partitions=partitions))
    clock = REPLAY_START_MILLIS + STEP_MILLIS * total
    sink = Sink("parquet", path=f"{base}/latency")
    run_to_end(S.device_count_latency(spark, counts, f"{base}/latency-checkpoint", sink, clock, AVAILABLE_NOW, "earliest", partitions=partitions))
    return spark.read.parquet(sink.path).select("device", "device_count", "ts", "latency")


def _publish_and_run(events: DataFrame, topic: Topic, value: Column, segments: int, run: Callable[[], StreamingQuery]) -> int:
    """Publish the events in ``segments`` successive appends, running the stream job after each. Returns their number."""
    bounds = events.agg(F.min("seq"), F.max("seq"), F.count("seq")).first()
    lo, hi = int(bounds[0]), int(bounds[1])
    width = max(1, math.ceil((hi - lo + 1) / segments))
    for begin in range(lo, hi + 1, width):
        publish_events(events.where((F.col("seq") >= begin) & (F.col("seq") < begin + width)), topic, value)
        run_to_end(run())
    return bounds[2]
