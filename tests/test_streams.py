"""Stream jobs on file topics: window emission and late data, running counts across restarts,
replay and latency, and starting from the latest offsets."""

from __future__ import annotations

import glob
import json
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tessera.plans import replays
from tessera.schemas import READING_COLUMNS
from tessera.session import checkpoint_root, scratch_dir
from tessera.sources.files import write_csv
from tessera.sources.topics import Topic, publish, read_topic_table
from tessera.streaming.latency import with_latency
from tessera.streaming.replay import device_events, replay
from tessera.streaming.sinks import  start

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def append(spark, topic: Topic, messages: list[tuple[int, str | None]], first_offset: int) -> None:
    """Append one file of messages (broker second, text) to a file topic."""
    rows = [(first_offset + i, BASE.timestamp() + sec, text) for i, (sec, text) in enumerate(messages)]
    df = spark.createDataFrame(rows, "offset long, t double, value string").coalesce(1)
    publish(df, topic, value="value", partition=F.lit(0), offset=F.col("offset"), timestamp=F.timestamp_seconds("t"))


def telemetry(sec: int, device: str, temp: str) -> str:
    ts = datetime.fromtimestamp(BASE.timestamp() + sec, timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    return json.dumps({"ts": ts, "device": device, "temp": temp})


def test_replay_and_latency(spark):
    lines = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c")], "line_no long, device string")
    events = device_events(replay(lines, "line_no", n=5, start_millis=1000, step_millis=10))
    assert [(r.seq, r.ts, r.device) for r in events.orderBy("seq").collect()] == [
        (0, 1000, "a"), (1, 1010, "b"), (2, 1020, "c"), (3, 1030, "a"), (4, 1040, "b")]
    counted = events.withColumn("device_count", F.lit(1).cast("bigint"))
    got = [(r.latency, r.line) for r in with_latency(counted, F.lit(1035)).orderBy("ts").collect()]
    assert [g[0] for g in got] == [35, 25, 15, 5, -5]
    assert got[0][1] == "message: device=a latency=35 device_count=1"


def test_replay_rejects_empty_table(spark):
    with pytest.raises(ValueError):
        replay(spark.createDataFrame([], "line_no long, device string"), "line_no", n=3)


def test_latency_replay_writes_only_the_fields_it_publishes(spark):
    base, ranges = scratch_dir(spark, "narrow-replay"), f"{checkpoint_root(spark)}/ranges-*"
    found = [(2, "b", "1"), (None, "c", "2"), (1, "a", "3"), (3, None, "4"), (4, "a", "5"), (4, "a", "5")]
    write_csv(spark.createDataFrame(found, "line_no long, device string, temp string"), f"{base}/lines")
    before = set(glob.glob(ranges))
    got = replays.replay_count_latency(spark, f"{base}/lines", partitions=2).orderBy("ts").collect()
    assert [(r.device, r.device_count, r.latency) for r in got] == [("c", 1, 60), ("a", 1, 50), ("b", 1, 40), ("", 1, 30), ("a", 2, 20), ("a", 3, 10)]
    assert [spark.read.parquet(p).columns for p in set(glob.glob(ranges)) - before] == [["line_no", "device", "__range"]]


def test_single_pass_is_replayed_without_counting_the_rows(spark):
    lines = spark.createDataFrame([(3, "c"), (1, "a"), (2, None)], "line_no long, device string")
    lines.count = None  # so that counting them would fail
    assert [tuple(r) for r in device_events(replay(lines, "line_no", start_millis=5)).orderBy("seq").collect()] == [(0, 5, "a"), (1, 15, ""), (2, 25, "c")]
    with pytest.raises(ValueError):
        replay(lines.limit(0), "line_no")


def test_replay_many_passes(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b")], "line_no long, device string")
    many = 2051
    events = device_events(replay(lines, "line_no", n=many, start_millis=0, step_millis=1))
    rows = events.orderBy("seq").collect()
    assert len(rows) == many
    assert all(r.seq == i and r.ts == i and r.device == "ab"[i % 2] for i, r in enumerate(rows))


def test_missing_kafka_connector_is_a_clear_error(spark):
    topic = Topic("source-events", servers="localhost:1")
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        read_topic_table(spark, topic)


def test_replay_goes_on_at_its_rate_after_a_restart(spark):
    base = scratch_dir(spark, "steady-replay")
    columns = ["ts", *[c for c in READING_COLUMNS if c != "ts"]]
    lines = [(n, *[None if c == "light" else f"{c}{n}" for c in columns]) for n in (7, 3, 5)]
    readings = spark.createDataFrame(lines, ", ".join(["line_no bigint", *[f"{c} string" for c in columns]]))
    topic = Topic("source-events", path=f"{base}/topic")
    begun = datetime.now(timezone.utc)
    for n in (60, 200):
        replays.stream_replay(spark, readings, topic, f"{base}/checkpoint", 50, n, {"processingTime": "500 milliseconds"})
    records = sorted(read_topic_table(spark, topic).collect(), key=lambda r: r.offset)
    assert [r.offset for r in records] == list(range(60)) + list(range(records[60].offset, 200))
    events = [json.loads(r.value) for r in records]
    assert [e["device"] for e in events] == [f"device{(3, 5, 7)[r.offset % 3]}" for r in records]
    assert all(e["light"] == "" and list(e) == columns for e in events)
    times = [datetime.fromisoformat(e["ts"] + "+00:00") for e in events]
    assert times == sorted(times) and begun.timestamp() - 1 <= times[0].timestamp() and times[-1] <= datetime.now(timezone.utc)
    assert 3.9 < (times[-1] - times[0]).total_seconds() * 199 / (199 - 0) < 4.2
    with pytest.raises(ValueError):
        replays.stream_replay(spark, readings.limit(0), topic, f"{base}/none")


class SavedCount:
    """The count of one key, as a stream keeps it between micro-batches."""

    exists, get = True, (5,)

    def update(self, value):
        self.get = value
