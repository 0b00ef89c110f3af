"""Latency of running-count outputs: observation time minus event time, with a monitor line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schemas import TIMED_DEVICE_COUNT
from tessera.functions.json import decode_json
from tessera.functions.time import stamp_millis

MONITOR_LINE = "message: device=%s latency=%s device_count=%s"


def with_latency(counts: DataFrame, clock_millis: Column | None = None) -> DataFrame:
    """device, ts, latency (ms, negative values kept), device_count and the monitor line.

    ``clock_millis`` defaults to the query's current time (fixed per micro-batch);
    pass a literal to measure against a fixed observation time.
    """
    clock = clock_millis if clock_millis is not None else stamp_millis(F.current_timestamp())
    latency = (clock - F.col("ts")).cast("bigint")
    return counts.select(
        "device",
        F.col("ts").cast("bigint").alias("ts"),
        latency.alias("latency"),
        F.col("device_count").cast("bigint").alias("device_count"),
        F.format_string(MONITOR_LINE, F.col("device"), latency, F.col("device_count")).alias("line"),
    )


def decode_counts(records: DataFrame) -> DataFrame:
    """Count outputs decoded strictly as {ts, device, device_count}: a bad message fails the query."""
    return decode_json(records, TIMED_DEVICE_COUNT, on_error="fail")
