"""Table replay: stored rows re-stamped as a stream of fresh events.

Event ``i`` (0 <= i < n) carries row ``i mod N`` of the table in its order and
the event time ``start + i * step``. Each row emits its own events
``k, k + N, k + 2N, ...`` (``k`` its dense position), a narrow projection after
the one numbering step with no join.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.json import to_json_object
from tessera.functions.time import millis_to_timestamp, stamp_iso
from tessera.operators.sequence import dense_ordinal
from tessera.session import cut_lineage, written
from tessera.sources.topics import Topic, publish

# Replay defaults of the telemetry producers: 10 ms between events.
STEP_MILLIS = 10


def replay(rows: DataFrame, order_col: str, n: int | None = None, start_millis: int = 0, step_millis: int = STEP_MILLIS,
           passes: int = 1) -> DataFrame:
    """Events ``seq`` 0..n-1 with ``event_millis = start + step * seq``, each carrying row ``seq mod N``.

    ``n`` defaults to ``passes`` passes over the table (``passes * N`` events).
    An empty table cannot be replayed.
    """
    # A single pass needs no number of rows, so they are not read to be counted.
    once = n is None and passes == 1
    total = None if once else rows.count()
    if total == 0 or (once and rows.isEmpty()):
        raise ValueError("cannot replay an empty table")
    numbered = dense_ordinal(rows, order_col, "__k")
    if once:
        events = numbered.withColumn("seq", F.col("__k").cast("bigint"))
    else:
        n = passes * total if n is None else int(n)
        loops = max(1, math.ceil(n / total))
        events = numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(loops - 1))).alias("__loop"))
        seq = F.col("__k") + F.col("__loop") * F.lit(total)
        events = events.withColumn("seq", seq.cast("bigint")).where(F.col("seq") < n).drop("__loop")
    events = events.withColumn("event_millis", (F.lit(int(start_millis)) + F.lit(int(step_millis)) * F.col("seq")).cast("bigint"))
    return events.drop("__k")


def replay_stream(rows: DataFrame, order_col: str, events_per_second: int, n: int | None = None) -> DataFrame:
    """An endless stream of the rows in a loop: ``seq`` from 0 on, and ``event_time``, when the event was due.

    Event ``seq`` carries row ``seq mod N``. After a restart on its checkpoint the stream goes on where it was,
    and first makes up for the events that were due meanwhile. With ``n`` it falls silent after so many events.
    An empty table cannot be replayed. The rows are numbered once; each micro-batch reads them anew.
    """
    total = rows.count()
    if total == 0:
        raise ValueError("cannot replay an empty table")
    numbered = written(dense_ordinal(rows, order_col, "__k"), "replay-lines")
    ticks = rows.sparkSession.readStream.format("rate").option("rowsPerSecond", int(events_per_second)).option("numPartitions", 1).load()
    due = ticks.select(F.col("value").alias("seq"), F.col("timestamp").alias("event_time"), (F.col("value") % total).alias("__k"))
    return (due if n is None else due.where(F.col("seq") < n)).join(numbered, "__k").drop("__k")


def stop_after(query: StreamingQuery, events: int, events_per_second: int) -> StreamingQuery:
    """Stop a replay once ``events`` have been published; re-raise its failure."""
    while query.isActive:
        progress = query.lastProgress
        # The source counts the seconds that it has delivered.
        if progress and int(progress.sources[0].endOffset or 0) * events_per_second >= events:
            query.stop()
        time.sleep(0.2)
    if query.exception() is not None:
        raise query.exception()
    return query


def telemetry_events(replayed: DataFrame, fields: list[str]) -> DataFrame:
    """Full telemetry events: ``seq`` and a JSON object of ``ts`` (ISO text) and the fields,
    every value a string, a null field written as the empty string."""
    return replayed.select("seq", "event_millis", telemetry_message(millis_to_timestamp("event_millis"), fields).alias("value"))


def telemetry_message(event_time: Column, fields: list[str]) -> Column:
    """One telemetry event as a JSON object."""
    values = [F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in fields]
    return to_json_object([stamp_iso(event_time).alias("ts"), *values])


def device_events(replayed: DataFrame, device: str = "device") -> DataFrame:
    """Narrow timed events: ``seq``, ``ts`` in epoch milliseconds and the device (null as empty text)."""
    return replayed.select("seq", F.col("event_millis").alias("ts"), F.coalesce(F.col(device), F.lit("")).alias("device"))


def publish_events(events: DataFrame, topic: Topic, value: Column, segments: int = 1, partitions: int = 4) -> None:
    """Publish replayed events in ``seq`` order, as ``segments`` successive appends.

    On a file topic each event lands in partition ``seq mod partitions`` at
    offset ``seq div partitions`` with its event time as broker time, so
    arrival order is ``seq`` order; successive appends let a stream read the
    replay batch by batch. Events are checkpointed once so that each append
    does not recompute the replay.
    """
    def append(part: DataFrame) -> None:
        publish(
            part,
            topic,
            value=value,
            partition=F.pmod(F.col("seq"), F.lit(partitions)),
            offset=F.floor(F.col("seq") / F.lit(partitions)),
            timestamp=F.timestamp_millis(F.col("event_millis")),
        )

    if segments <= 1:
        append(events)
        return
    stable = cut_lineage(events)
    bounds = stable.agg(F.min("seq"), F.max("seq")).first()
    if bounds is None or bounds[0] is None:
        return
    lo, hi = int(bounds[0]), int(bounds[1])
    width = max(1, math.ceil((hi - lo + 1) / max(1, segments)))
    for start in range(lo, hi + 1, width):
        append(stable.where((F.col("seq") >= start) & (F.col("seq") < start + width)))

