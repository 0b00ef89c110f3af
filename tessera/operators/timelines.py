"""Telemetry along its time: an even series of temperatures, how late messages come, and the state at each event.

Work that needs rows in order is cut into ranges of time (see :mod:`tessera.operators.sequence`), so that a busy
device is shared among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import parse_decimal
from tessera.functions.time import text_to_timestamp
from tessera.operators.sequence import running_max
from tessera.session import written

MINUTE, SECOND = 60_000_000, 1_000_000


def minute_series(readings: DataFrame, longest_gap: int = 60) -> DataFrame:
    """One temperature per device and UTC minute: device, minute, temp, filled.

    A measured minute has the mean of its numbers. Minutes between two measured ones at most ``longest_gap`` apart lie
    on the straight line between them and are ``filled``. Lines without device, time or number are passed over.
    """
    minute = F.floor(F.unix_micros(text_to_timestamp("ts")) / MINUTE).alias("at")
    lines = readings.select("device", minute, parse_decimal("temp").alias("temp")).dropna()
    means = lines.groupBy("device", "at").agg(F.avg("temp").alias("temp"))
    ahead = Window.partitionBy("device").orderBy("at")
    means = means.withColumns({"gap": F.lead("at").over(ahead) - F.col("at"), "next": F.lead("temp").over(ahead)})
    steps = F.when(F.col("gap") <= longest_gap, F.col("gap") - 1).otherwise(0)
    placed = means.withColumn("step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(steps, F.lit(0)).cast("bigint"))))
    part = F.col("step") / F.col("gap")
    between = F.col("temp") * (1 - part) + F.col("next") * part
    # Rounding must not carry a value past its neighbours.
    between = F.least(F.greatest(between, F.least("temp", "next")), F.greatest("temp", "next"))
    filled = F.col("step") > 0
    return placed.select(
        "device",
        F.timestamp_micros((F.col("at") + F.col("step")) * MINUTE).alias("minute"),
        F.when(filled, between).otherwise(F.col("temp")).alias("temp"),
        filled.alias("filled"),
    )


def lateness(events: DataFrame, arrival: list[str], delay_seconds: int = 30) -> DataFrame:
    """How far each device's events (ts, device) lag behind the latest event time seen before them.

    Columns: device, messages, late (by more than ``delay_seconds``), lag_99 (the least that 99% of its messages keep
    to) and longest_lag, in seconds. Events without a time are passed over. ``arrival`` must order all events.
    """
    timed = events.where("ts IS NOT NULL").select("device", *arrival, F.unix_micros("ts").alias("at"))
    seen = running_max(timed, None, arrival, "at", "seen")
    lags = written(seen.select("device", (F.col("seen") - F.col("at")).alias("lag")), "lags")
    # Whole seconds are counted first. Only those of the second that holds the 99th hundredth are put in order.
    seconds = lags.groupBy("device", F.floor(F.col("lag") / SECOND).alias("second")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("lag") > delay_seconds * SECOND, 1)).alias("late"), F.max("lag").alias("longest"))
    device = Window.partitionBy("device")
    rank = F.ceil(F.sum("n").over(device) * 99 / F.lit(100))
    ranked = seconds.withColumns({"rank": rank, "upto": F.sum("n").over(device.orderBy("second"))})
    holding = ranked.where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
    holding = holding.select(F.col("device").alias("of"), "second", (F.col("rank") - F.col("upto") + F.col("n")).alias("place"))
    same = F.col("device").eqNullSafe(F.col("of"))
    inside = lags.join(holding, same & (F.floor(F.col("lag") / SECOND) == F.col("second"))).groupBy("of", "place", "lag").count()
    placed = inside.withColumn("upto", F.sum("count").over(Window.partitionBy("of").orderBy("lag"))).where(F.col("upto") >= F.col("place"))
    most = placed.groupBy("of").agg(F.min("lag").alias("lag_99"))
    totals = seconds.groupBy("device").agg(F.sum("n").alias("messages"), F.sum("late").alias("late"), F.max("longest").alias("longest"))
    return totals.join(most, same).select("device", "messages", "late", (F.col("lag_99") / SECOND).alias("lag_99"), (F.col("longest") / SECOND).alias("longest_lag"))


def with_conditions(events: DataFrame, measurements: DataFrame) -> DataFrame:
    """Give each event (partition, offset, ts in epoch milliseconds, device) its device's latest temperature at that time.

    ``measurements`` has ts, device, temp and the arrival columns timestamp, partition and offset; among equal ts the
    last to arrive counts. ``measured_at`` and ``temp`` are null where there is none, or no event time or device.
    """
    known = measurements.dropna(subset=["ts", "device", "temp"]).select(
        "device",
        F.ceil(F.unix_micros("ts") / 1000).alias("ts"),  # the first millisecond that has seen it
        F.lit(0).alias("kind"), "partition", "offset",
        F.struct(F.col("ts").alias("measured_at"), "timestamp", "partition", "offset", "temp").alias("measured"),
    )
    asked = events.select("device", "ts", F.lit(1).alias("kind"), "partition", "offset")
    both = asked.unionByName(known, allowMissingColumns=True)
    carried = running_max(both, "device", ["ts", "kind", "partition", "offset"], "measured", "latest").where("kind = 1")
    return carried.select("partition", "offset", "ts", "device", "latest.measured_at", "latest.temp")
