"""Sensor reports over raw telemetry lines: the health of each device, and readings out of the ordinary.

A busy device can send a large share of all lines, so work that needs lines in order of time is cut by hour
as well as by device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import parse_decimal
from tessera.functions.time import text_to_timestamp
from tessera.schemas import READING_COLUMNS, SENSOR_NUMBERS

HOUR = 3_600_000_000
#: Share of a value by which the mean of equal values can be off through rounding alone.
ROUNDING = 1e-12


def device_health(readings: DataFrame) -> DataFrame:
    """One row per device: lines, repeated lines, unusable temperatures, first and last time, longest silence.

    Lines are the same if all but ``line_no`` agree. A null device is one group. Times that can't be read are
    passed over, and the silence, in seconds, is null for a device with fewer than two different times.
    """
    different = readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    lines = different.select("device", "n", parse_decimal("temp").isNull().alias("bad"), F.unix_micros(text_to_timestamp("ts")).alias("at"))
    lines = lines.withColumn("hour", F.floor(F.col("at") / HOUR))
    gap = F.col("at") - F.lag("at").over(Window.partitionBy("device", "hour").orderBy("at"))
    hours = lines.withColumn("gap", gap).groupBy("device", "hour").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("different"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.max("gap").alias("gap"),
    )
    pause = F.col("first") - F.lag("last").over(Window.partitionBy("device").orderBy("hour"))
    silence = F.max(F.greatest("gap", "pause"))
    return hours.withColumn("pause", pause).groupBy("device").agg(
        F.sum("lines").alias("lines"),
        (F.sum("lines") - F.sum("different")).alias("repeated_lines"),
        F.sum("bad").alias("bad_temps"),
        F.timestamp_micros(F.min("first")).alias("first_seen"),
        F.timestamp_micros(F.max("last")).alias("last_seen"),
        F.when(silence > 0, silence / 1_000_000).alias("longest_silence"),
    )


def sensor_alerts(readings: DataFrame, deviations: float = 3.0, least: int = 10) -> DataFrame:
    """Numbers that differ from their device's mean over the hour before by more than ``deviations`` standard deviations.

    The hour before a line is the end of one clock hour and the beginning of the next. Each part is a running
    aggregate, the first one backwards in time, and the two are combined; no line looks at the whole hour again.
    An hour with fewer than ``least`` numbers raises no alert.
    """
    numbers = [parse_decimal(m).alias(m) for m in SENSOR_NUMBERS]
    lines = readings.select("line_no", "device", F.unix_micros(text_to_timestamp("ts")).alias("at"), *numbers)
    lines = lines.where(F.col("device").isNotNull() & F.col("at").isNotNull()).withColumn("hour", F.floor(F.col("at") / HOUR))
    # Every line also appears an hour later, as the past of the next clock hour.
    shifts = F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")
    placed = lines.select("*", shifts).withColumn("at", F.col("at") + F.col("shift") * HOUR).withColumn("hour", F.col("hour") + F.col("shift"))
    same = Window.partitionBy("device", "hour")
    earlier = same.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    past = same.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [
        F.struct(*[f(F.when(F.col("shift") == shift, F.col(m))).over(frame).alias(name) for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_pop))]).alias(f"{m}_{shift}")
        for m in SENSOR_NUMBERS
        for shift, frame in ((0, earlier), (1, past))
    ]
    seen = placed.select("line_no", "device", "shift", *SENSOR_NUMBERS, *parts).where(F.col("shift") == 0)
    checked = F.array(*[_judged(m, F.col(m), F.col(f"{m}_0"), F.col(f"{m}_1")) for m in SENSOR_NUMBERS])
    found = seen.select("line_no", "device", F.inline(checked)).where(F.col("n") >= least)
    unusual = F.abs(F.col("value") - F.col("usual")) > deviations * F.col("spread") + ROUNDING * F.abs("value")
    return found.where(unusual).select("line_no", "measure", "device", "value", "usual", "spread")


def _judged(measure: str, value: Column, a: Column, b: Column) -> Column:
    """A number beside the count, mean and sample deviation of two parts of its history taken together."""
    n = a.n + b.n
    mean_a, mean_b = F.coalesce(a.mean, b.mean), F.coalesce(b.mean, a.mean)
    apart = mean_b - mean_a
    squares = F.coalesce(a["var"], F.lit(0.0)) * a.n + F.coalesce(b["var"], F.lit(0.0)) * b.n + apart * apart * a.n * b.n / F.greatest(n, F.lit(1))
    return F.struct(
        F.lit(measure).alias("measure"),
        value.alias("value"),
        n.alias("n"),
        (mean_a + apart * b.n / F.greatest(n, F.lit(1))).alias("usual"),
        F.sqrt(squares / F.greatest(n - 1, F.lit(1))).alias("spread"),
    )
