"""Minute series, late messages, conditions at events and returning users, against SQL and by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.ratings import user_retention
from tessera.operators.timelines import lateness, minute_series, with_conditions
from tessera.plans import movies


def test_minutes_by_hand(spark):
    rows = [("0", "a", "1"), ("59.9999999", "a", " 3 "), ("180", "a", "5"), ("4000", "a", "nan"), ("3840", "a", "-999"), ("-1", "b", "1e2"), ("x", "b", "1"), ("5", None, "1")]
    found = minute_series(spark.createDataFrame(rows, "ts string, device string, temp string"))
    got = {(r.device, r.m, round(r.temp, 9), r.filled) for r in found.withColumn("m", F.unix_seconds("minute") / 60).collect()}
    assert got == {("a", 0, 2.0, False), ("a", 1, 3.0, True), ("a", 2, 4.0, True), ("a", 3, 5.0, False), ("a", 64, -999.0, False), ("b", -1, 100.0, False)}


def test_lateness_by_hand(spark):
    rows = [(0, 100.0, "a"), (1, 60.5, "b"), (2, None, "a"), (3, 200.0, None), (4, 170.0, "a"), (5, 300.0, "b")]
    events = spark.createDataFrame(rows, "n long, t double, device string").withColumn("ts", F.timestamp_seconds("t"))
    got = {tuple(r) for r in lateness(events, ["n"]).collect()}
    assert got == {("a", 2, 0, 30.0, 30.0), ("b", 2, 1, 39.5, 39.5), (None, 1, 0, 0.0, 0.0)}


def test_conditions_by_hand(spark):
    huge = (1 << 63) - 1
    asked = [(0, 0, 999, "a"), (0, 1, 1000, "a"), (0, 2, huge, "a"), (0, 3, 5000, "b"), (0, 4, None, "a"), (0, 5, 5000, None)]
    events = spark.createDataFrame(asked, "partition int, offset long, ts long, device string")
    known = [(0, 0, 1.0, "a", 7.0), (0, 1, 1.0, "a", 8.0), (0, 2, 1.0001, "a", 9.0), (0, 3, 0.5, "a", None), (0, 4, 0.5, None, 1.0)]
    measured = spark.createDataFrame(known, "partition int, offset long, t double, device string, temp double")
    measured = measured.select(F.timestamp_seconds("t").alias("ts"), "device", "temp", F.timestamp_seconds(F.lit(9)).alias("timestamp"), "partition", "offset")
    got = [(r.offset, r.at, r.temp) for r in with_conditions(events, measured).withColumn("at", F.unix_micros("measured_at")).orderBy("offset").collect()]
    assert got == [(0, None, None), (1, 1_000_000, 8.0), (2, 1_000_100, 9.0), (3, None, None), (4, None, None), (5, None, None)]


def test_retention_by_hand(spark):
    day = 86400
    rows = [(1, 0), (1, 5), (1, 31 * day), (2, day), (3, 40 * day), (3, -day), (4, 1 << 62)]
    got = {(str(r.cohort), r.months_later, r.users, r.share) for r in user_retention(spark.createDataFrame(rows, "userId long, timestamp long")).collect()}
    assert got == {("1970-01-01", 0, 2, 1.0), ("1970-01-01", 1, 1, 0.5), ("1969-12-01", 0, 1, 1.0), ("1969-12-01", 2, 1, 1.0)}
