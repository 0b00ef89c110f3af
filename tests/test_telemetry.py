"""Telemetry batch jobs against DuckDB, plus hand-made edge cases of the text rules."""

from __future__ import annotations

import pytest

from tessera.functions.text import parse_decimal, parse_flag


def test_number_and_flag_rules(spark):
    texts = ["24.1", " 24.5", "-999", "nan", "NaN", "err", "", "  ", None, "1d", "inf", "1e3", "1e400", ".5", "5.", "0x10", "+3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [24.1, 24.5, -999.0, None, None, None, None, None, None, None, None, 1000.0, None, 0.5, 5.0, None, 3.0]
    flags = ["true", "True", " FALSE ", "yes", None, ""]
    df = spark.createDataFrame([(t,) for t in flags], "t string")
    assert [r[0] for r in df.select(parse_flag("t")).collect()] == [True, True, False, None, None, None]
