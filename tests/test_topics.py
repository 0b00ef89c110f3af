"""Batch jobs over stored topics: decoding policies, publishing and running-count backfills."""

from __future__ import annotations

import json

import pytest

from tessera.functions.json import decode_json, is_json_object


MESSAGES = ['{"ts":1,"device":"a","extra":2}', "{}", '{"ts":"x","device":"a"}', "{bad", "{'ts': 3}", "[1]", "", None, '{"ts": NaN}',
            '{"ts": 1.5, "device": "b"}', '{"ts": 4} trailing', ' {"ts": 5, "device": "c"}\n']


def test_decode_policies(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(MESSAGES)], "i int, value string")
    nulls = {r.i: (r.ts, r.device) for r in decode_json(df, "ts bigint, device string", keep=("i",)).collect()}
    assert nulls == {0: (1, "a"), 1: (None, None), 2: (None, "a"), 3: (None, None), 4: (None, None), 5: (None, None),
                     6: (None, None), 7: (None, None), 8: (None, None), 9: (None, "b"), 10: (None, None), 11: (5, "c")}
    dropped = {r.i for r in decode_json(df, "ts bigint, device string", keep=("i",), on_error="drop").collect()}
    assert dropped == {0, 1, 2, 9, 11}
    assert [r[0] for r in df.select(is_json_object("value")).collect()] == [
        True, True, True, False, False, False, False, False, False, True, False, True]
