"""Messages that are nearly JSON objects, fields of the wrong type, times out of range, and repeated publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.json import PLAIN_OBJECT, decode_json, is_json_object
from tessera.functions.time import epoch_year, seconds_to_timestamp
from tessera.session import scratch_dir
from tessera.sources.topics import Topic, publish, read_topic_table

GOOD = '{"ts": "2026-03-02T00:00:01.5", "device": "a"}'
# Made up: text that is no single JSON object.
BROKEN = ["{} {}", '{"device": "a"}}', '{"device": "a"} junk }', '{"device": "a"}],[{"device": "b"}', '{"device": "a"},{"device": "b"}', "[]", "12", "", None, '{"device"']
SCHEMA = "ts timestamp, device string"


def test_only_single_objects_are_decoded(spark):
    rows = spark.createDataFrame([(v,) for v in [GOOD, *BROKEN]], "value string")
    dropped = decode_json(rows, SCHEMA, on_error="drop").collect()
    assert [r.device for r in dropped] == ["a"]
    kept = decode_json(rows, SCHEMA).collect()
    assert len(kept) == 1 + len(BROKEN)
    assert sum(r.device is not None for r in kept) == 1


@pytest.mark.parametrize("ts", ['"2026"', "1772409600", '"12:30"', '"not-a-time"', "null"])
def test_only_iso_times_are_times(spark, ts):
    row = decode_json(spark.createDataFrame([(f'{{"ts": {ts}, "device": "a"}}',)], "value string"), SCHEMA).first()
    assert (row.ts, row.device) == (None, "a")


def test_a_number_is_no_text(spark):
    rows = spark.createDataFrame([('{"device": 12, "ts": 9007199254740993}',)], "value string")
    row = decode_json(rows, "ts bigint, device string").first()
    assert (row.ts, row.device) == (9007199254740993, None)
    with pytest.raises(Exception, match="declared schema"):
        decode_json(rows, "ts bigint, device string", on_error="fail").collect()


def test_times_out_of_range_are_null(spark):
    row = spark.range(1).select(epoch_year(F.lit(9 * 10**18)).alias("year"), seconds_to_timestamp(F.lit(1e30)).alias("time")).first()
    assert (row.year, row.time) == (None, None)


def test_publishing_again_continues_the_offsets(spark):
    topic = Topic("t", path=f"{scratch_dir(spark, 'twice')}/topic")
    rows = spark.range(12).select(F.col("id").cast("string").alias("value")).coalesce(2)
    publish(rows, topic)
    publish(rows, topic)
    found = read_topic_table(spark, topic)
    assert found.count() == 24
    assert found.select("partition", "offset").distinct().count() == 24


def test_text_around_an_object_is_no_object(spark):
    texts = ['{"device":"a"},"end"]', '\x0b{"device":"a"}', '\x0c{"device":"a"}', '{"device":"a"} {"device":"b"}', ' \t\r\n{"device":"a"}\n']
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in rows.select(is_json_object("value")).collect()] == [False, False, False, False, True]


# Made up: objects without nested values, and text that only resembles them.
PLAIN = ['{"ts": 1772409600925, "device": "a"}', ' {"ts":-0.5,"on":true,"off":false,"none":null}\n', '{"a": 1, "a": "\u00e9"}', "{" + ",".join(f'"f{i}": {i}' for i in range(50_000)) + "}"]
NOT_PLAIN = ['{"a": 01}', '{"a": "b\n"}', '{"a": "\\x"}', '{"a": 1,}', '{"a" 1}', '{"a": nul}', '{"a": 1.}', "{'a': 1}", '{"a": 1}\x00', *BROKEN]


def test_plain_objects_are_known_by_their_form(spark):
    rows = spark.createDataFrame([(v,) for v in PLAIN + NOT_PLAIN], "value string")
    found = rows.select(F.coalesce(F.col("value").rlike(PLAIN_OBJECT), F.lit(False)).alias("plain"), is_json_object("value").alias("ok")).collect()
    assert [tuple(r) for r in found] == [(True, True)] * len(PLAIN) + [(False, False)] * len(NOT_PLAIN)
    other = spark.createDataFrame([('{"a": {"b": [1]}, "c": "\\n", "d": 1e5}',), ("{}",)], "value string")
    assert [r[0] for r in other.select(is_json_object("value")).collect()] == [True, True]
