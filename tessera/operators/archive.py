"""A typed archive of telemetry messages that grows with its topic and holds each message once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import decode_json, is_json_object
from tessera.functions.text import parse_decimal, parse_flag
from tessera.schemas import READING_COLUMNS, SENSOR_FLAGS, SENSOR_NUMBERS
from tessera.session import cut_lineage

#: Date and time of an event, without a zone.
LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
PLACE = "partition int, offset bigint"
FIELDS = "ts timestamp, device string, co double, humidity double, light boolean, lpg double, motion boolean, smoke double, temp double"
ARCHIVE = f"{PLACE}, {FIELDS}, digest string"
QUARANTINE = f"{PLACE}, value binary, reason string"


def archive_telemetry(records: DataFrame, folder: str) -> DataFrame:
    """Add the new messages of a topic to the archive in ``folder`` and return all of it.

    ``records`` is the topic so far. Three tables hold its messages: ``archive`` the first delivery of each
    usable message, typed; ``repeats`` where the other deliveries were; ``quarantine`` the unusable ones as they
    came, with a reason. A message in any of them isn't read again. The archive is written first, and a run
    that was cut short only has to be started again: what it had stored is recognised.
    """
    spark = records.sparkSession
    archive = _stored(spark, f"{folder}/archive", ARCHIVE)
    tables = [archive, _stored(spark, f"{folder}/repeats", PLACE), _stored(spark, f"{folder}/quarantine", QUARANTINE)]
    known = tables[0].select("partition", "offset").union(tables[1].select("partition", "offset")).union(tables[2].select("partition", "offset"))
    new = records.join(known, ["partition", "offset"], "left_anti")

    place = ("partition", "offset", "timestamp", "value")
    decoded = decode_json(new, ", ".join(f"{c} string" for c in READING_COLUMNS), keep=place)
    ts = F.when(F.col("ts").rlike(LOCAL_TIME), F.col("ts").try_cast("timestamp"))
    reason = F.when(~is_json_object("value"), "not a JSON object").when(ts.isNull(), "no event time").when(F.col("device").isNull(), "no device")
    typed = {"ts": ts, "device": F.col("device")} | {c: parse_decimal(c) for c in SENSOR_NUMBERS} | {c: parse_flag(c) for c in SENSOR_FLAGS}
    checked = decoded.select(
        "partition", "offset", "timestamp", F.monotonically_increasing_id().alias("row"), F.sha2("value", 256).alias("digest"),
        *[typed[c].alias(c) for c in READING_COLUMNS], reason.alias("reason"), F.when(reason.isNotNull(), F.col("value")).alias("value"),
    )
    checked = cut_lineage(checked)

    usable = checked.where(F.col("reason").isNull())
    first = usable.groupBy("digest").agg(F.min(F.struct("timestamp", "partition", "offset", "row", *READING_COLUMNS)).alias("first"))
    kept = cut_lineage(first.join(archive.select("digest"), "digest", "left_anti").select("first.*", "digest"))
    repeats = usable.join(kept.select("row"), "row", "left_anti")
    kept.select("partition", "offset", *READING_COLUMNS, "digest").write.mode("append").parquet(f"{folder}/archive")
    repeats.select("partition", "offset").write.mode("append").parquet(f"{folder}/repeats")
    checked.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason").write.mode("append").parquet(f"{folder}/quarantine")
    return _stored(spark, f"{folder}/archive", ARCHIVE).drop("digest")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that earlier runs have written; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
