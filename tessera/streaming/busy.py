"""Running count on a stream in which one key may send most of the rows.

The stateful count in :mod:`tessera.streaming.counter` sorts a key's rows of a micro-batch in one task. Here each
micro-batch is cut into ranges of (key, arrival order), so a busy key is spread over as many tasks as its rows
fill; only totals per key are carried on to the next one.

A micro-batch that was cut short is run again with the same rows. Its messages and its totals are therefore each
written to a new folder first, which gets its final name once complete. A name that is taken means that an earlier
run got that far, and the new copy is dropped. This needs a file system that renames folders in one step, as HDFS does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.sequence import count_ranges, in_ranges
from tessera.session import scratch_dir
from tessera.sources.topics import Topic, publish, unnumbered_records
from tessera.streaming.sinks import launch

#: Micro-batches after which the totals of all keys are written again, not only those that changed.
FULL_EVERY = 50


def publish_running_count(
    sdf: DataFrame,
    key: str,
    order_by: list[str],
    name: str,
    value: Column,
    target: Topic,
    checkpoint: str,
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Add ``name``, the number of rows of its ``key`` so far, to every row of a stream, and publish ``value`` of each.

    ``order_by`` must be a total order within a micro-batch. A null key is one group. A file topic gets each message
    once and must be filled by this job alone; Kafka gets each at least once, with the same count.
    """
    store = f"{checkpoint.rstrip('/')}-totals"

    def count(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        cut = scratch_dir(spark, "busy-ranges")
        # Cutting the ranges reads the rows twice, so they are written before.
        batch.write.parquet(f"{cut}/rows")
        rows = spark.read.schema(_ddl(batch)).parquet(f"{cut}/rows")
        in_ranges(rows, key, order_by).write.option("maxRecordsPerFile", 0).parquet(f"{cut}/ranges")
        ranges = spark.read.schema(f"{_ddl(batch)}, __range int").parquet(f"{cut}/ranges")
        before = _totals(spark, store, number, key, batch)
        messages = count_ranges(ranges, key, name, before).select(value.alias("value"))
        if target.is_kafka:
            publish(messages, target)
        else:
            _write_once(unnumbered_records(messages, target, F.col("value")), target.path, f"batch-{number}")
        rows = ranges.groupBy(key).agg(F.count("*").alias("total"))
        sums = before.unionByName(rows).groupBy(key).agg(F.sum("total").alias("total"))
        if number % FULL_EVERY:
            changed = rows.select(F.col(key).alias("__key"))
            sums = sums.join(changed, F.col(key).eqNullSafe(F.col("__key")), "left_semi")
        _write_once(sums, store, f"batch-{number}")
        _files(spark, cut).delete(_path(spark, cut), True)  # made above

    return launch(sdf.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint), sdf.sparkSession, trigger)


def _totals(spark: SparkSession, store: str, number: int, key: str, like: DataFrame) -> DataFrame:
    """Rows per key in all micro-batches before this one."""
    schema = f"{_ddl(like.select(key))}, total bigint"
    if number == 0:
        return spark.createDataFrame([], schema)
    full = (number - 1) // FULL_EVERY * FULL_EVERY
    stored = spark.read.schema(schema).parquet(*[f"{store}/batch-{n}" for n in range(full, number)])
    return stored.groupBy(key).agg(F.max("total").alias("total"))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def _write_once(df: DataFrame, folder: str, name: str) -> None:
    """Write a table to ``folder/name`` as a whole, unless it is there."""
    spark, attempt = df.sparkSession, f"{folder}/_attempts/{uuid.uuid4().hex}"
    files, final = _files(spark, folder), _path(spark, f"{folder}/{name}")
    if files.exists(final):
        return
    df.write.parquet(attempt)
    if not files.rename(_path(spark, attempt), final):
        raise OSError(f"cannot rename {attempt} to {folder}/{name}")


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
