"""Message topics: Kafka, or a folder of Parquet files with the same record layout.

Both kinds deliver the columns a Kafka source gives (key, value, topic,
partition, offset, timestamp, timestampType), so every job runs unchanged on
either. Kafka needs the ``spark-sql-kafka-0-10`` package matching the
installed Spark and Scala versions on the classpath. A file topic is what
tests, backfills and replays use where no broker is at hand: its files are
read in modification order, one or more per micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.schemas import TOPIC_RECORD
from tessera.streaming.sinks import launch

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
KAFKA_PACKAGE_HINT = (
    "Kafka topics need the spark-sql-kafka-0-10 package for this Spark and Scala version "
    "on the classpath (for example via spark.jars.packages)"
)


def _kafka(load):
    """Run a Kafka reader or writer step, turning a missing connector into a clear error."""
    try:
        return load()
    except Exception as err:
        if "kafka" in str(err).lower() and ("data source" in str(err).lower() or "DATA_SOURCE_NOT_FOUND" in str(err)):
            raise RuntimeError(KAFKA_PACKAGE_HINT) from err
        raise


@dataclass(frozen=True)
class Topic:
    """A named topic on a Kafka cluster (``servers``) or in a folder (``path``).

    ``group`` names the Kafka consumer group of its readers.
    """

    name: str
    servers: str | None = None
    path: str | None = None
    group: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.servers is None) == (self.path is None):
            raise ValueError("a topic needs exactly one of servers or path")

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None


def _kafka_options(topic: Topic) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": topic.servers or "", "subscribe": topic.name}
    if topic.group:
        opts["kafka.group.id"] = topic.group
    opts.update(topic.options)
    return opts


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    marker_path: str | None = None,
) -> DataFrame:
    """Subscribe to a topic as a stream of records.

    ``starting`` is ``earliest`` or ``latest``; it applies to the first start only,
    later starts resume from the checkpoint. ``max_per_trigger`` bounds a
    micro-batch (offsets for Kafka, files for a file topic), which bounds the
    state work per key in each batch; by default a batch takes all there is.

    A file topic read from ``latest`` needs ``marker_path`` (keep it beside the
    query's checkpoint): the files present at the first start are listed there
    and stay skipped on every restart.
    """
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**_kafka_options(topic)).option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return _kafka(reader.load)
    reader = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    if starting == "earliest":
        return _stored(reader.parquet(topic.path)).select(*RECORD_COLUMNS)
    if not marker_path:
        raise ValueError("reading a file topic from its latest records needs marker_path")
    records = _stored(reader.parquet(topic.path)).select(*RECORD_COLUMNS, "file_path")
    return records.join(_files_at_start(spark, topic, marker_path), "file_path", "left_anti").select(*RECORD_COLUMNS)


def read_topic_table(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every record currently in a topic, as a table."""
    if topic.is_kafka:
        reader = spark.read.format("kafka").options(**_kafka_options(topic)).option("startingOffsets", "earliest")
        return _kafka(reader.load)
    reader = spark.read.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
    return reader.parquet(topic.path).transform(_stored).select(*RECORD_COLUMNS)


def _stored(records: DataFrame) -> DataFrame:
    """The records of a file topic with their files.

    A stream cannot number what it publishes. Its records' offsets follow from the start of their micro-batch, in
    milliseconds since 2020, and their place in the file, so within a partition they rise with gaps, and each
    reader sees the same ones.
    """
    since = F.unix_millis("timestamp") - F.lit(1577836800000)
    offset = F.coalesce("offset", since * F.lit(1 << 24) + F.col("_metadata.row_index"))
    return records.select(*[offset.alias(c) if c == "offset" else F.col(c) for c in RECORD_COLUMNS], F.col("_metadata.file_path").alias("file_path"))


def _files_at_start(spark: SparkSession, topic: Topic, marker_path: str) -> DataFrame:
    """The files that a file topic held when ``marker_path`` was first asked for."""
    try:
        return spark.read.parquet(marker_path)
    except AnalysisException:  # the first start
        reader = spark.read.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
        files = reader.parquet(topic.path).select("_metadata.file_path").distinct()
        # An attempt that was cut short may have left the folder without a complete list.
        files.write.mode("append").parquet(marker_path)
        return spark.read.parquet(marker_path)


def _record_columns(
    df: DataFrame,
    topic: Topic,
    value: Column,
    partition: Column | None,
    offset: Column | None,
    timestamp: Column | None,
) -> DataFrame:
    local_index = F.monotonically_increasing_id() - F.spark_partition_id().cast("bigint") * F.lit(1 << 33)
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        (partition if partition is not None else F.spark_partition_id()).cast("int").alias("partition"),
        (offset if offset is not None else local_index).cast("bigint").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(
    df: DataFrame,
    topic: Topic,
    value: str | Column = "value",
    partition: Column | None = None,
    offset: Column | None = None,
    timestamp: Column | None = None,
) -> None:
    """Publish each row's ``value`` (text or bytes) as one unkeyed message.

    To Kafka the broker assigns partition, offset and append time. A file topic
    takes them from the given columns, or else uses the Spark partition, the
    offsets after those that it already holds, and the write time.
    """
    v = F.col(value) if isinstance(value, str) else value
    if topic.is_kafka:
        writer = df.select(v.cast("binary").alias("value")).write.format("kafka").options(
            **{"kafka.bootstrap.servers": topic.servers or "", "topic": topic.name}
        ).options(**topic.options)
        _kafka(writer.save)
        return
    records = _record_columns(df, topic, v, partition, offset, timestamp)
    if offset is None:
        records = _continue_offsets(records, topic)
    records.write.mode("append").parquet(topic.path)


def _continue_offsets(records: DataFrame, topic: Topic) -> DataFrame:
    """Shift each partition's new offsets behind those that a file topic already holds."""
    try:
        ends = read_topic_table(records.sparkSession, topic).groupBy("partition").agg((F.max("offset") + 1).alias("__next"))
    except AnalysisException:  # the topic has no records yet
        return records
    moved = F.col("offset") + F.coalesce("__next", F.lit(0))
    return records.join(ends, "partition", "left").withColumn("offset", moved).select(*RECORD_COLUMNS)


def unnumbered_records(df: DataFrame, topic: Topic, value: Column, offset: Column | None = None) -> DataFrame:
    """Records of a file topic whose offsets follow from their micro-batch when they are read, unless given."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic.name).alias("topic"),
        (F.spark_partition_id() if offset is None else F.lit(0)).alias("partition"),
        (F.lit(None) if offset is None else offset).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_stream(
    sdf: DataFrame,
    topic: Topic,
    checkpoint: str,
    value: str | Column = "value",
    trigger: dict[str, object] | None = None,
    output_mode: str = "append",
    partitions: int | None = None,
    offset: Column | None = None,
) -> StreamingQuery:
    """Publish a stream's ``value`` column as unkeyed messages; the checkpoint makes restarts resume.

    The Kafka sink delivers at least once. The file-topic sink is exactly once:
    its commit log is the list of files readers see. Its records have the partition of their task and get their
    offsets when they are read (see :func:`_stored`); or they are all in partition 0 with the given ``offset``.
    """
    v = F.col(value) if isinstance(value, str) else value
    if topic.is_kafka:
        writer = sdf.select(v.cast("binary").alias("value")).writeStream.format("kafka").options(
            **{"kafka.bootstrap.servers": topic.servers or "", "topic": topic.name}
        ).options(**topic.options)
    else:
        records = unnumbered_records(sdf, topic, v, offset)
        writer = records.writeStream.format("parquet").option("path", topic.path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode(output_mode)
    return launch(writer, sdf.sparkSession, trigger, partitions, _kafka if topic.is_kafka else None)
