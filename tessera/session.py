"""Session helpers: UTC time zone, shared scratch folders and a default builder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "tessera", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session set up for these jobs.

    The session runs in UTC, keeps adaptive execution on (runtime re-planning of
    joins, skew splits and partition coalescing) and leaves ANSI mode on; every
    parse of untrusted text goes through ``try_cast`` or an explicit guard.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar years and ISO stamps depend on it."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL statement over ``tables``, which stay registered as temporary views under their names."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(statement)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and intermediate tables live under it, so
    that they survive the loss of any executor. Where the setting is missing, a
    folder in the session's warehouse is registered, which executors share too.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job; Spark creates it on the first write."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and continue from the copy.

    Later stages read the copy instead of recomputing its lineage, and a lost
    executor costs only the tasks that read it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and continue from that table.

    Like :func:`cut_lineage`, but compressed, and later readers fetch only the
    columns they use. Each partition fills one file. The table stays in place, since the result is read lazily.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", 0).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
