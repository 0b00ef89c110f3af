"""Large CSV files with line breaks in quoted fields, read by many tasks.

Whether a line break ends a record depends on all quotes before it, which is why such files are usually read
from the start by one task. Here every range of a file counts its quotes. The counts, added up in order, tell
each range whether it starts inside a quoted field, so each finds its records by itself, and only a record that
runs across the end of a range is put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.files import CSV_OPTIONS, read_csv

RANGE = ["file", "block"]


def read_quoted_csv(spark: SparkSession, path: str | list[str], schema: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Read headered RFC 4180 CSV, with the rows that ``read_csv(multi_line=True)`` gives, in ranges.

    Every column is text unless ``schema`` says otherwise. The size of a range is Spark's
    ``spark.sql.files.maxPartitionBytes``. Files in which no field has a line break are left to Spark's own reader.
    """
    lines = spark.read.options(**(options or {})).option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (quotes % 2).alias("odd"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy(*RANGE).agg(F.sum("odd").alias("odd_lines"))
    if not ranges.agg(F.max("odd_lines")).first()[0]:
        return read_csv(spark, path, schema=schema, options=options)
    starts = ranges.select(*RANGE, F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)).alias("before"))

    in_range = Window.partitionBy(*RANGE).orderBy("line")
    is_inside = (F.col("before") + F.sum("odd").over(in_range) - F.col("odd")) % 2 == 1
    told = lines.join(starts, RANGE).withColumn("record", F.when(~is_inside, F.col("line")))
    # Lines inside a field belong to the last record that began in their range, or else to one of a range before.
    told = told.withColumn("record", F.last("record", ignorenulls=True).over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_order = F.array_sort(F.collect_list(F.struct("line", "value")))
    records = told.groupBy(*RANGE, "record").agg(F.array_join(in_order.value, "\n").alias("text"), (F.sum("odd") % 2 == 1).alias("is_open"))
    is_part = F.col("record").isNull() | F.col("is_open")

    # At most two parts a range: the rest of a record, and the beginning of the next.
    parts = Window.partitionBy("file").orderBy("block", F.col("record").asc_nulls_first())
    joined = records.where(is_part).withColumn("whole", F.count("record").over(parts))
    pieces = F.array_sort(F.collect_list(F.struct("block", F.coalesce("record", F.lit(-1)).alias("record"), "text")))
    joined = joined.groupBy("file", "whole").agg(F.array_join(pieces.text, "\n").alias("text"), F.min("block").alias("block"), F.min("record").alias("record"))
    whole = records.where(~is_part).select("file", "block", "record", "text").unionByName(joined.select("file", "block", "record", "text"))

    header = read_csv(spark, path, options=dict(options or {}, multiLine="true")).schema
    columns = schema or ", ".join(f"`{name.replace('`', '``')}` string" for name in header.names)
    first = whole.groupBy("file").agg(F.min(F.struct("block", "record")).alias("first"))
    rows = whole.join(first, "file").where(F.struct("block", "record") != F.col("first"))
    text = F.regexp_replace("text", "\r$", "")
    return rows.where(text != "").select(F.from_csv(text, columns, CSV_OPTIONS).alias("row")).select("row.*")
