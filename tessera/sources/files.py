"""CSV and Parquet sources and sinks.

CSV follows RFC 4180: fields holding commas, quotes or line breaks are quoted
and inner quotes doubled. Spark's defaults differ (backslash escapes, trimmed
white space on write), so both directions set their options explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

# RFC 4180 quoting, shared by reader and writer; white space is data.
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field and an empty string as a quoted empty field ("").
CSV_WRITE_OPTIONS = dict(_CSV_COMMON, nullValue="", emptyValue='""', quoteAll="false")
# On read, an empty field is null and "" is the empty string: the reader's null
# marker is set to a character that never appears in text, so that only truly
# empty fields map to null.
CSV_OPTIONS = dict(_CSV_COMMON, nullValue="\u0000", emptyValue="")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    infer: bool = False,
    options: dict[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read headered CSV.

    With no schema and ``infer=False`` every column is text, as the header names it.
    ``infer=True`` samples the values for types (an extra pass over the data) and
    widens 32-bit integers to bigint. A declared ``schema`` avoids both.
    ``multi_line`` lets quoted fields span lines; it makes each file one task,
    so it is for text-heavy tables such as the catalog, not for large exports.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if infer and schema is None:
        df = widen_integers(df)
    return df


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast every int column to bigint, so ids and epochs never overflow."""
    return df.select(
        *[F.col(f.name).cast(LongType()).alias(f.name) if isinstance(f.dataType, IntegerType) else F.col(f.name) for f in df.schema.fields]
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", options: dict[str, str] | None = None) -> str:
    """Write headered RFC 4180 CSV into the folder ``path`` (one file per partition)."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).options(**(options or {})).csv(path)
    return path


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read Parquet; filters and column selections reach the scan."""
    paths = [path] if isinstance(path, str) else path
    return spark.read.parquet(*paths)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    """Write a Parquet folder; ``mode="overwrite"`` replaces an earlier copy at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    schema: str | None = None,
    mode: str = "errorifexists",
    multi_line: bool = False,
) -> DataFrame:
    """Convert a headered CSV to a Parquet folder with typed columns and read the copy back.

    Types come from ``schema`` or, without one, are inferred from the values.
    Later jobs read the Parquet copy: columnar, typed, and with pushdown. An
    existing folder at ``parquet_path`` is an error unless the caller passes
    ``mode="overwrite"`` to replace it.
    """
    typed = read_csv(spark, csv_path, schema=schema, infer=schema is None, multi_line=multi_line)
    write_parquet(typed, parquet_path, mode=mode)
    return read_parquet(spark, parquet_path)
