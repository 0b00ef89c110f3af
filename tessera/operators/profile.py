"""Table profiles and row counts.

A profile is one aggregate pass per table: the row count and every column's
non-null count in a single ``agg``, then unpivoted to one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, type, non_null, rows.

    ``type`` is the Spark SQL type name; NaN counts as a value, not as null.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("type"),
            F.col(f"__nn_{i}").alias("non_null"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "__rows").select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.type").alias("type"),
        F.col("e.non_null").cast("bigint").alias("non_null"),
        F.col("__rows").cast("bigint").alias("rows"),
    )


def profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one after the other."""
    return reduce(DataFrame.unionAll, [profile(df, name) for name, df in tables.items()])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and its number of rows, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)
