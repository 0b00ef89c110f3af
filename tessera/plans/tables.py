"""Input tables of a data folder: one Parquet file or folder per table, named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.files import read_parquet

MOVIES = "movies"
RATINGS = "ratings"
READINGS = "readings"
TELEMETRY_EVENTS = "telemetry_events"
DEVICE_EVENTS = "device_events"
INPUT_TABLES = [MOVIES, RATINGS, READINGS, TELEMETRY_EVENTS, DEVICE_EVENTS]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))
