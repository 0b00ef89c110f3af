"""Calendar and clock expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import parse_decimal, trim_space

SECONDS_PER_DAY = 86400
# Timestamps count microseconds in 64 bits.
MAX_SECONDS = (1 << 63) // 1_000_000
# ISO-8601 local time with microseconds and no zone, as the telemetry producer writes it.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_year(seconds: str | Column) -> Column:
    """UTC calendar year of an epoch-seconds value, as bigint; null if no date can hold it.

    Computed from the day number, so it is the same whatever the session zone.
    """
    days = F.floor(_col(seconds) / SECONDS_PER_DAY).try_cast("int")
    return F.year(F.date_from_unix_date(days)).cast("bigint")


def millis_to_timestamp(millis: str | Column) -> Column:
    """Epoch milliseconds to a timestamp instant; null if out of range."""
    return F.timestamp_micros(F.try_multiply(_col(millis).try_cast("bigint"), F.lit(1000).cast("bigint")))


def seconds_to_timestamp(seconds: str | Column) -> Column:
    """Fractional epoch seconds to a timestamp instant, to the microsecond; null if out of range."""
    return F.timestamp_micros(F.round(_col(seconds).cast("double") * 1_000_000).try_cast("bigint"))


def text_to_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds written as a decimal number to a timestamp, cut to the microsecond; null if no date can hold it."""
    exact = trim_space(seconds).try_cast("decimal(38,18)")
    return F.when(parse_decimal(seconds).isNotNull() & (F.abs(exact) < MAX_SECONDS), exact.cast("timestamp"))


def stamp_iso(ts: str | Column) -> Column:
    """Timestamp as ISO-8601 text with microseconds and no zone, written in UTC."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz")), ISO_MICROS)


def stamp_millis(ts: str | Column) -> Column:
    """Timestamp as epoch milliseconds."""
    return F.unix_millis(_col(ts))
