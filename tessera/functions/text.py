"""Typing of values that arrive as text.

Sensor values, ids and epochs often arrive as strings, some of them dirty
(``nan``, ``err``, blanks, leading spaces). These helpers are plain column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, with an optional exponent,
# surrounded by any white space. Rejects nan, inf, hex and Java suffixes like 1d.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INFINITY = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed around values: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_space(c: str | Column) -> Column:
    """Remove surrounding white space of every kind (blanks, tabs, line breaks)."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def parse_decimal(c: str | Column) -> Column:
    """Text to double when it is a finite decimal number after trimming, else null."""
    text = _col(c).cast("string")
    # The pattern admits only decimal text; the cast itself ignores surrounding white space.
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(INFINITY), value)


def parse_flag(c: str | Column) -> Column:
    """Text to boolean when it reads true or false in any case after trimming, else null."""
    text = F.lower(trim_space(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def parse_long(c: str | Column) -> Column:
    """Text to bigint, null when it does not parse (the lenient form of an id cast)."""
    return trim_space(c).try_cast("bigint")


def strict(parsed: Column, raw: str | Column, name: str) -> Column:
    """Fail the query when a present value does not parse, naming the column.

    ``parsed`` is the lenient parse of ``raw``; a null parse of a non-null raw
    value raises an error carrying the column name and the offending text.
    """
    raw = _col(raw)
    message = F.concat(F.lit(f"column {name}: cannot parse value '"), raw.cast("string"), F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that it neither poisons a mean nor counts as a value."""
    col = _col(c)
    return F.when(~F.isnan(col), col)
