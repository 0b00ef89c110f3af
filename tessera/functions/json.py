"""JSON messages: strict object detection, decoding with three error policies, encoding.

Spark's JSON reader is lenient by default (it accepts single quotes and NaN).
Messages here follow RFC 8259, so decoding turns those leniencies off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may stand around a JSON value.
JSON_SPACE = " \t\n\r"
# Reader options for RFC 8259 text; time fields without a zone are read as UTC.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "timeZone": "UTC",
}
# Writer options: keep null fields, write instants as ISO-8601 UTC text.
JSON_OUT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
_BAD_RECORD = "__json_error__"
# ISO-8601 date and time, with or without a fraction and a zone.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
ON_ERROR = ("null", "drop", "fail")
# A JSON object without nested values, escapes or long numbers, as most messages are. Possessive, so it never backtracks.
_PLAIN_TEXT = r'"[^"\\\x00-\x1F]{0,1000}+"'
_PLAIN_VALUE = rf"(?:{_PLAIN_TEXT}|-?+(?:0|[1-9][0-9]{{0,17}}+)(?:\.[0-9]{{1,30}}+)?+|true|false|null)"
_PLAIN_FIELD = rf"[ \t\n\r]*+{_PLAIN_TEXT}[ \t\n\r]*+:[ \t\n\r]*+{_PLAIN_VALUE}[ \t\n\r]*+"
PLAIN_OBJECT = rf"\A[ \t\n\r]*+\{{{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+\}}[ \t\n\r]*+\z"


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def is_json_object(c: str | Column) -> Column:
    """True when the text is one JSON object and nothing else; false for null, empty, truncated or other text.

    The text is read as the first element of a list that ends with its own digest, which it cannot contain. Text
    after the object breaks the list, adds an element or hides the digest. A plain object is known by its form, which
    takes a fraction of the time.
    """
    text = F.btrim(_text(c), F.lit(JSON_SPACE))
    mark = F.md5(text)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    parsed = F.coalesce(text.startswith("{") & (F.size(listed) == 2) & (F.get(listed, F.lit(1)) == mark), F.lit(False))
    return F.when(_text(c).rlike(PLAIN_OBJECT), True).otherwise(parsed)


def decode_json(
    df: DataFrame,
    schema: str,
    value: str = "value",
    keep: tuple[str, ...] | list[str] = (),
    on_error: str = "null",
) -> DataFrame:
    """Decode a text or binary message column to the columns of ``schema``.

    on_error:
      * ``null``: every message gives a row; text that is not a JSON object gives
        nulls, and a field of the wrong type is null while the others keep their values.
      * ``drop``: as ``null``, but messages that are not JSON objects give no row.
      * ``fail``: the query fails on a message that is not a JSON object or holds a
        field of the wrong type; missing and extra fields are fine.

    ``keep`` names input columns carried through ahead of the decoded ones
    (for example ``partition`` and ``offset``, which fix the arrival order).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    text = _text(value)
    fields = df.select(F.from_json(F.lit(None).cast("string"), schema).alias("m")).schema["m"].dataType.fields
    # Texts and times are read as variants, which know whether the message has a string there.
    spoken = [f.name for f in fields if f.dataType.typeName() in ("string", "timestamp")]
    wire = ", ".join(f"`{f.name}` {'variant' if f.name in spoken else f.dataType.simpleString()}" for f in fields)
    options = dict(STRICT_JSON, columnNameOfCorruptRecord=_BAD_RECORD)
    parsed = df.select(*keep, text.alias("_text"), is_json_object(text).alias("_ok"), F.from_json(text, f"{wire}, {_BAD_RECORD} string", options).alias("_msg"))
    if on_error == "drop":
        parsed = parsed.where("_ok")
    out, wrong = [], F.col("_msg")[_BAD_RECORD].isNotNull()
    for f in fields:
        found = column = F.col("_msg")[f.name]
        if f.name in spoken:
            kind = F.schema_of_variant(found)
            column = F.when(kind == "STRING", found.cast("string"))
            if f.dataType.typeName() == "timestamp":
                column = F.when(column.rlike(ISO_TIME), column.try_cast("timestamp"))
            wrong = wrong | F.coalesce((kind != "VOID") & column.isNull(), F.lit(False))
        # Where only objects are left, there is no need to look again whether a message is one.
        out.append((column if on_error == "drop" else F.when(F.col("_ok"), column)).alias(f.name))
    if on_error == "fail":
        error = F.concat(F.lit("message is not a JSON object of the declared schema: "), F.coalesce("_text", F.lit("null")))
        checked = F.when(F.col("_ok") & ~wrong, F.struct(*out)).otherwise(F.raise_error(error))
        return parsed.select(*keep, checked.alias("_msg")).select(*keep, "_msg.*")
    return parsed.select(*keep, *out)


def encode_json(df: DataFrame, columns: list[str] | None = None, alias: str = "value") -> DataFrame:
    """One JSON object per row, keys in column order, null fields written as JSON null."""
    cols = columns or df.columns
    return df.select(to_json_object(cols).alias(alias))


def to_json_object(columns: list[str | Column]) -> Column:
    """Column expression of a JSON object of the given columns, nulls kept."""
    return F.to_json(F.struct(*columns), JSON_OUT)
