"""The JSON record format of the log.

A record's value is one JSON object holding every column of the source row in
table order.  Null fields are left out at every level, non-ASCII text stays
unescaped, decimals keep their scale, doubles use Java's shortest round-trip
form (``1.0E7`` outside [1e-3, 1e7)), NaN and infinities become the strings
``"NaN"`` and ``"Infinity"``, binary becomes base64, dates ``yyyy-MM-dd`` and
timestamps UTC ``yyyy-MM-ddTHH:mm:ss.SSSZ``, cut to milliseconds.  These are
Spark's own JSON writer rules, so encoding stays inside generated JVM code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Writer options: UTC timestamps with millisecond precision whatever the
# session time zone is.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}

# Reader options: timestamps without an explicit zone are taken as UTC.
JSON_READ_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE"}

# The columns of a feed row, in table order, as carried by a delivery record
# (the feed's file_id is bookkeeping of the source and is not delivered).
FEED_COLUMNS = [
    ("record_id", "bigint"),
    ("account_id", "bigint"),
    ("op", "string"),
    ("amount", "decimal(18,2)"),
    ("score", "double"),
    ("is_test", "boolean"),
    ("created_at", "timestamp"),
    ("event_date", "date"),
    ("note", "string"),
    ("tags", "array<string>"),
    ("attrs", "struct<channel:string,region:string,retries:int>"),
    ("blob", "binary"),
]
FEED_RECORD_SCHEMA = ", ".join(f"{name} {ddl}" for name, ddl in FEED_COLUMNS)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def encode_columns(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """One JSON object per row holding all columns of ``df`` but ``exclude``."""
    skip = set(exclude)
    cols = [_quoted(c).alias(c) for c in df.columns if c not in skip]
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)


def decode_value(value: Column | str, schema: str = FEED_RECORD_SCHEMA) -> Column:
    """Parse a record value against ``schema``.

    Field names match exactly, missing fields are null and extra ones ignored.
    Anything that is not a JSON object (null, plain text, empty, cut short)
    gives a struct whose fields are all null.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.from_json(value, schema, JSON_READ_OPTIONS)


def is_json_object(value: Column | str) -> Column:
    """True when the text is one whole JSON object, with nothing but white space around it.

    Spark's parser stops at the end of the first value.  Within an array only
    ``]`` or a comma may follow it and within an object only ``}`` or a new
    field, so a text that parses in both places has nothing behind it.
    """
    value = F.col(value) if isinstance(value, str) else value
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "bad"}
    in_array = F.size(F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", strict)) == 1
    in_object = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "v string, bad string", strict)["bad"].isNull()
    return F.coalesce(value.rlike(r"^\s*\{") & in_array & in_object, F.lit(False))


def is_feed_record(value: Column | str) -> Column:
    """True when the value is a whole JSON object with an integer ``record_id``.

    Such values are the ones a delivery job writes; everything else in a
    delivery topic (heartbeats, plain text, cut documents) is foreign.
    """
    value = F.col(value) if isinstance(value, str) else value
    rid = F.from_json(value, "record_id bigint", JSON_READ_OPTIONS).getField("record_id")
    return is_json_object(value) & F.coalesce(rid.isNotNull(), F.lit(False))


def value_bytes(value: Column | str) -> Column:
    """Size of a record value in UTF-8 bytes."""
    value = F.col(value) if isinstance(value, str) else value
    return F.octet_length(value).cast("bigint")
