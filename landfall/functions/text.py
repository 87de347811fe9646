"""Parsing rules for text fields: numbers, y-M-d dates, name keys, local times.

Everything here is a Spark column expression except ``name_key``, which
needs Unicode normalization (NFC) that Spark SQL does not offer; it runs as
an Arrow-batched UDF over the one column it needs.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits, then optionally a dot and more digits.
NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer: optional sign and digits.
INTEGER = r"^[+-]?[0-9]+\z"
# A y-M-d date with a four-digit year and one- or two-digit month and day.
YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def is_number(col: Column) -> Column:
    return F.coalesce(col.rlike(NUMBER), F.lit(False))


def as_double(col: Column) -> Column:
    """The value as a double when it is a number, else null."""
    return F.when(col.rlike(NUMBER), col.try_cast("double"))


def as_bigint(col: Column) -> Column:
    """The value as a bigint when it is an integer that fits, else null."""
    return F.when(col.rlike(INTEGER), col.try_cast("bigint"))


def as_date(col: Column) -> Column:
    """The value as a date when it is a real calendar date written y-M-d, else null."""
    return F.when(col.rlike(YMD), F.try_to_date(col, "yyyy-M-d"))


def ntz_micros(col: Column) -> Column:
    """Microseconds since the epoch of a local timestamp read as UTC.

    Built from calendar parts, so it does not depend on the session time zone.
    """
    seconds = F.date_part(F.lit("SECOND"), col)
    return (
        F.unix_date(F.to_date(col)).cast("bigint") * 86_400_000_000
        + F.hour(col).cast("bigint") * 3_600_000_000
        + F.minute(col).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )


def _name_keys(names: pa.Array) -> pa.Array:
    out = []
    for name in names.to_pylist():
        if name is None:
            out.append(None)
            continue
        out.append(" ".join(unicodedata.normalize("NFC", name).split()).lower())
    return pa.array(out, type=pa.string())


# What Unicode calls White_Space.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trimmed(col: Column) -> Column:
    """The text without outer white space; null when nothing is left."""
    return F.nullif(F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", ""), F.lit(""))


def _composed(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def tidy_name(col: Column) -> Column:
    """NFC form, outer white space removed, each inner run as one space; letter case stays."""
    return F.arrow_udf(_composed, "string")(F.regexp_replace(trimmed(col), f"{WHITE_SPACE}+", " "))


def name_key(col: Column) -> Column:
    """NFC form, outer white space removed, inner runs collapsed, lower case."""
    return F.arrow_udf(_name_keys, "string")(col)
