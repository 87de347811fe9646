"""Decoded records: expand payloads into columns, render them as text, stamp them.

These are column expressions over DataFrames, so the same code serves a
batch read of a topic and a Structured Streaming query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.avro import audit_field, avro_decodes, decode_avro, record_schema

RECORD = "__record"


def decode_records(df: DataFrame, schema_json: str, payload: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per payload that decodes: ``keep`` columns, then the record's fields.

    Payloads that are null or do not decode are dropped here; see
    ``quarantine_rows`` for the other side of the split.
    """
    decoded = with_record(df, schema_json, payload)
    fields = record_schema(schema_json)[1].fieldNames()
    return decoded.where(F.col(RECORD).isNotNull()).select(
        *keep, *[F.col(RECORD).getField(name).alias(name) for name in fields]
    )


def with_record(df: DataFrame, schema_json: str, payload: str = "value") -> DataFrame:
    """Add the decoded record as a struct column (null where it does not decode)."""
    return df.withColumn(RECORD, decode_avro(F.col(payload), schema_json))


def quarantine_reason(payload: str = "value") -> Column:
    """Why a payload did not decode: null, empty or malformed."""
    value = F.col(payload)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.octet_length(value) == 0, F.lit("empty"))
        .otherwise(F.lit("malformed"))
    )


def quarantine_rows(messages: DataFrame, schema_json: str, payload: str = "value") -> DataFrame:
    """Messages whose payload does not decode, with the reason and the raw value.

    Uses the validating reader, which walks each datum without building values.
    """
    ok = avro_decodes(F.col(payload), schema_json)
    return messages.where(~ok).select(
        "topic",
        "partition",
        "offset",
        quarantine_reason(payload).alias("reason"),
        F.octet_length(payload).cast("int").alias("n_bytes"),
        F.col(payload).alias("value"),
    )


def stringify(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Render every column as text with null as "" (audit and ``keep`` columns stay).

    Values take Spark's standard cast to string; nested values become JSON and
    binary values base64.  Nothing is trimmed.
    """
    audit = audit_field(df.schema)
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name == audit or name in keep:
            cols.append(F.col(name))
            continue
        cols.append(F.coalesce(_as_text(F.col(name), field.dataType), F.lit("")).alias(name))
    return df.select(*cols)


def _as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.BinaryType):
        return F.base64(col)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(col)
    return col.cast("string")


def stamp_audit(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Overwrite the field named AUDITCOLUMN (any case) with the processing time.

    The value is epoch milliseconds, one value for a whole batch or micro-batch
    (``current_timestamp`` is fixed per query execution).  The field keeps its
    name and position; a frame without it is returned unchanged.
    """
    audit = audit_field(df.schema)
    if audit is None:
        return df
    stamp = clock if clock is not None else F.unix_millis(F.current_timestamp())
    return df.select(*[stamp.cast("bigint").alias(c) if c == audit else F.col(c) for c in df.columns])


def land_columns(df: DataFrame, typed: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded fields as they land: text (null as "") unless ``typed``, then stamped.

    ``keep`` columns (such as partition and offset) pass through unchanged.
    """
    return stamp_audit(df if typed else stringify(df, keep=keep))
