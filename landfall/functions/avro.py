"""Column functions that decode and encode bare Avro datums.

Spark's own ``from_avro``/``to_avro`` need the spark-avro module, which is
not always on the classpath.  These functions do the same job with an
Arrow-batched UDF around the small codec in ``avro_codec``: the payload column
travels to Python in Arrow record batches and the result comes back as one
Arrow array, so there is no per-row serialization between the JVM and Python.

The UDFs are marked non-deterministic on purpose: it stops Catalyst from
copying the (expensive) decode into both a filter and a projection when a
query filters on the decoded record.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from landfall.functions import avro_codec
from landfall.functions.avro_codec import SchemaError, parse_schema
from landfall.functions.memory import in_slices

AUDIT_FIELD = "auditcolumn"


def spark_type(node) -> T.DataType:
    """Spark type that a decoded Avro node lands as (Spark's Avro mapping)."""
    kind = node["type"]
    logical = node.get("logical")
    if kind == "null":
        return T.StringType()
    if kind == "boolean":
        return T.BooleanType()
    if kind == "int":
        return T.DateType() if logical == "date" else T.IntegerType()
    if kind == "long":
        if logical in ("timestamp-micros", "timestamp-millis"):
            return T.TimestampType()
        if logical in ("local-timestamp-micros", "local-timestamp-millis"):
            return T.TimestampNTZType()
        return T.LongType()
    if kind == "float":
        return T.FloatType()
    if kind == "double":
        return T.DoubleType()
    if kind in ("bytes", "fixed"):
        if logical == "decimal":
            if node["precision"] > 38:
                raise SchemaError(f"a decimal of {node['precision']} digits is too long for a column")
            return T.DecimalType(node["precision"], node["scale"])
        return T.BinaryType()
    if kind in ("string", "enum"):
        return T.StringType()
    if kind == "record":
        return T.StructType(
            [T.StructField(name, spark_type(child), True) for name, child in node["fields"]]
        )
    if kind == "array":
        return T.ArrayType(spark_type(node["items"]), True)
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(node["values"]), True)
    if kind == "union":
        simple = avro_codec.nullable_branch(node)
        if simple is not None:
            return spark_type(simple[1])
        widened = avro_codec._widened_union(node)
        if widened == "long":
            return T.LongType()
        if widened == "double":
            return T.DoubleType()
        others = [b for b in node["branches"] if b["type"] != "null"]
        if len(others) == 1:
            return spark_type(others[0])
        return T.StructType(
            [T.StructField(f"member{i}", spark_type(b), True) for i, b in enumerate(others)]
        )
    raise SchemaError(f"unsupported type {kind!r}")


def record_schema(schema_json: str):
    """Parse a schema whose top level must be a record; return (node, StructType)."""
    node = parse_schema(schema_json)
    if node["type"] != "record":
        raise SchemaError("top level of the schema is not a record")
    return node, spark_type(node)


def audit_field(struct_type: T.StructType) -> str | None:
    """Name, in its own spelling, of the field called AUDITCOLUMN in any case."""
    for field in struct_type.fields:
        if field.name.lower() == AUDIT_FIELD:
            return field.name
    return None


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _canonical(schema_json: str) -> str:
    # Normalise once on the driver so every task caches on the same key.
    return json.dumps(json.loads(schema_json), sort_keys=True)


def _converted(rows: list, arrow_type: pa.DataType) -> pa.Array:
    """Decoded rows as Arrow; a row with a value outside its type's range becomes null alone."""
    unfit = (pa.ArrowException, ArithmeticError, ValueError)
    try:
        return pa.array(rows, type=arrow_type)
    except unfit:
        kept = []
        for row in rows:
            try:
                pa.array([row], type=arrow_type)
            except unfit:
                row = None
            kept.append(row)
        return pa.array(kept, type=arrow_type)


def _checker(schema_json: str):
    """A function that tells which payloads of a list ``decode_avro`` can turn into rows.

    Values of a logical type may decode and still not fit it, so such schemas are
    decoded in full; for the others, walking the datum is enough.
    """
    if "logicalType" not in schema_json:
        reader = avro_codec.reader_for(schema_json, validate=True)
        return lambda values: [v is not None and avro_codec.decode(reader, v) is not None for v in values]
    reader, arrow_type = avro_codec.reader_for(schema_json), to_arrow_type(record_schema(schema_json)[1])
    return lambda values: _converted([avro_codec.decode(reader, v) for v in values], arrow_type).is_valid().to_pylist()


def decode_avro(payload: Column | str, schema_json: str) -> Column:
    """Decode a binary column of bare Avro datums into a struct column.

    The struct has the record's fields in schema order with their Spark
    types.  It is null where the payload is null or does not decode.
    """
    node, rtype = record_schema(schema_json)
    text = _canonical(schema_json)
    arrow_type = to_arrow_type(rtype)

    def decode_batch(values: pa.Array) -> pa.Array:
        reader = avro_codec.reader_for(text)
        rows = [avro_codec.decode(reader, v) for v in values.to_pylist()]
        return _converted(rows, arrow_type)

    def decode_slices(values: pa.Array) -> pa.Array:
        return in_slices(decode_batch, values)

    fn = F.arrow_udf(decode_slices, rtype).asNondeterministic()
    return fn(_col(payload))


def avro_decodes(payload: Column | str, schema_json: str) -> Column:
    """Boolean column: does each payload decode as one datum of the schema?"""
    record_schema(schema_json)
    text = _canonical(schema_json)

    def check_batch(values: pa.Array) -> pa.Array:
        fits = _checker(text)
        return in_slices(lambda part: pa.array(fits(part.to_pylist()), type=pa.bool_()), values)

    fn = F.arrow_udf(check_batch, T.BooleanType()).asNondeterministic()
    return fn(_col(payload))


def avro_decodes_by_topic(topic: Column | str, payload: Column | str, schemas: dict[str, str]) -> Column:
    """Boolean column: does each payload decode under its topic's schema?

    ``schemas`` maps topic to schema text; it is one entry per topic, so it is
    small metadata shipped with the function.  Topics without a usable record
    schema give null.
    """
    usable = {}
    for name, text in schemas.items():
        try:
            record_schema(text)
        except SchemaError:
            continue
        usable[name] = _canonical(text)

    def check_slice(topics: pa.Array, values: pa.Array) -> pa.Array:
        rows: dict[str, list[int]] = {}
        for i, t in enumerate(topics.to_pylist()):
            if t in usable:
                rows.setdefault(t, []).append(i)
        payloads, out = values.to_pylist(), [None] * len(values)
        for t, places in rows.items():
            for i, fits in zip(places, _checker(usable[t])([payloads[i] for i in places])):
                out[i] = fits
        return pa.array(out, type=pa.bool_())

    def check_batch(topics: pa.Array, values: pa.Array) -> pa.Array:
        return in_slices(check_slice, topics, values)

    fn = F.arrow_udf(check_batch, T.BooleanType()).asNondeterministic()
    return fn(_col(topic), _col(payload))


def encode_avro(record: Column | str, schema_json: str) -> Column:
    """Encode a struct column (fields named as in the schema) as bare Avro datums.

    A null struct gives a null payload.  Strings meet ``["null","string"]``
    unions as branch 1 and null values as branch 0.
    """
    record_schema(schema_json)
    text = _canonical(schema_json)

    def encode_batch(rows: pa.Array) -> pa.Array:
        writer = avro_codec.writer_for(text)
        return pa.array(
            [None if r is None else avro_codec.encode(writer, r) for r in rows.to_pylist()],
            type=pa.binary(),
        )

    fn = F.arrow_udf(encode_batch, T.BinaryType()).asNondeterministic()
    return fn(_col(record))


def encode_rows(df: DataFrame, schema_json: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every row of ``df`` (columns named as the schema's fields) as a payload.

    Returns ``keep`` columns and ``value``.  Runs as one ``mapInArrow`` stage,
    which also works when the columns are computed with higher-order
    functions (those cannot feed a scalar Python UDF directly).
    """
    _, rtype = record_schema(schema_json)
    text = _canonical(schema_json)
    fields = rtype.fieldNames()
    kept = [df.schema[k] for k in keep]
    out_type = T.StructType(kept + [T.StructField("value", T.BinaryType())])
    arrow_out = to_arrow_type(out_type)

    def encode_batches(batches):
        writer = avro_codec.writer_for(text)
        for batch in batches:
            rows = batch.select(fields).to_pylist()
            values = pa.array([avro_codec.encode(writer, r) for r in rows], type=pa.binary())
            cols = [batch.column(k) for k in keep] + [values]
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(list(arrow_out)))

    return df.select(*keep, *fields).mapInArrow(encode_batches, out_type)
