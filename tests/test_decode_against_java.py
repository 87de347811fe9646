"""Decoding every payload of the topic dump agrees with the Apache Avro Java reader.

The Java library ships with Spark; the test drives it through the session's
JVM on the driver, payload by payload, as an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from landfall.functions.avro import SchemaError, decode_avro, record_schema
from landfall.operators.instructions import latest_movements
from landfall.sources.tables import table_path

EPOCH = dt.datetime(1970, 1, 1)


def java_reader(spark, schema_text):
    jvm = spark._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_text)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    factory = jvm.org.apache.avro.io.DecoderFactory.get()

    def read(payload):
        if payload is None:
            return None
        try:
            record = reader.read(None, factory.binaryDecoder(bytearray(payload), None))
        except Exception:
            return None
        return json.loads(record.toString())

    return read


def comparable(value):
    if isinstance(value, dt.datetime):
        delta = value - EPOCH
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return value


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_every_payload_decodes_as_java_does(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    control = spark.read.parquet(table_path(folder, "control_messages"))
    schemas = {r["topic"]: r["schema"] for r in latest_movements(control).collect()}
    messages = spark.read.parquet(table_path(folder, "topic_messages"))
    checked = 0
    for topic in sorted(schemas):
        text = schemas[topic]
        try:
            record_schema(text)
        except SchemaError:
            continue
        rows = (
            messages.where(F.col("topic") == topic)
            .select("value", decode_avro(F.col("value"), text).alias("r"))
            .collect()
        )
        read = java_reader(spark, text)
        for row in rows:
            want = read(row["value"])
            got = row["r"]
            if want is None:
                assert got is None, (topic, bytes(row["value"] or b"")[:40])
                continue
            assert got is not None, (topic, bytes(row["value"])[:40])
            got = {k: comparable(v) for k, v in got.asDict().items()}
            assert got == want, topic
            checked += 1
    assert checked > 0
