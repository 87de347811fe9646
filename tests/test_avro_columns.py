"""Every Avro type decodes through the Spark column function into its Spark type."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landfall.functions.avro import decode_avro, encode_avro


def one(avro_type):
    return json.dumps({"type": "record", "name": "r", "fields": [{"name": "x", "type": avro_type}]})


CASES = [
    ("int", "01", "int", -1),
    ("long", "80e8888743", "bigint", 9000000000),
    ("boolean", "01", "boolean", True),
    ("float", "0000c03f", "float", 1.5),
    ("double", "00000000d0126341", "double", 1.0e7),
    ("bytes", "046162", "binary", bytearray(b"ab")),
    ({"type": "fixed", "name": "f", "size": 2}, "6162", "binary", bytearray(b"ab")),
    ({"type": "enum", "name": "e", "symbols": ["M", "F"]}, "02", "string", "F"),
    ({"type": "array", "items": "string"}, "040261026200", "array<string>", ["a", "b"]),
    ({"type": "map", "values": "int"}, "02026b0200", "map<string,int>", {"k": 1}),
    ({"type": "record", "name": "inner", "fields": [{"name": "x", "type": "int"}]}, "02", "struct<x:int>", (1,)),
    ({"type": "int", "logicalType": "date"}, "96b402", "date", dt.date(2024, 1, 1)),
    ({"type": "long", "logicalType": "local-timestamp-micros"}, "80808982e2f58606", "timestamp_ntz",
     dt.datetime(2024, 1, 1)),
    ({"type": "long", "logicalType": "timestamp-micros"}, "80808982e2f58606", "timestamp", dt.datetime(2024, 1, 1)),
    ({"type": "bytes", "logicalType": "decimal", "precision": 6, "scale": 2}, "043039", "decimal(6,2)",
     Decimal("123.45")),
    (["int", "long"], "0002", "bigint", 1),
    (["null", "string"], "00", "string", None),
    (["int", "string"], "020261", "struct<member0:int,member1:string>", (None, "a")),
]


@pytest.mark.parametrize("avro_type, payload, spark_type, value", CASES, ids=[str(c[2]) + str(i) for i, c in enumerate(CASES)])
def test_decodes_into_spark_type(spark, avro_type, payload, spark_type, value):
    schema = one(avro_type)
    df = spark.createDataFrame([(bytes.fromhex(payload),)], "value binary")
    out = df.select(decode_avro(F.col("value"), schema).alias("r")).select("r.x")
    assert out.dtypes[0][1].replace(" ", "") == spark_type
    got = out.first()[0]
    if isinstance(value, tuple):
        got = tuple(got)
    assert got == value
    back = out.select(encode_avro(F.struct("x"), schema).alias("p")).first()["p"]
    assert bytes(back).hex() == payload
