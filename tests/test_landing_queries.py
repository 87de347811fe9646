"""Landing queries over the topic dumps agree with batch decoding and the Java reader."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from landfall.functions.avro import avro_decodes
from landfall.operators.records import stringify
from landfall.plans import landing_jobs, record_jobs
from landfall.plans.decoded import decoded_topics, topic_schemas

from test_decode_against_java import java_reader


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def without_audit(df):
    return sorted(tuple(r) for r in df.drop("AuditColumn").collect())


def test_landed_stream_equals_batch_decode_as_text(spark, folder):
    landed = landing_jobs.land_topic_stream(spark, folder)
    schemas = topic_schemas(spark, folder, ["obj_accounts_retail"])
    batch = stringify(decoded_topics(spark, folder, schemas, keep=(), distinct=False))
    assert without_audit(landed) == without_audit(batch)
    assert landed.select("AuditColumn").distinct().count() == 1


def test_exactly_once_lands_each_message_identity_once(spark, folder):
    landed = landing_jobs.land_topic_exactly_once(spark, folder)
    keys = [(r["partition"], r["offset"]) for r in landed.select("partition", "offset").collect()]
    assert len(keys) == len(set(keys))
    schemas = topic_schemas(spark, folder, ["obj_accounts_retail"])
    batch = stringify(decoded_topics(spark, folder, schemas, keep=("partition", "offset")), keep=("partition", "offset"))
    assert without_audit(landed) == without_audit(batch)


def test_land_all_topics_counts(spark, folder):
    report = {r["topic"]: r for r in record_jobs.land_all_topics(spark, folder).collect()}
    schemas = topic_schemas(spark, folder)
    messages = spark.read.parquet(f"{folder}/topic_messages.parquet")
    for topic, text in schemas.items():
        row = report[topic]
        if row["status"] == "bad_schema":
            assert row["n_landed"] is None and row["n_quarantined"] is None
            continue
        rows = messages.where(F.col("topic") == topic)
        ok = rows.where(avro_decodes(F.col("value"), text)).count()
        assert (row["n_landed"], row["n_quarantined"]) == (ok, rows.count() - ok)


def test_quarantine_is_what_java_cannot_read(spark, folder):
    schemas = topic_schemas(spark, folder)
    got = {(r["topic"], r["partition"], r["offset"]) for r in record_jobs.quarantine_bad_payloads(spark, folder).collect()}
    want = set()
    rows = spark.read.parquet(f"{folder}/topic_messages.parquet").collect()
    readers = {}
    for r in rows:
        text = schemas.get(r["topic"])
        if text is None:
            continue
        read = readers.setdefault(r["topic"], java_reader(spark, text))
        if read(r["value"]) is None:
            want.add((r["topic"], r["partition"], r["offset"]))
    assert got == want
