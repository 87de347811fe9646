"""Landing jobs: restart from a checkpoint, guard, quarantine, dedupe, resume, stop."""

from __future__ import annotations

import json
import time
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.functions.avro import encode_avro
from landfall.plans import landing_jobs
from landfall.sources.topics import ENVELOPE, publish_files

from conftest import assert_same_rows

SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "rt",
        "fields": [
            {"name": "id", "type": "long"},
            {"name": "name", "type": ["null", "string"], "default": None},
            {"name": "AuditColumn", "type": "long"},
        ],
    }
)


def publish(spark, topic_dir, ids, names=None, files=None):
    names = names or {}
    rows = [(i, names.get(i, f"n{i}"), 0) for i in ids]
    df = spark.createDataFrame(rows, "id long, name string, AuditColumn long")
    df = df.repartition(files) if files else df
    publish_files(df, encode_avro(F.struct("id", "name", "AuditColumn"), SCHEMA), "t", topic_dir)


def bad_envelopes(spark, topic_dir):
    # Payloads made up for the test: one good, then null, empty, truncated and junk.
    good = bytes.fromhex("0a") + bytes.fromhex("02") + b"\x04ab" + b"\x00"
    rows = [
        (None, good, "t", 0, 0, None, 0),
        (None, None, "t", 0, 1, None, 0),
        (None, b"", "t", 0, 2, None, 0),
        (None, good[:3], "t", 0, 3, None, 0),
        (None, bytes.fromhex("0a06"), "t", 0, 4, None, 0),
    ]
    spark.createDataFrame(rows, ENVELOPE).write.mode("append").parquet(topic_dir)


EVENT_COUNTS = {
    "sf0.001": {"click": 210, "error": 201, "purchase": 202, "signup": 199, "view": 188},
    "sf0.01": {"click": 2006, "error": 2014, "purchase": 1981, "signup": 2017, "view": 1982},
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_events_round_trip_counts(spark, data_root, scale):
    got = {r["event_type"]: r["n"] for r in landing_jobs.events_landed_by_type(spark, f"{data_root}/{scale}").collect()}
    assert got == EVENT_COUNTS[scale]


def test_events_land_as_text_equal_to_source(spark, sf):
    events = spark.read.parquet(f"{sf}/events.parquet").withColumn("AUDITCOLUMN", F.lit(0).cast("bigint"))
    landed = landing_jobs.publish_and_land(spark, events, landing_jobs.EVENT_SCHEMA, "events", "events-text")
    text_cols = ["event_id", "ts", "user_id", "event_type", "value", "props"]
    want = events.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in text_cols])
    assert sorted(map(tuple, landed.select(*text_cols).collect())) == sorted(map(tuple, want.collect()))
    assert landed.select("AUDITCOLUMN").distinct().count() == 1


def test_events_round_trip_matches_sql_on_odd_rows(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{odd}/events.parquet')")
    assert_same_rows(landing_jobs.events_landed_by_type(spark, odd), con, landing_jobs.EVENTS_BY_TYPE_SQL)
