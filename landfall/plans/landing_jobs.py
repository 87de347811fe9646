"""Landing jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the message dumps as ``<name>.parquet``: ``topic_messages``
(envelopes of the data topics), ``control_messages`` (the instruction topic),
``landed_accounts`` and ``stream_checkpoint``.  A topic's schema and target
come from its latest movement instruction; targets are re-rooted under a run
folder in the shared checkpoint directory (see ``workspace``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.avro import encode_rows
from landfall.operators.instructions import latest_movements
from landfall.plans.workspace import new_run, under
from landfall.sources.sink_log import committed_files, compact_sink, read_files
from landfall.sources.tables import read_table, table_path
from landfall.sources.topics import publish_files, read_topic_files
from landfall.streaming.landing import LandingJob, ingest, land_topic


def control_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "control_messages"))


def topic_table(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    return read_topic_files(spark, table_path(folder, "topic_messages"), topics)


def topic_stream(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    return read_topic_files(spark, table_path(folder, "topic_messages"), topics, stream=True)


def movement_for(spark: SparkSession, folder: str, topic: str) -> tuple[str, str]:
    """(schema, target_path) of the latest movement instruction for ``topic``.

    One row comes back to the driver: the schema is needed to plan the decode.
    """
    row = latest_movements(control_table(spark, folder)).where(F.col("topic") == topic).first()
    if row is None:
        raise LookupError(f"no movement instruction for topic {topic!r}")
    return row["schema"], row["target_path"]


def schema_for(spark: SparkSession, folder: str, topic: str) -> str:
    return movement_for(spark, folder, topic)[0]


def land_from_instruction(
    spark: SparkSession,
    folder: str,
    topic: str,
    *,
    label: str,
    typed: bool = False,
    keep: tuple[str, ...] = (),
    dedupe: bool = False,
) -> LandingJob:
    """Land ``topic`` as its movement instruction says and wait until it caught up."""
    schema, target_path = movement_for(spark, folder, topic)
    root = new_run(spark, label)
    target = under(root, target_path)
    job = land_topic(
        topic_stream(spark, folder, [topic]),
        schema,
        target,
        topic=topic,
        typed=typed,
        keep=keep,
        dedupe=dedupe,
        name=f"{label} {topic} {root.rsplit('-', 1)[-1]}",
    )
    job.wait()
    return job


def land_topic_stream(spark: SparkSession, folder: str, topic: str = "obj_accounts_retail") -> DataFrame:
    """Land one topic continuously (all fields as text, audit-stamped) and read the target back."""
    return land_from_instruction(spark, folder, topic, label="land").landed(spark)


def land_topic_typed_stream(spark: SparkSession, folder: str, topic: str = "obj_ledger_main") -> DataFrame:
    """Land one topic keeping each field's own type and its nulls; read the target back."""
    return land_from_instruction(spark, folder, topic, label="land-typed", typed=True).landed(spark)


def land_topic_exactly_once(spark: SparkSession, folder: str, topic: str = "obj_accounts_retail") -> DataFrame:
    """Land one topic so each (topic, partition, offset) lands once, with its partition and offset."""
    job = land_from_instruction(spark, folder, topic, label="land-once", keep=("partition", "offset"), dedupe=True)
    return job.landed(spark)


PEOPLE_TOPICS = ("obj_people_eu", "obj_people_us", "obj_people_apac", "obj_people_legacy")


def land_into_one_table(spark: SparkSession, folder: str, topics: tuple[str, ...], target: str) -> DataFrame:
    """Land topics that share a schema under one target at the same time and read them back together.

    Each topic has its own part of the target with its own checkpoint, sink log
    and quarantine, so a second call lands only what is new.
    """
    jobs = [
        land_topic(
            topic_stream(spark, folder, [topic]), schema_for(spark, folder, topic), f"{target}/topic={topic}",
            topic=topic, name=f"land {topic} {target[-18:]}",
        )
        for topic in topics
    ]
    for job in jobs:
        job.wait()
    return reduce(DataFrame.unionByName, (job.landed(spark) for job in jobs))


def land_topics_into_one_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land the four person topics into one common table."""
    return land_into_one_table(spark, folder, PEOPLE_TOPICS, new_run(spark, "people") + "/table")


def resume_landing(spark: SparkSession, topic: str, topic_path: str, schema: str, target: str) -> DataFrame:
    """Restart a stopped landing job on its own target and checkpoint; return the rows that it appends."""
    before = committed_files(spark, target)
    job = ingest(spark, topic, target, schema, topic_path=topic_path)
    job.wait()
    return read_files(spark, committed_files(spark, target) - before, job.landed(spark).schema)


def compact_and_go_on(spark: SparkSession, topic: str, topic_path: str, schema: str, target: str) -> DataFrame:
    """Compact what a stopped landing job has landed, let the job land the rest of its topic, and read the target."""
    compact_sink(spark, target)
    job = ingest(spark, topic, target, schema, topic_path=topic_path)
    job.wait()
    return job.landed(spark)


# Avro record schema that the events table is published under.  Every column
# but the id may be null, so those fields are unions with null; AUDITCOLUMN
# travels as 0 and is stamped when the rows land.
EVENT_SCHEMA = """{"type": "record", "name": "event", "fields": [
  {"name": "event_id", "type": "long"},
  {"name": "ts", "type": ["null", {"type": "long", "logicalType": "local-timestamp-micros"}], "default": null},
  {"name": "user_id", "type": ["null", "long"], "default": null},
  {"name": "event_type", "type": ["null", "string"], "default": null},
  {"name": "value", "type": ["null", "double"], "default": null},
  {"name": "props", "type": ["null", "string"], "default": null},
  {"name": "AUDITCOLUMN", "type": "long"}
]}"""


def publish_and_land(
    spark: SparkSession, table: DataFrame, schema: str, topic: str, label: str, typed: bool = False
) -> DataFrame:
    """Publish every row of ``table`` to a topic directory, land the topic as a stream, read it back."""
    root = new_run(spark, label)
    topic_dir, target = f"{root}/topics/{topic}", f"{root}/landing/{topic}"
    publish_files(encode_rows(table, schema), F.col("value"), topic, topic_dir)
    stream = read_topic_files(spark, topic_dir, [topic], stream=True)
    job = land_topic(stream, schema, target, topic=topic, typed=typed, name=f"{label} {root[-12:]}")
    job.wait()
    return job.landed(spark)


def events_landed_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of the events table: encode, publish, land as a stream, count by event type."""
    events = spark.read.parquet(table_path(folder, "events")).withColumn("AUDITCOLUMN", F.lit(0).cast("bigint"))
    landed = publish_and_land(spark, events, EVENT_SCHEMA, "events", "events")
    return landed.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))


# A null event type lands as "" (the landed fields are text, null as "").
EVENTS_BY_TYPE_SQL = "SELECT coalesce(event_type, '') AS event_type, count(*) AS n FROM events GROUP BY 1"
