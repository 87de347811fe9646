"""Decoding topics in batch with the schemas their movement instructions carry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.avro import SchemaError, record_schema
from landfall.operators.instructions import latest_movements
from landfall.operators.records import decode_records
from landfall.plans.landing_jobs import control_table, topic_table

IDENTITY = ("topic", "partition", "offset")


def topic_schemas(spark: SparkSession, folder: str, topics: list[str] | None = None, prefix: str | None = None) -> dict:
    """topic -> schema text of its latest movement instruction.

    One row per topic comes back to the driver; the decode needs the schema
    to plan its output type.
    """
    latest = latest_movements(control_table(spark, folder))
    if topics is not None:
        latest = latest.where(F.col("topic").isin(list(topics)))
    if prefix is not None:
        latest = latest.where(F.col("topic").startswith(prefix))
    return {r["topic"]: r["schema"] for r in latest.select("topic", "schema").collect()}


def decoded_topics(
    spark: SparkSession,
    folder: str,
    schemas: dict,
    keep: tuple[str, ...] = IDENTITY,
    distinct: bool = True,
) -> DataFrame:
    """Rows of the given topics whose value decodes, as ``keep`` columns plus fields.

    Topics that share a schema text are decoded by one expression.  With
    ``distinct``, re-copied rows (same topic, partition, offset) count once.
    Copies are verbatim, so the decode runs first (narrow, before any
    shuffle) and the deduplication after it: Spark then prunes the decoded
    fields a report does not use, and the shuffle carries those few columns
    instead of whole payloads.
    """
    by_schema: dict = {}
    for topic, text in schemas.items():
        try:
            record_schema(text)
        except SchemaError:
            continue
        by_schema.setdefault(text, []).append(topic)
    if not by_schema:
        raise LookupError("no topic with a usable record schema")
    messages = topic_table(spark, folder, sorted(schemas))
    carried = tuple(keep) + tuple(c for c in IDENTITY if distinct and c not in keep)
    parts = [
        decode_records(messages.where(F.col("topic").isin(topics)), text, keep=carried)
        for text, topics in by_schema.items()
    ]
    decoded = reduce(lambda a, b: a.unionByName(b), parts)
    if not distinct:
        return decoded
    fields = [c for c in decoded.columns if c not in carried]
    return decoded.dropDuplicates(list(IDENTITY)).select(*keep, *fields)
