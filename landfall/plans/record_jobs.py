"""Jobs that decode, encode, publish and land records of the data topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.avro import avro_decodes_by_topic, decode_avro, encode_avro, record_schema
from landfall.functions.avro_codec import SchemaError
from landfall.operators.instructions import distinct_messages, latest_movements
from landfall.operators.records import RECORD, quarantine_reason, stamp_audit, stringify
from landfall.plans.decoded import decoded_topics, topic_schemas
from landfall.plans.landing_jobs import control_table, movement_for, topic_stream, topic_table
from landfall.plans.table_jobs import landed_accounts
from landfall.plans.workspace import new_run, under
from landfall.sources.tables import read_table
from landfall.sources.topics import publish_files, read_topic_files
from landfall.streaming.landing import LandingJob, land_topic


def decode_topic_batch(spark: SparkSession, folder: str, topic: str = "obj_ledger_main") -> DataFrame:
    """Decode one topic in batch, keeping each field's Avro type (repeats decoded twice)."""
    schemas = topic_schemas(spark, folder, [topic])
    return decoded_topics(spark, folder, schemas, keep=("partition", "offset"), distinct=False)


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every message whose value is null, empty or does not decode under its topic's schema.

    The quarantine table (with raw values) is written apart from any landed
    table and read back without the raw value.  Payloads are validated before
    re-copied rows are collapsed, so only the set-aside rows are shuffled.
    """
    schemas = topic_schemas(spark, folder)
    ok = avro_decodes_by_topic(F.col("topic"), F.col("value"), schemas)
    checked = topic_table(spark, folder).withColumn("ok", ok)
    # Validate first (narrow), then deduplicate only the rows set aside.
    bad = distinct_messages(checked.where(~F.coalesce(F.col("ok"), F.lit(False))))
    out = new_run(spark, "quarantine") + "/quarantine"
    bad.select(
        "topic",
        "partition",
        "offset",
        quarantine_reason().alias("reason"),
        F.octet_length("value").cast("int").alias("n_bytes"),
        "value",
    ).write.parquet(out)
    return read_table(spark, out).drop("value")


def _one_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return decoded_topics(spark, folder, topic_schemas(spark, folder, [topic]), keep=(), distinct=False)


def stringify_decoded_fields(spark: SparkSession, folder: str, topic: str = "obj_ledger_backfill") -> DataFrame:
    """Every decoded field except the audit field as text, null as ""."""
    return stringify(_one_topic(spark, folder, topic))


def stamp_audit_column(spark: SparkSession, folder: str, topic: str = "obj_accounts_corp") -> DataFrame:
    """Decoded records with the audit field set to this run's time in epoch milliseconds."""
    return stamp_audit(_one_topic(spark, folder, topic))


def reencode_payloads(spark: SparkSession, folder: str, topics=("obj_accounts_retail", "obj_accounts_corp")) -> DataFrame:
    """Decode each account payload, encode it again and compare the bytes."""
    schemas = topic_schemas(spark, folder, list(topics))
    parts = []
    messages = distinct_messages(topic_table(spark, folder, list(topics)))
    for text in sorted(set(schemas.values())):
        names = [t for t, s in schemas.items() if s == text]
        decoded = messages.where(F.col("topic").isin(names)).withColumn(RECORD, decode_avro(F.col("value"), text))
        parts.append(
            decoded.where(F.col(RECORD).isNotNull())
            .withColumn("reencoded", encode_avro(F.col(RECORD), text))
            .select("topic", "partition", "offset", "reencoded", (F.col("reencoded") == F.col("value")).alias("same_bytes"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def account_schema(spark: SparkSession, folder: str) -> str:
    """The account record schema, as movements for ``obj_accounts_*`` carry it."""
    schemas = topic_schemas(spark, folder, prefix="obj_accounts_")
    if not schemas:
        raise LookupError("no movement instruction for an account topic")
    return schemas[sorted(schemas)[0]]


def encode_records_to_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed account row as one bare Avro payload under the account schema."""
    schema = account_schema(spark, folder)
    rows = landed_accounts(spark, folder)
    fields = record_schema(schema)[1].fieldNames()
    return rows.select("ACCOUNTNUMBER", "AuditColumn", encode_avro(F.struct(*fields), schema).alias("payload"))


def publish_table_to_topic(spark: SparkSession, folder: str, topic: str = "obj_accounts_replay") -> DataFrame:
    """Publish each landed account row as a keyless Avro message; read the topic back."""
    schema = account_schema(spark, folder)
    rows = landed_accounts(spark, folder)
    fields = record_schema(schema)[1].fieldNames()
    topic_dir = new_run(spark, "publish") + "/" + topic
    publish_files(rows, encode_avro(F.struct(*fields), schema), topic, topic_dir)
    return read_topic_files(spark, topic_dir, [topic]).select("key", "value", "topic")


def land_instructed_topics(spark: SparkSession, folder: str, root: str) -> list[tuple[str, str, LandingJob | None]]:
    """Land every topic with a movement into its own target under ``root``; no job where the schema is bad.

    The landing queries run concurrently, one per topic, each with its own
    checkpoint and quarantine.
    """
    landed = []
    for row in latest_movements(control_table(spark, folder)).orderBy("topic").collect():
        topic, schema, job = row["topic"], row["schema"], None
        try:
            record_schema(schema)
        except SchemaError:
            pass
        else:
            target = under(root, row["target_path"])
            job = land_topic(topic_stream(spark, folder, [topic]), schema, target, topic=topic, name=f"land {topic} {root[-12:]}")
        landed.append((topic, row["target_path"], job))
    for _, _, job in landed:
        if job is not None:
            job.wait()
    return landed


def land_all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Land every topic with a movement into its own target; report rows landed and quarantined."""
    rows = []
    for topic, target_path, job in land_instructed_topics(spark, folder, new_run(spark, "land-all")):
        if job is None:
            rows.append((topic, target_path, "bad_schema", None, None))
        else:
            rows.append((topic, target_path, "landed", job.landed(spark).count(), job.quarantined(spark).count()))
    return spark.createDataFrame(rows, LAND_ALL_SCHEMA)


LAND_ALL_SCHEMA = "topic string, target_path string, status string, n_landed bigint, n_quarantined bigint"


def reconcile_topic_with_landed(spark: SparkSession, folder: str, topic: str = "obj_accounts_corp") -> DataFrame:
    """Land a topic, then check that landed plus quarantined rows equal the topic's messages."""
    schema, target_path = movement_for(spark, folder, topic)
    root = new_run(spark, "reconcile")
    job = land_topic(topic_stream(spark, folder, [topic]), schema, under(root, target_path), topic=topic,
                     name=f"reconcile {topic} {root[-12:]}")
    job.wait()
    n_messages = topic_table(spark, folder, [topic]).count()
    n_landed = job.landed(spark).count()
    n_quarantined = job.quarantined(spark).count()
    return spark.createDataFrame(
        [(topic, n_messages, n_landed, n_quarantined, n_landed + n_quarantined == n_messages)],
        "topic string, n_messages bigint, n_landed bigint, n_quarantined bigint, balanced boolean",
    )
