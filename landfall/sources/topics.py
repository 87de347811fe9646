"""Topics: read message envelopes in batch or as a stream, and publish rows.

Two transports share one envelope (the columns of Spark's Kafka source):

* ``kafka``: a broker, through Spark's Kafka source and sink.
* ``files``: a directory of Parquet files holding envelope rows, such as a
  dump of a topic.  It has no broker offsets of its own; the ``partition`` and
  ``offset`` columns are whatever the files hold.

Every function takes its paths and topic names as arguments.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.sources.tables import is_file, list_data_files

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A single Parquet file streams as its folder filtered by its name.

    The path's own file system tells a file from a directory, so a table
    directory may be called ``<name>.parquet`` on any store.
    """
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return folder or ("/" if path.startswith("/") else "."), name
    return path, None


def read_topic_files(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    *,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Envelope rows of a topic directory (or one dump file), optionally as a stream.

    ``topics`` keeps only those topic names; the filter reaches the Parquet
    scan as a pushed predicate.
    """
    folder, name = _split_file(spark, path)
    if stream:
        reader = spark.readStream.schema(ENVELOPE)
        if name:
            reader = reader.option("pathGlobFilter", name)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(folder)
    else:
        df = spark.read.schema(ENVELOPE).parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.select(*ENVELOPE_COLUMNS)


def read_topic_kafka(
    spark: SparkSession,
    servers: str,
    topics: list[str],
    *,
    stream: bool = True,
    starting_offsets: dict | str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """Envelope rows from Kafka, by default from each topic's earliest message.

    ``starting_offsets`` may map topic -> {partition: offset} to resume where a
    stopped job left off.
    """
    reader = spark.readStream if stream else spark.read
    start = starting_offsets if isinstance(starting_offsets, str) else json.dumps(
        {t: {str(p): o for p, o in parts.items()} for t, parts in starting_offsets.items()}
    )
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", start)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def kafka_partitions(spark: SparkSession, servers: str, topic: str) -> list[int]:
    """Partition numbers of a Kafka topic, asked with the client that Spark's Kafka source brings."""
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    settings.put("bootstrap.servers", servers)
    for part in ("key", "value"):
        settings.put(f"{part}.deserializer", "org.apache.kafka.common.serialization.ByteArrayDeserializer")
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
    try:
        return sorted(found.partition() for found in consumer.partitionsFor(topic))
    finally:
        consumer.close()


def envelope(value: Column, topic: str, key: Column | None = None, next_offset: int = 0) -> list[Column]:
    """Envelope columns for new messages: value only unless a key is given.

    The messages go to partition 0 under distinct offsets from ``next_offset`` on (with gaps).
    """
    return [
        (key if key is not None else F.lit(None)).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + next_offset).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ]


def publish_files(df: DataFrame, value: Column, topic: str, path: str, key: Column | None = None) -> None:
    """Append one message per row of ``df`` to a topic directory.

    The write is an ordinary distributed append: each task writes its own file.
    Offsets follow those already in the directory; one publisher at a time.
    """
    spark, last = df.sparkSession, None
    if list_data_files(spark, path):
        last = spark.read.schema(ENVELOPE).parquet(path).agg(F.max("offset")).first()[0]
    df.select(*envelope(value, topic, key, 0 if last is None else last + 1)).write.mode("append").parquet(path)


def publish_kafka(df: DataFrame, value: Column, topic: str, servers: str, key: Column | None = None) -> None:
    """Send one message per row of ``df`` to a Kafka topic (value only by default)."""
    cols = [value.cast("binary").alias("value")]
    if key is not None:
        cols.append(key.cast("binary").alias("key"))
    (
        df.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
