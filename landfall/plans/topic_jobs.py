"""Reports over the data topics' message envelopes (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import messages as msg
from landfall.operators.instructions import distinct_messages
from landfall.plans.landing_jobs import topic_stream, topic_table
from landfall.plans.workspace import new_run
from landfall.sources.tables import read_table, table_path
from landfall.streaming.aggregates import run_to_table


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per message (re-copied rows collapsed) as a table and read it back."""
    out = new_run(spark, "messages") + "/messages"
    msg.dedupe_redelivered(topic_table(spark, folder)).write.parquet(out)
    return read_table(spark, out)


def dedupe_retried_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return msg.retried_payloads(topic_table(spark, folder))


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return msg.partition_summary(topic_table(spark, folder))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return msg.offset_gaps(topic_table(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return msg.late_messages(topic_table(spark, folder))


def payload_size_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    return msg.payload_sizes(topic_table(spark, folder))


def key_skew_top_keys(spark: SparkSession, folder: str) -> DataFrame:
    return msg.top_keys(topic_table(spark, folder), 3)


def latest_value_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the messages into a compacted table keyed by (topic, partition, key)."""
    out = new_run(spark, "compacted") + "/latest"
    msg.merge_compacted(topic_table(spark, folder), out)
    return read_table(spark, out)


def customer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return msg.key_activity(topic_table(spark, folder))


def approx_distinct_keys_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    return msg.approx_distinct_keys(topic_table(spark, folder))


def approx_payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return msg.payload_quantiles(topic_table(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    return msg.heavy_keys(topic_table(spark, folder))


def sample_messages_per_topic(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return msg.sample_messages(topic_table(spark, folder), 0.01, seed)


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def topic_hourly_counts_stream(spark: SparkSession, folder: str, lateness: str | None = None) -> DataFrame:
    """Streaming count of messages and payload bytes per topic and UTC hour.

    Without ``lateness`` every row counts however late.  With it (such as
    "2 hours"), an hour is written once the watermark passes it: rows later
    than that are dropped and the hour's state is released.  Spark's
    watermark starts at the epoch, so in that mode rows stamped before 1970
    count as late.
    """
    stream = topic_stream(spark, folder)
    if lateness:
        stream = stream.withWatermark("timestamp", lateness)
    hourly = (
        stream
        .groupBy("topic", F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("n_bytes"),
        )
        .select("topic", F.col("w.start").alias("window_start"), "n_rows", "n_bytes")
    )
    root = new_run(spark, "hourly")
    mode = "append" if lateness else "complete"
    path = run_to_table(hourly, root + "/table", root + "/_checkpoint", f"hourly {root[-12:]}", mode)
    table = read_table(spark, path)
    return table.drop("batch") if lateness else table


def approx_daily_distinct_keys_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming HyperLogLog++ estimate of distinct keys per topic and UTC day."""
    daily = (
        topic_stream(spark, folder)
        .where(F.col("key").isNotNull())
        .groupBy("topic", _utc_day(F.col("timestamp")).alias("day"))
        .agg(F.approx_count_distinct("key", 0.01).cast("double").alias("approx_keys"))
    )
    root = new_run(spark, "daily-keys")
    return read_table(spark, run_to_table(daily, root + "/table", root + "/_checkpoint", f"daily keys {root[-12:]}"))


def key_activity_sessions(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    """Streaming session windows per (topic, key): 30 minutes of silence end a session."""
    sessions = (
        topic_stream(spark, folder)
        .where(F.col("key").isNotNull())
        .dropDuplicates(["topic", "partition", "offset"])
        .groupBy("topic", "key", F.session_window("timestamp", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .select("topic", "key", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "n_messages")
    )
    root = new_run(spark, "sessions")
    return read_table(spark, run_to_table(sessions, root + "/table", root + "/_checkpoint", f"sessions {root[-12:]}"))


def consumer_lag_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Messages each topic partition still holds beyond the stored landing positions."""
    stored = spark.read.parquet(table_path(folder, "stream_checkpoint"))
    return msg.consumer_lag(topic_table(spark, folder), stored)


def distinct_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_messages(topic_table(spark, folder))


# Reference SQL (DuckDB dialect) over the table ``topic_messages``; tests
# compare each job with its statement.
DISTINCT_MESSAGES_SQL = 'SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages'

RETRIED_PAYLOADS_SQL = f"""
SELECT topic, first_msg."partition" AS "partition", first_msg."offset" AS "offset", key, n_copies FROM (
  SELECT topic, key, min({{'partition': "partition", 'offset': "offset"}}) AS first_msg, count(*) AS n_copies
  FROM ({DISTINCT_MESSAGES_SQL}) WHERE value IS NOT NULL
  GROUP BY topic, key, value HAVING count(*) > 1)
"""

PARTITION_SUMMARY_SQL = f"""
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS n_missing,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM ({DISTINCT_MESSAGES_SQL}) GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS gap_size
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE "offset" - prev > 1
"""

LATE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp",
       epoch_us(prior) - epoch_us("timestamp") AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM ({DISTINCT_MESSAGES_SQL}))
WHERE "timestampType" = 0 AND "timestamp" < prior
"""

PAYLOAD_SIZES_SQL = """
SELECT topic, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE octet_length(value) = 0) AS n_empty,
       CAST(min(octet_length(value)) AS INTEGER) AS min_bytes, CAST(max(octet_length(value)) AS INTEGER) AS max_bytes,
       CAST(sum(octet_length(value)) AS BIGINT) AS total_bytes, avg(octet_length(value)) AS avg_bytes
FROM topic_messages GROUP BY topic
"""

TOP_KEYS_SQL = f"""
WITH d AS ({DISTINCT_MESSAGES_SQL}),
t AS (SELECT topic, count(*) AS total FROM d GROUP BY topic),
c AS (SELECT topic, key, count(*) AS n FROM d WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key) AS rank FROM c)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, key, n, n / total AS share
FROM r JOIN t USING (topic) WHERE rank <= 3
"""

LATEST_PER_KEY_SQL = f"""
SELECT topic, "partition", key, "offset", value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM ({DISTINCT_MESSAGES_SQL}) WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

KEY_ACTIVITY_SQL = f"""
SELECT key, count(*) AS n_messages, count(DISTINCT topic) AS n_topics,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE value IS NULL) AS n_tombstones
FROM ({DISTINCT_MESSAGES_SQL}) WHERE key IS NOT NULL GROUP BY key
"""

HOURLY_COUNTS_SQL = """
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS n_rows,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS n_bytes
FROM topic_messages GROUP BY ALL
"""

KEY_SESSIONS_SQL = f"""
WITH d AS (SELECT topic, key, "timestamp" FROM ({DISTINCT_MESSAGES_SQL}) WHERE key IS NOT NULL),
g AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY topic, key ORDER BY "timestamp")),
s AS (SELECT *, sum(brk) OVER (PARTITION BY topic, key ORDER BY "timestamp"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT topic, key, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_messages
FROM s GROUP BY topic, key, sid
"""

CONSUMER_LAG_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
s AS (SELECT topic, "partition", next_offset, committed_at FROM stream_checkpoint),
p AS (SELECT o.topic, o."partition", max(o."offset") AS max_offset,
             count(*) FILTER (WHERE s.next_offset IS NULL OR o."offset" >= s.next_offset) AS pending
      FROM o LEFT JOIN s USING (topic, "partition") GROUP BY o.topic, o."partition")
SELECT coalesce(p.topic, s.topic) AS topic, coalesce(p."partition", s."partition") AS "partition",
       s.next_offset, p.max_offset, coalesce(p.pending, 0) AS pending, s.committed_at
FROM p FULL JOIN s ON p.topic = s.topic AND p."partition" = s."partition"
"""
