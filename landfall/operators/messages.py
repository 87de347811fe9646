"""Diagnostics over topic envelopes: duplicates, offsets, lateness, keys, sizes.

All of these run on the envelope columns (key, value, topic, partition,
offset, timestamp, timestampType), in batch.  A row repeated verbatim in a
dump (same topic, partition and offset) is the same message.

Skew: one topic partition, or one producer key, may hold a large share of all
messages.  Aggregations here rely on Spark's partial (map-side) aggregation,
and per-partition scans over offsets run on fixed-size offset buckets instead
of one window over a whole topic partition, so no task ever holds a whole
partition's messages.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.instructions import distinct_messages
from landfall.operators.sizing import broadcast_if_small
from landfall.sources.tables import path_exists, read_table, replace_table

OFFSET_BUCKET = 1 << 20


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), all envelope columns unchanged."""
    return distinct_messages(messages)


def retried_payloads(messages: DataFrame) -> DataFrame:
    """Messages a producer sent more than once: equal topic, key and payload.

    Groups on a SHA-256 digest and length of the payload rather than the
    payload itself, computed before any shuffle, so both the deduplication
    and the grouping carry about 40 bytes per message instead of the value.
    """
    slim = messages.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "key",
        F.sha2("value", 256).alias("digest"), F.octet_length("value").alias("n"),
    )
    distinct = distinct_messages(slim)
    first = F.min(F.struct("partition", "offset"))
    return (
        distinct.groupBy("topic", "key", "digest", "n")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select("topic", "first.partition", "first.offset", "key", "n_copies")
    )


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range, missing offsets, time range, null values.

    Whether the value is null is taken before deduplicating, so the shuffle
    carries a flag rather than payloads.
    """
    slim = messages.select(
        "topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("null_value")
    )
    return (
        distinct_messages(slim)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_ts"),
            F.max("timestamp").alias("max_ts"),
            F.count_if(F.col("null_value")).alias("n_null_values"),
        )
        .select(
            "topic",
            "partition",
            "n_messages",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")).alias("n_missing"),
            "min_ts",
            "max_ts",
            "n_null_values",
        )
    )


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Each run of offsets missing between a partition's first and last offset.

    Gaps inside an offset bucket come from a window over that bucket; gaps
    that cross buckets come from a window over per-bucket (min, max) rows,
    which are few.  No task sorts more than one bucket of offsets.
    """
    offsets = (
        messages.select("topic", "partition", "offset")
        .distinct()
        .withColumn("bucket", F.floor(F.col("offset") / bucket))
    )
    inner = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    within = (
        offsets.withColumn("prev", F.lag("offset").over(inner))
        .where(F.col("offset") - F.col("prev") > 1)
        .select("topic", "partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    spans = offsets.groupBy("topic", "partition", "bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    outer = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = (
        spans.withColumn("prev_hi", F.lag("hi").over(outer))
        .where(F.col("lo") - F.col("prev_hi") > 1)
        .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    return within.unionByName(across).withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)


def late_messages(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Create-time messages older than some message written before them in their partition.

    The latest earlier timestamp is a running maximum by offset.  It is built
    per offset bucket (a window over one bucket) plus the maximum of all
    earlier buckets of the partition (a window over per-bucket maxima).
    """
    distinct = distinct_messages(messages).select(
        "topic", "partition", "offset", "timestamp", "timestampType",
        F.floor(F.col("offset") / bucket).alias("bucket"),
    )
    per_bucket = distinct.groupBy("topic", "partition", "bucket").agg(F.max("timestamp").alias("bucket_max"))
    before = Window.partitionBy("topic", "partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("topic", "partition", "bucket", F.max("bucket_max").over(before).alias("carry"))
    inner = (
        Window.partitionBy("topic", "partition", "bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    scanned = distinct.withColumn("within", F.max("timestamp").over(inner)).join(
        carry, ["topic", "partition", "bucket"], "left"
    )
    prior = F.greatest(F.col("within"), F.col("carry"))
    return (
        scanned.withColumn("prior", prior)
        .where((F.col("timestampType") == 0) & (F.col("timestamp") < F.col("prior")))
        .select(
            "topic",
            "partition",
            "offset",
            "timestamp",
            (_micros(F.col("prior")) - _micros(F.col("timestamp"))).alias("lateness_us"),
        )
    )


def payload_sizes(messages: DataFrame) -> DataFrame:
    """Per topic: rows, null and empty values, and payload size statistics."""
    size = F.octet_length("value")
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(size == 0).alias("n_empty"),
        F.min(size).cast("int").alias("min_bytes"),
        F.max(size).cast("int").alias("max_bytes"),
        F.sum(size).cast("bigint").alias("total_bytes"),
        F.avg(size).cast("double").alias("avg_bytes"),
    )


def top_keys(messages: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest non-null keys of each topic and their share of its messages.

    ``row_number() <= k`` lets Spark insert a partial per-partition top-k
    (WindowGroupLimit) before the shuffle, so a topic with many keys never
    sends all of them to one task.
    """
    counts = (
        distinct_messages(messages)
        .groupBy("topic", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("topic").agg(F.sum("n").alias("total"))
    # The null key ranks last, so filtering it out after ranking keeps the
    # counts subplan identical for both uses and lets Spark reuse its shuffle.
    order = Window.partitionBy("topic").orderBy(F.col("key").isNull(), F.col("n").desc(), F.col("key").asc())
    ranked = (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .where(F.col("key").isNotNull())
    )
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "n",
        (F.col("n") / F.col("total")).alias("share"),
    )


def latest_per_key(messages: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Compacted view: latest value per (topic, partition, key); tombstones delete.

    ``state`` is an earlier compacted view to merge into (its rows compete by
    offset with the new messages), so merging the same input twice changes
    nothing.
    """
    cols = ["topic", "partition", "key", "offset", "value", "timestamp"]
    rows = distinct_messages(messages.where(F.col("key").isNotNull())).select(*cols)
    if state is not None:
        rows = rows.unionByName(state.select(*cols))
    latest = F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset"))
    return (
        rows.groupBy("topic", "partition", "key")
        .agg(latest.alias("m"))
        .where(F.col("m.value").isNotNull())
        .select("topic", "partition", "key", "m.offset", "m.value", "m.timestamp")
    )


def merge_compacted(messages: DataFrame, state_path: str) -> str | None:
    """Merge messages into the compacted table at ``state_path`` (created if absent)."""
    spark = messages.sparkSession
    state = read_table(spark, state_path) if path_exists(spark, state_path) else None
    return replace_table(spark, state_path, latest_per_key(messages, state))


def key_activity(messages: DataFrame) -> DataFrame:
    """Per producer key across topics: messages, topics, first/last time, tombstones.

    Two aggregation levels, (key, topic) then key, so the distinct topic
    count needs no row expansion and each level is partially aggregated.
    """
    slim = messages.where(F.col("key").isNotNull()).select(
        "key", "topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("tombstone")
    )
    per_topic = (
        distinct_messages(slim)
        .groupBy("key", "topic")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count_if(F.col("tombstone")).alias("tombstones"),
        )
    )
    return per_topic.groupBy("key").agg(
        F.sum("n").alias("n_messages"),
        F.count(F.lit(1)).alias("n_topics"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("tombstones").alias("n_tombstones"),
    )


def unit_draw(seed: int, *cols: str) -> Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and the columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def sample_messages(messages: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of distinct messages, each kept by a draw on its identity.

    Whether a message is kept depends only on the seed and its (topic,
    partition, offset), so the sample is independent of partitioning and the
    same on every run.  Filtering first means only the sample is deduplicated.
    """
    kept = messages.where(unit_draw(seed, "topic", "partition", "offset") < fraction)
    return distinct_messages(kept)


def approx_distinct_keys(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per topic."""
    return messages.groupBy("topic").agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"))


def payload_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50/p90/p99 payload size per topic with rank error about 1/accuracy."""
    size = F.octet_length("value")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("topic")
        .agg(q.alias("q"))
        .select(
            "topic",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


HEAVY_COUNTERS = 399


def _misra_gries(k: int):
    """Per input partition: at most ``k`` (key, count) counters and the row count.

    Each Arrow batch is counted and merged into the counters with Arrow
    kernels (group-by sum, k-th largest, subtract), not a Python loop.
    """
    schema = pa.schema([("key", pa.binary()), ("n", pa.int64())])

    def summarize(batches):
        counters = pa.table({"key": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        rows = 0
        for batch in batches:
            keys = batch.column(0)
            rows += len(keys)
            keys = keys.drop_null()
            if len(keys) == 0:
                continue
            counts = pa.compute.value_counts(keys)
            fresh = pa.table({"key": counts.field("values"), "n": counts.field("counts").cast(pa.int64())}, schema=schema)
            merged = pa.concat_tables([counters, fresh]).group_by("key").aggregate([("n", "sum")])
            counters = pa.table({"key": merged["key"], "n": merged["n_sum"]}, schema=schema)
            if counters.num_rows > k:
                order = pa.compute.sort_indices(counters, sort_keys=[("n", "descending")])
                threshold = counters["n"][order[k].as_py()].as_py()
                kept = counters.filter(pa.compute.greater(counters["n"], threshold))
                counters = pa.table(
                    {"key": kept["key"], "n": pa.compute.subtract(kept["n"], threshold)}, schema=schema
                )
        keys = counters["key"].to_pylist() + [None]
        counts = counters["n"].to_pylist() + [0]
        yield pa.RecordBatch.from_pydict(
            {"key": keys, "n": counts, "rows": [0] * counters.num_rows + [rows]},
            schema=pa.schema([("key", pa.binary()), ("n", pa.int64()), ("rows", pa.int64())]),
        )

    return summarize


def heavy_keys(messages: DataFrame, share: float = 0.01, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Keys carrying at least ``share`` of all rows, found with mergeable Misra-Gries summaries.

    One pass over the data: each input partition keeps at most ``counters``
    counters (memory per task is bounded whatever the key distribution) and
    counts its rows.  The summaries, at most ``counters + 1`` rows per
    partition, are checkpointed and merged.  A counter undercounts its key by
    at most n_p / (counters + 1) rows of its partition; summed over partitions
    the error is at most N / (counters + 1).  With 399 counters that is 0.25%
    of all rows, so reporting estimates of at least 0.75% finds every key at
    1% or more and no key under 0.5%, with each estimate within 0.5% of all
    rows.
    """
    summaries = (
        messages.select("key")
        .mapInArrow(_misra_gries(counters), "key binary, n bigint, rows bigint")
        .checkpoint()
    )
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    threshold = share - 1.0 / (counters + 1)
    return (
        summaries.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum("n").alias("est_count"))
        .where(F.col("est_count") >= F.lit(total * threshold))
        .select("key", "est_count")
    )


def consumer_lag(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """How far a stopped landing job is behind, per topic partition.

    ``stored`` holds (topic, partition, next_offset, committed_at), one row
    per partition.  Rows: every partition present in the messages or in the
    stored positions; ``pending`` counts distinct messages at or after the
    stored next offset (all of them when the partition has no stored
    position), ``max_offset`` is the newest offset present.  The stored
    positions are one row per partition, broadcast after a size check.
    """
    positions = stored.select("topic", "partition", "next_offset", "committed_at")
    offsets = messages.select("topic", "partition", "offset").distinct()
    per_partition = (
        offsets.join(broadcast_if_small(positions.select("topic", "partition", "next_offset")), ["topic", "partition"], "left")
        .groupBy("topic", "partition")
        .agg(
            F.max("offset").alias("max_offset"),
            F.count_if(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).alias("pending"),
        )
    )
    return per_partition.join(positions, ["topic", "partition"], "full").select(
        "topic",
        "partition",
        "next_offset",
        "max_offset",
        F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
        "committed_at",
    )
