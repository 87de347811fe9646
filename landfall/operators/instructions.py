"""Job instructions on the control topic: parse, classify and plan.

An instruction is a JSON object with string values sent on the control topic.
``instruction-type`` is ``movement`` (land ``topic`` into ``target_path``
with the Avro ``schema``), ``transform`` (filter ``source_path`` by the JSON
object in ``data`` and append to ``target_path``) or ``stop`` (stop the
running landing job).  The type matches ignoring case but not spaces.

The JSON is read strictly: text after the object makes a message invalid, the
last of repeated keys counts, and numbers keep the text they were sent with.
Spark's own JSON functions differ on all three, so an Arrow UDF parses the
payloads.  None of this collects them on the driver.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import avro_codec

INSTRUCTION_KEYS = ("instruction-type", "topic", "target_path", "source_path", "schema")
INSTRUCTION_TYPE = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        *(T.StructField(key.replace("-", "_"), T.StringType()) for key in INSTRUCTION_KEYS),
        T.StructField("data_map", T.MapType(T.StringType(), T.StringType())),
    ]
)


class NumberText(str):
    """A JSON number as it was written."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _json_object(text: str | None) -> dict | None:
    """The JSON object that the whole text holds, else null."""
    try:
        found = json.loads(text or "", parse_int=NumberText, parse_float=NumberText, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _compact(value: object) -> str:
    if isinstance(value, NumberText):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _clean(text: str) -> str:
    """Halves of a surrogate pair that stand alone can't be stored and become U+FFFD."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _value_text(value: object) -> str | None:
    if value is None:
        return None
    return _clean(value if isinstance(value, str) else _compact(value))


def _instruction(value: bytes | None) -> dict | None:
    try:
        found = _json_object((value or b"").decode())
    except UnicodeDecodeError:
        return None
    if found is None:
        return None
    texts = {k: _clean(v) for k, v in found.items() if isinstance(v, str) and not isinstance(v, NumberText)}
    data = _json_object(found["data"]) if "data" in texts else None
    pairs = None if data is None else list({_clean(k): _value_text(v) for k, v in data.items()}.items())
    return {"parsed": True, **{key.replace("-", "_"): texts.get(key) for key in INSTRUCTION_KEYS}, "data_map": pairs}


def _parse_values(values: pa.Array) -> pa.Array:
    kind = pa.struct(
        [
            ("parsed", pa.bool_()),
            *((key.replace("-", "_"), pa.string()) for key in INSTRUCTION_KEYS),
            ("data_map", pa.map_(pa.string(), pa.string())),
        ]
    )
    return pa.array([_instruction(v) or {"parsed": False} for v in values.to_pylist()], kind)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): a re-copied row is the same message."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def parse_instructions(control: DataFrame) -> DataFrame:
    """Instruction columns of each control message (one row per message).

    ``parsed`` is true when the value is UTF-8 text of a JSON object.  The
    named keys are their string values, null when absent or not a string, and
    ``data_map`` is the JSON object held in the ``data`` string.
    """
    read = F.arrow_udf(_parse_values, INSTRUCTION_TYPE)(F.col("value"))
    return distinct_messages(control).select("offset", read.alias("read")).select("offset", "read.*")


def label_column() -> Column:
    """movement / transform / stop / ignored / invalid, over parsed columns."""
    kind = F.lower(F.col("instruction_type"))
    movement_ok = (
        F.col("topic").isNotNull() & F.col("target_path").isNotNull() & F.col("schema").isNotNull()
    )
    transform_ok = (
        F.col("source_path").isNotNull() & F.col("target_path").isNotNull() & F.col("data_map").isNotNull()
    )
    return (
        F.when(~F.col("parsed") | F.col("instruction_type").isNull(), F.lit("invalid"))
        .when(kind == "movement", F.when(movement_ok, F.lit("movement")).otherwise(F.lit("invalid")))
        .when(kind == "transform", F.when(transform_ok, F.lit("transform")).otherwise(F.lit("invalid")))
        .when(kind == "stop", F.lit("stop"))
        .otherwise(F.lit("ignored"))
    )


def classify_instructions(control: DataFrame) -> DataFrame:
    """Label each control message movement, transform, stop, ignored or invalid."""
    return parse_instructions(control).select("offset", label_column().alias("label"))


def labelled_instructions(control: DataFrame) -> DataFrame:
    """Parsed instruction columns plus their label."""
    return parse_instructions(control).withColumn("label", label_column())


def acted_instructions(control: DataFrame) -> DataFrame:
    """The instructions a listener acts on, with the fields each action needs."""
    df = labelled_instructions(control).where(F.col("label").isin("movement", "transform", "stop"))
    action = F.col("label")
    return df.select(
        "offset",
        action.alias("action"),
        F.when(action == "movement", F.col("topic")).alias("topic"),
        F.when(action != "stop", F.col("target_path")).alias("target_path"),
        F.when(action == "transform", F.col("source_path")).alias("source_path"),
    )


def movements(control: DataFrame) -> DataFrame:
    """Valid movement instructions: offset, topic, target_path, schema."""
    return (
        labelled_instructions(control)
        .where(F.col("label") == "movement")
        .select("offset", "topic", "target_path", "schema")
    )


def latest_movements(control: DataFrame) -> DataFrame:
    """Per topic, the movement with the greatest offset (its schema and target win)."""
    latest = F.max_by(F.struct("target_path", "schema", "offset"), F.col("offset"))
    return (
        movements(control)
        .groupBy("topic")
        .agg(latest.alias("m"))
        .select("topic", "m.target_path", "m.schema", "m.offset")
    )


def transform_filters(control: DataFrame) -> DataFrame:
    """One row per key of the ``data`` object of each valid transform instruction."""
    return (
        labelled_instructions(control)
        .where(F.col("label") == "transform")
        .select(
            "offset",
            "source_path",
            "target_path",
            F.explode("data_map").alias("filter_key", "filter_value"),
        )
    )


def schema_history(control: DataFrame) -> DataFrame:
    """Distinct schema texts sent per topic, with first/last offset and count."""
    return (
        movements(control)
        .groupBy("topic", "schema")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("n_instructions"),
        )
    )


SCHEMA_CHECK_TYPE = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("has_audit", T.BooleanType()),
    ]
)


def _check_schemas(texts: pa.Array) -> pa.Array:
    valid, n_fields, has_audit = [], [], []
    for text in texts.to_pylist():
        try:
            node = avro_codec.parse_schema(text)
            names = avro_codec.record_fields(node)
            ok = len(names) > 0
        except (avro_codec.SchemaError, TypeError):
            ok, names = False, []
        valid.append(ok)
        n_fields.append(len(names) if ok else None)
        has_audit.append(any(n.lower() == "auditcolumn" for n in names) if ok else None)
    return pa.StructArray.from_arrays(
        [pa.array(valid, pa.bool_()), pa.array(n_fields, pa.int32()), pa.array(has_audit, pa.bool_())],
        names=["valid", "n_fields", "has_audit"],
    )


def schema_check(schema_text: Column) -> Column:
    """struct(valid, n_fields, has_audit) for Avro schema texts.

    Valid means the text parses as an Avro schema whose top level is a record
    with at least one field.
    """
    return F.arrow_udf(_check_schemas, SCHEMA_CHECK_TYPE)(schema_text)


def validate_movement_schemas(control: DataFrame) -> DataFrame:
    """Check the schema of every movement instruction before any job starts."""
    return (
        movements(control)
        .withColumn("chk", schema_check(F.col("schema")))
        .select("offset", "topic", "chk.valid", "chk.n_fields", "chk.has_audit")
    )


LOG_BUCKET = 1 << 20  # offsets


def _running_sums(events: DataFrame, bucket: int) -> DataFrame:
    """``events`` with the running numbers of jobs, stops and lost stops, and whether a stop ends a job.

    The sums and the maximum run within a bucket of offsets; what earlier buckets add
    comes from windows over one row per bucket.  No task sorts the whole log.
    """
    inner = Window.partitionBy("bucket").orderBy("offset")
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = F.when((F.col("label") == "movement") & F.col("valid"), 1).otherwise(0)
    stopped = F.when(F.col("label") == "stop", 1).otherwise(0)
    scanned = (
        events.withColumn("bucket", F.floor(F.col("offset") / bucket))
        .withColumns({"jobs": F.sum(queued).over(upto), "stops": F.sum(stopped).over(upto)})
        .withColumn("peak", F.max(F.col("stops") - F.col("jobs")).over(upto))
        .withColumn("last_peak", F.lag("peak").over(inner))
        .checkpoint()
    )
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = scanned.groupBy("bucket").agg(*[F.max(c).alias(f"{c}_in") for c in ("jobs", "stops", "peak")])
    carried = totals.select(
        "bucket",
        "peak_in",
        F.coalesce(F.sum("jobs_in").over(earlier), F.lit(0)).alias("jobs_before"),
        F.coalesce(F.sum("stops_in").over(earlier), F.lit(0)).alias("stops_before"),
    ).withColumn("ahead", F.col("stops_before") - F.col("jobs_before"))
    carried = carried.withColumn("peak_before", F.max(F.col("ahead") + F.col("peak_in")).over(earlier))
    # greatest() passes over nulls: before the first bucket and row there is no peak.
    lost = F.greatest(F.lit(0), F.col("peak_before"), F.col("ahead") + F.col("peak"))
    lost_before = F.greatest(F.lit(0), F.col("peak_before"), F.col("ahead") + F.col("last_peak"))
    return scanned.join(carried, "bucket").select(
        *events.columns,
        (F.col("jobs_before") + F.col("jobs")).alias("job"),
        (F.col("stops_before") + F.col("stops") - lost).alias("effective"),
        ((F.col("label") == "stop") & (lost == lost_before)).alias("ends_job"),
    )


def replay_jobs(control: DataFrame, bucket: int = LOG_BUCKET) -> DataFrame:
    """Replay the instruction log: was each movement's job stopped, running or waiting?

    Jobs run one at a time in first-in first-out order.  A movement with an
    invalid schema is rejected; every other movement queues, and the queue's
    head starts as soon as no job runs.  A stop ends the running job and is
    lost when none runs.  With A(t) queued movements and S(t) stops seen up to
    offset t, the stops lost so far are max(0, max over s <= t of S(s) - A(s)),
    so the k-th effective stop and the k-th job pair up by running sums
    instead of a sequential simulation.  They run in buckets of offsets.
    """
    labelled = labelled_instructions(control).where(F.col("label").isin("movement", "stop"))
    events = labelled.select(
        "offset",
        "topic",
        "label",
        F.when(F.col("label") == "movement", schema_check(F.col("schema")).getField("valid"))
        .otherwise(F.lit(True))
        .alias("valid"),
    )
    sums = _running_sums(events, bucket)
    stops = sums.where("ends_job").select(F.col("effective").alias("job"), F.col("offset").alias("stop_offset"))
    previous = stops.select((F.col("job") + 1).alias("job"), F.col("stop_offset").alias("prev_stop"))
    start = F.when(F.col("job") == 1, F.col("offset")).when(
        F.col("prev_stop").isNotNull(), F.greatest("offset", "prev_stop")
    )
    movements_ = sums.where(F.col("label") == "movement")
    timed = movements_.join(stops, "job", "left").join(previous, "job", "left").withColumn("start_offset", start)
    status = (
        F.when(~F.col("valid"), F.lit("rejected"))
        .when(F.col("stop_offset").isNotNull(), F.lit("stopped"))
        .when(F.col("start_offset").isNotNull(), F.lit("running"))
        .otherwise(F.lit("waiting"))
    )
    return timed.select(
        "offset",
        "topic",
        status.alias("status"),
        F.when(F.col("valid"), F.col("start_offset")).cast("bigint").alias("start_offset"),
        F.when(F.col("valid"), F.col("stop_offset")).cast("bigint").alias("stop_offset"),
    )
