"""The control listener: act on instructions read from the control topic as a stream.

``movement`` starts a landing job for its topic, schema and target; only one
landing job runs at a time, and later movements wait in first-in first-out
order.  ``stop`` stops the running job between micro-batches (its checkpoint
stays for a restart) and starts the next waiting one.  ``transform`` filters
``source_path``, the target of a landing job started before, by the equalities in
its ``data`` object and appends the rows to ``target_path``.  Invalid and unknown
instructions are skipped; a failing action is recorded and the listener goes on.

Instructions are control-plane messages: each micro-batch of them is parsed
and labelled by Spark, and only the acted-on instructions (a handful of
short rows) come to the driver, which is where streaming queries are started
and stopped.  The action log is a Parquet table with one folder per
micro-batch, holding what became of each instruction (``read_action_log`` reads
it back).  A micro-batch replayed after
a failure acts again: landing jobs resume from their checkpoints, while a
transform's append may repeat.
"""

from __future__ import annotations

import logging
from collections import deque
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.avro_codec import SchemaError, parse_schema, record_fields
from landfall.operators.instructions import acted_instructions, labelled_instructions
from landfall.sources.tables import append_table, read_table
from landfall.streaming.landing import LandingJob, land_topic, stop_between_batches

log = logging.getLogger(__name__)

ACTION_LOG = "offset bigint, action string, topic string, target_path string, source_path string, outcome string"


def names_a_record(schema: str) -> bool:
    try:
        return bool(record_fields(parse_schema(schema)))
    except (SchemaError, TypeError, ValueError):
        return False


def matches(columns: list[str], data: dict[str, str | None]) -> Column | None:
    """Whether a row has the values that a transform's ``data`` asks for; None if a column is missing.

    An object with just the keys ``column`` and ``value`` names one such pair.
    Column names ignore case, values compare as text, and null matches nothing.
    """
    pairs, known = list(data.items()), {name.lower(): name for name in columns}
    named = {key.lower(): value for key, value in pairs}
    if len(pairs) == 2 and named.keys() == {"column", "value"}:
        pairs = [(named["column"] or "", named["value"])]
    found = F.lit(True)
    for key, value in pairs:
        if key.lower() not in known:
            return None
        found = found & F.col(f"`{known[key.lower()]}`").cast("string").eqNullSafe(value) & F.lit(value is not None)
    return found


@dataclass
class ControlListener:
    """State of a listener: the running landing job and the waiting movements.

    ``source_for(topic)`` returns the streaming envelope frame of a data
    topic; ``resolve(path)`` maps instruction paths to storage paths.
    """

    spark: SparkSession
    source_for: Callable[[str], DataFrame]
    resolve: Callable[[str], str] = lambda p: p
    land_trigger: dict = field(default_factory=lambda: {"processingTime": "5 seconds"})
    running: LandingJob | None = None
    waiting: deque = field(default_factory=deque)
    started: dict[str, LandingJob] = field(default_factory=dict)
    outcomes: list = field(default_factory=list)

    def record(self, row, outcome: str) -> None:
        self.outcomes.append((*(row[c] for c in ("offset", "action", "topic", "target_path", "source_path")), outcome))

    def handle(self, row) -> None:
        action = row["action"]
        if action == "movement":
            if not names_a_record(row["schema"]):
                self.record(row, "rejected")
                return
            self.waiting.append(row)
            if self.running is not None:
                self.record(row, "waiting")
            self._start_next()
        elif action == "stop":
            self.record(row, self._stop_running())
            self._start_next()
        elif action == "transform":
            self.record(row, self._transform(row))

    def _stop_running(self) -> str:
        if self.running is None:
            return "skipped"
        job, self.running = self.running, None
        job.stop()
        return "failed" if any(q.exception() is not None for q in job.queries) else "stopped"

    def _start_next(self) -> None:
        while self.running is None and self.waiting:
            row = self.waiting.popleft()
            try:
                self.running = land_topic(
                    self.source_for(row["topic"]),
                    row["schema"],
                    self.resolve(row["target_path"]),
                    topic=row["topic"],
                    trigger=self.land_trigger,
                    name=f"land {row['topic']} at {row['offset']}",
                )
                self.started[row["target_path"]] = self.running
                self.record(row, "started")
            except Exception:
                # A job that cannot start must not stop the listener; it is recorded instead.
                log.exception("landing at offset %s did not start", row["offset"])
                self.record(row, "failed")

    def _transform(self, row) -> str:
        job = self.started.get(row["source_path"])
        if job is None:
            return "skipped"
        wanted = matches(job.schema.fieldNames(), row["data_map"])
        if wanted is None:
            return "skipped"
        try:
            job.catch_up()
            append_table(job.landed(self.spark).where(wanted), self.resolve(row["target_path"]))
            return "appended"
        except Exception:
            # A bad transform must not stop the listener; it is recorded instead.
            log.exception("transform at offset %s failed", row["offset"])
            return "failed"

    def shutdown(self) -> None:
        """Stop the running job between micro-batches; waiting movements stay unstarted."""
        if self.running is not None:
            self.running.stop()
            self.running = None

    def on_batch(self, log_path: str):
        def act(batch: DataFrame, batch_id: int) -> None:
            labelled = labelled_instructions(batch)
            acted = acted_instructions(batch).join(
                labelled.select("offset", "schema", "data_map"), "offset"
            )
            before = len(self.outcomes)
            for row in acted.orderBy("offset").collect():
                self.handle(row)
            # One folder per micro-batch, overwritten if the batch is replayed after a restart.
            done = self.spark.createDataFrame(self.outcomes[before:], ACTION_LOG)
            done.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

        return act

    def listen(self, control_stream: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None):
        """Start listening; returns the control StreamingQuery."""
        deduped = control_stream.dropDuplicates(["topic", "partition", "offset"])
        return (
            deduped.writeStream.foreachBatch(self.on_batch(log_path))
            .option("checkpointLocation", checkpoint)
            .queryName("control listener")
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start()
        )


def read_action_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per instruction acted on, with its last outcome: a waiting movement may have started since."""
    rows = read_table(spark, log_path).select("offset", F.struct("action", "topic", "target_path", "source_path", "outcome").alias("what"))
    last = F.max_by("what", F.col("what.outcome") != "waiting")
    return rows.groupBy("offset").agg(last.alias("what")).select("offset", "what.*")


def stop_named(spark: SparkSession, name: str) -> bool:
    """Stop the active streaming query with this name (ignoring case) between batches."""
    for q in spark.streams.active:
        if q.name is not None and q.name.lower() == name.lower():
            stop_between_batches(q)
            return True
    return False
