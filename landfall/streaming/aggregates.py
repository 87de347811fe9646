"""Streaming aggregations whose state lives in a checkpoint and whose result is a table.

By default the aggregation runs in complete output mode: every row counts
however late, so there is no watermark to drop state, and each micro-batch
overwrites the result table with the full current result through
``foreachBatch`` (a replayed batch writes the same result again, so the table
is correct after any restart).

With an allowed lateness the caller adds a watermark and runs in append
mode: a window is written once, when the watermark passes its end, and its
state is dropped, so state stays bounded.  Each batch then appends to a
folder named by its batch id, overwritten on replay, so a restarted batch is
not appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def aggregate_to_table(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
    output_mode: str = "complete",
):
    """Start the streaming aggregation; returns the StreamingQuery."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if output_mode == "complete":
            batch.write.mode("overwrite").parquet(path)
        else:
            batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (
        aggregated.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_to_table(aggregated: DataFrame, path: str, checkpoint: str, name: str, output_mode: str = "complete") -> str:
    """Run the aggregation over everything available now and return the table path."""
    query = aggregate_to_table(aggregated, path, checkpoint, name, output_mode=output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return path
