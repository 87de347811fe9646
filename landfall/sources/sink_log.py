"""The commit log of a streaming file sink: which files count, and compaction through it.

Spark's file sink names the files of each micro-batch in a log under the target.
Readers see exactly the named files.  Every tenth log file or so sums up those before
it; readers take the newest of these and the single batches after it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sources.tables import SINK_LOG, _hadoop_path, read_note, read_table, write_note

SUMMED = ".compact"


def log_files(spark: SparkSession, target: str) -> list[str]:
    """The log files that readers use, oldest first; none before anything landed."""
    folder, fs = _hadoop_path(spark, f"{target.rstrip('/')}/{SINK_LOG}")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    batches = {int(name.removesuffix(SUMMED)): name for name in names if name.removesuffix(SUMMED).isdigit()}
    start = max((batch for batch, name in batches.items() if name.endswith(SUMMED)), default=0)
    return [f"{target.rstrip('/')}/{SINK_LOG}/{batches[batch]}" for batch in sorted(batches) if batch >= start]


def logged(spark: SparkSession, log_file: str) -> tuple[str, list[dict]]:
    """The version line of a log file and its entries, one for each data file."""
    version, *lines = (read_note(spark, log_file) or "").splitlines()
    return version, [json.loads(line) for line in lines if line]


def committed_files(spark: SparkSession, target: str) -> set[str]:
    """Every data file that counts; the driver holds their names, as it does for any read."""
    return {entry["path"] for log_file in log_files(spark, target) for entry in logged(spark, log_file)[1]}


def read_files(spark: SparkSession, files: set[str], schema: T.StructType) -> DataFrame:
    """The rows of some data files, an empty table for none."""
    return spark.read.schema(schema).parquet(*sorted(files)) if files else spark.createDataFrame([], schema)


def overwrite(spark: SparkSession, path: str, text: str) -> None:
    """Replace a text file in one step, so that readers find the old or the new text."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    part = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
    write_note(spark, part, text)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    source, target = (jvm.org.apache.hadoop.fs.Path(name) for name in (part, path))
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        source, target, options
    )


def write_beside(rows: DataFrame, target: str) -> list:
    """Write rows to new files in a sink's directory, where readers ignore them; their file statuses."""
    spark = rows.sparkSession
    folder = f"{target.rstrip('/')}/_new-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    written, fs = _hadoop_path(spark, folder)
    placed = []
    for status in fs.listStatus(written):
        if status.getPath().getName().startswith("part-"):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written.getParent(), status.getPath().getName())
            fs.rename(status.getPath(), path)  # readers of a sink look for files in its own directory only
            placed.append(fs.getFileStatus(path))
    fs.delete(written, True)
    return placed


def compact_sink(spark: SparkSession, target: str, target_file_bytes: int = 128 << 20) -> int:
    """Rewrite the landed files into fewer, larger ones and name those in the log; returns how many files it saved.

    Each log file is handled by itself: its rows are written again beside the old files,
    where nobody sees them, and then the log file is replaced in one step.  So a reader
    finds every row once at any moment, the numbers of the batches stay, and the landing
    job goes on from its checkpoint.  Old files remain for readers that have listed them;
    nothing names them any more.  A run that breaks off leaves unnamed files only.
    """
    schema, saved = None, 0
    for log_file in log_files(spark, target):
        version, entries = logged(spark, log_file)
        wanted = max(1, -(-sum(entry["size"] for entry in entries) // target_file_bytes))
        if len(entries) <= wanted:
            continue
        schema = schema or read_table(spark, target).schema
        rows = read_files(spark, {entry["path"] for entry in entries}, schema)
        written = [
            {
                "path": status.getPath().toUri().toString(),
                "size": status.getLen(),
                "isDir": False,
                "modificationTime": status.getModificationTime(),
                "blockReplication": status.getReplication(),
                "blockSize": status.getBlockSize(),
                "action": "add",
            }
            for status in write_beside(rows.coalesce(wanted), target)
        ]
        overwrite(spark, log_file, "\n".join([version, *(json.dumps(entry, separators=(",", ":")) for entry in written)]))
        saved += len(entries) - len(written)
    return saved
