"""Landed tables: read, scan by glob, read Avro container files, append, compact.

A landed table is a Parquet directory.  When a streaming file sink wrote it,
the directory also holds ``_spark_metadata``, the sink's commit log, and
readers must go through that log (read the directory itself, never a glob of
its files), or they see uncommitted and orphaned files.  For the same reason a
batch job must not add files to such a directory: readers would never see
them.

A replaced table keeps its new files in a numbered folder under ``_versions``,
which counts once it holds the mark ``_current``.  The files before stay where they
are, so readers that listed them finish undisturbed.  Read such a table with
``read_table``; a plain Parquet read of the directory sees the first files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SINK_LOG = "_spark_metadata"
VERSIONS = "_versions"
CURRENT = "_current"


class SinkDirectoryError(RuntimeError):
    """A batch write would go into a streaming sink's directory."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a short file; None where there is none."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and its parents) when it does not exist yet."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def is_sink_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` was written by a streaming file sink."""
    return path_exists(spark, path.rstrip("/") + "/" + SINK_LOG)


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's versions, unfinished ones included; none for a plain directory or file."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isFile():
        return []
    versions = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, VERSIONS)
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(versions)) if fs.exists(versions) else []


def _version_folder(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{VERSIONS}/{number:06d}"


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder with the table's present files: ``path`` itself until the table is replaced."""
    for number in reversed(_version_numbers(spark, path)):
        folder = _version_folder(path, number)
        if path_exists(spark, f"{folder}/{CURRENT}"):
            return folder
    return path


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the table's present data files."""
    p, fs = _hadoop_path(spark, current_folder(spark, path))
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a landed Parquet directory (through the sink log when there is one).

    With ``schema``, a directory that holds nothing yet (or does not exist)
    reads as an empty table with those columns.
    """
    path = current_folder(spark, path)
    if schema is not None and not _has_visible_entries(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _has_visible_entries(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def read_table_glob(spark: SparkSession, path: str, pattern: str = "*.parquet", schema=None) -> DataFrame:
    """Read only the files under ``path`` whose names match ``pattern``."""
    reader = spark.read.option("pathGlobFilter", pattern)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(current_folder(spark, path))


AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro_files(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro container files with the schema embedded in them."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write_avro_files(df: DataFrame, path: str, schema_json: str | None = None, mode: str = "errorifexists") -> None:
    """Write Avro container files, optionally under an explicit Avro schema."""
    writer = df.write.format(AVRO_FORMAT).mode(mode)
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to a Parquet directory, leaving existing files untouched.

    Appending the same rows twice stores them twice.  A streaming sink's
    directory is refused, since its readers would never see the new files.
    """
    spark = df.sparkSession
    if is_sink_directory(spark, path):
        raise SinkDirectoryError(f"{path} is a streaming sink directory; append through its stream")
    df.write.mode("append").parquet(current_folder(spark, path))


def compact_table(spark: SparkSession, path: str, target_file_bytes: int = 128 << 20) -> str | None:
    """Rewrite a Parquet directory of many small files into fewer, larger ones.

    The number of output files follows the input size (about
    ``target_file_bytes`` each), not a fixed count, so the rewrite keeps its
    parallelism at any scale.  Readers see all old files or all new ones (see
    ``replace_table``, also for the returned folder).
    """
    if is_sink_directory(spark, path):
        raise SinkDirectoryError(f"{path} is a streaming sink directory; compact it through its stream")
    p, fs = _hadoop_path(spark, current_folder(spark, path))
    total = int(fs.getContentSummary(p).getLength())
    n_files = max(1, -(-total // target_file_bytes))
    return replace_table(spark, path, read_table(spark, path).repartition(n_files))


def replace_table(spark: SparkSession, path: str, rows: DataFrame) -> str | None:
    """Make ``rows`` the content of the table at ``path``; one writer at a time.

    ``rows`` may read the table itself.  They are written in full to a new version
    first, which then becomes the current one by a single mark.  No file is moved or
    removed: whoever listed the old ones still reads every row once.  Returns the
    folder with the old data files (None if there was no table).  They stay until
    ``remove_old_versions`` or the caller removes them, but not ``_versions`` beside them.
    """
    if is_sink_directory(spark, path):
        raise SinkDirectoryError(f"{path} is a streaming sink directory; change it through its stream")
    before = current_folder(spark, path) if path_exists(spark, path) else None
    folder = _version_folder(path, max(_version_numbers(spark, path), default=0) + 1)
    write_table(rows, folder)
    write_note(spark, f"{folder}/{CURRENT}", "")
    return before


_written: dict[str, set[str]] = {}  # data files that this process wrote, by folder


def write_table(rows: DataFrame, path: str) -> None:
    """Write a new table; this process may later remove its files with ``remove_old_versions``."""
    rows.write.parquet(path)
    _note_written(rows.sparkSession, path)


def _note_written(spark: SparkSession, folder: str) -> None:
    p, fs = _hadoop_path(spark, folder)
    _written[folder] = {s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")}


def remove_old_versions(spark: SparkSession, path: str) -> list[str]:
    """Remove the data files of a table's replaced versions, so that their rows are gone from disk.

    Call it once no reader uses them.  Only files that this process wrote are removed;
    the folders with others are returned, for the table's owner to empty.
    """
    current, left = current_folder(spark, path), []
    for folder in [path, *(_version_folder(path, number) for number in _version_numbers(spark, path))]:
        if folder == current:
            continue
        p, fs = _hadoop_path(spark, folder)
        mine = _written.pop(folder, set())
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name in mine:
                fs.delete(status.getPath(), False)
            elif status.isFile() and not name.startswith(("_", ".")) and folder not in left:
                left.append(folder)
    return left


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")
