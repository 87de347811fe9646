"""Jobs over a landed account table (``landed_accounts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import accounts as acc
from landfall.operators.tables import count_rows, filter_equals, group_count
from landfall.plans.workspace import new_run
from landfall.sources.tables import append_table, compact_table, read_table, read_table_glob, read_avro_files, table_path


def landed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "landed_accounts"))


def count_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the landed table, every version and repeat included."""
    return count_rows(landed_accounts(spark, folder))


def count_landed_by_column(spark: SparkSession, folder: str, column: str = "GENDER") -> DataFrame:
    """Rows per exact value of one column."""
    return group_count(landed_accounts(spark, folder), column)


def filter_landed_equals(spark: SparkSession, folder: str, column: str = "GENDER", value: str = "F") -> DataFrame:
    """Rows whose column equals the literal exactly (the filter reaches the Parquet scan)."""
    return filter_equals(landed_accounts(spark, folder), column, value)


def transform_table(spark: SparkSession, source_path: str, target_path: str, predicate) -> None:
    """Filter a landed table and append the rows to a target directory (a transform instruction)."""
    append_table(read_table(spark, source_path).where(predicate), target_path)


def transform_filter_append(spark: SparkSession, folder: str, column: str = "COUNTRY", value: str = "IN") -> DataFrame:
    """Keep rows whose column equals the literal and append them to an empty target; read it back."""
    target = new_run(spark, "transform") + "/target"
    transform_table(spark, table_path(folder, "landed_accounts"), target, F.col(column) == F.lit(value))
    return read_table(spark, target)


def append_landed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landed rows twice to an empty directory; read it back."""
    target = new_run(spark, "append") + "/target"
    batch = landed_accounts(spark, folder)
    append_table(batch, target)
    append_table(batch, target)
    return read_table(spark, target)


def scan_by_glob(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """Rows of the files under ``path`` whose names match ``pattern``."""
    return read_table_glob(spark, path, pattern)


def read_container_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the Avro container files under ``path``, with their embedded schema."""
    return read_avro_files(spark, path)


def compact(spark: SparkSession, path: str, target_file_bytes: int = 128 << 20) -> DataFrame:
    """Compact the directory into fewer files and read it back."""
    compact_table(spark, path, target_file_bytes)
    return read_table(spark, path)


def dedupe_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the rows of a working copy of the landed table by its distinct ones."""
    out = new_run(spark, "dedupe") + "/accounts"
    landed_accounts(spark, folder).write.parquet(out)
    acc.dedupe_table(spark, out)
    return read_table(spark, out)


def upsert_latest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge account versions into a current-state table keyed by account number.

    Rows with an empty account number are written to a set-aside table.
    """
    root = new_run(spark, "accounts-current")
    rows = landed_accounts(spark, folder)
    acc.set_aside_accounts(rows).write.parquet(root + "/set_aside")
    acc.merge_into_current(rows, root + "/current")
    return read_table(spark, root + "/current")


def account_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history table of every account and read it back."""
    out = new_run(spark, "accounts-history") + "/history"
    acc.version_history(landed_accounts(spark, folder)).write.parquet(out)
    return read_table(spark, out)


def current_accounts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return acc.accounts_by_country(landed_accounts(spark, folder))


def field_fill_profile(spark: SparkSession, folder: str) -> DataFrame:
    return acc.fill_profile(landed_accounts(spark, folder))


def standardise_landed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write a cleaned copy of the landed accounts for analysis and read it back."""
    out = new_run(spark, "accounts-clean") + "/accounts"
    acc.standardised(landed_accounts(spark, folder)).write.parquet(out)
    return read_table(spark, out)


def landed_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return acc.batch_sizes(landed_accounts(spark, folder))


def detect_sensitive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column: how many values look like personal or secret data, and of which kind."""
    return acc.sensitive_columns(landed_accounts(spark, folder))


def mask_sensitive_fields(spark: SparkSession, folder: str) -> DataFrame:
    """A shareable copy of the landed accounts with sensitive columns and values masked.

    The detection report is small (one row per column) and decides which
    columns to mask as a whole; the masking itself is column expressions.
    """
    rows = landed_accounts(spark, folder)
    report = acc.sensitive_columns(rows).where(F.col("sensitive")).select("column_name", "kind").collect()
    kinds = {r["column_name"]: r["kind"] for r in report}
    out = new_run(spark, "masked") + "/accounts"
    acc.mask_columns(rows, kinds).write.parquet(out)
    return read_table(spark, out)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# table ``landed_accounts``; tests compare each job with its statement.
ACCOUNT_TEXT_COLUMNS_SQL = ", ".join(acc.ACCOUNT_FIELDS)

LANDED_ROW_COUNT_SQL = "SELECT count(*) AS n FROM landed_accounts"

ROWS_PER_GENDER_SQL = "SELECT GENDER, count(*) AS n FROM landed_accounts GROUP BY GENDER"

FEMALE_ROWS_SQL = "SELECT * FROM landed_accounts WHERE GENDER = 'F'"

COUNTRY_IN_ROWS_SQL = "SELECT * FROM landed_accounts WHERE COUNTRY = 'IN'"

ROWS_TWICE_SQL = "SELECT * FROM landed_accounts UNION ALL SELECT * FROM landed_accounts"

ALL_ROWS_SQL = "SELECT * FROM landed_accounts"

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM landed_accounts"

LATEST_ACCOUNT_VERSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ACCOUNTNUMBER
    ORDER BY AuditColumn DESC, {", ".join(f + " DESC" for f in acc.ACCOUNT_FIELDS)}) AS rn
  FROM landed_accounts WHERE ACCOUNTNUMBER <> '')
WHERE rn = 1
"""

CURRENT_ACCOUNTS_PER_COUNTRY_SQL = f"""
SELECT upper(regexp_replace(COUNTRY, '^\\s+|\\s+$', '', 'g')) AS country, count(*) AS n_accounts
FROM ({LATEST_ACCOUNT_VERSION_SQL}) GROUP BY 1
"""

COLUMN_FILL_PROFILE_SQL = f"""
SELECT column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE v = '') AS n_empty,
       count(*) FILTER (WHERE regexp_matches(v, '^\\s*$')) AS n_blank,
       count(DISTINCT v) AS n_distinct
FROM (UNPIVOT (SELECT {ACCOUNT_TEXT_COLUMNS_SQL} FROM landed_accounts)
      ON COLUMNS(*) INTO NAME column_name VALUE v)
GROUP BY column_name
"""

ROWS_PER_AUDIT_STAMP_SQL = """
SELECT AuditColumn AS audit_ms, count(*) AS n_rows, count(DISTINCT ACCOUNTNUMBER) AS n_accounts
FROM landed_accounts GROUP BY AuditColumn
"""

ACCOUNT_VERSION_HISTORY_SQL = f"""
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ACCOUNTNUMBER, AuditColumn
      ORDER BY {", ".join(f + " DESC" for f in acc.ACCOUNT_FIELDS)}) AS rn
    FROM landed_accounts WHERE ACCOUNTNUMBER <> '')
  WHERE rn = 1),
w AS (
  SELECT *, {", ".join(f"lag({f}) OVER (PARTITION BY ACCOUNTNUMBER ORDER BY AuditColumn) AS prev_{f}" for f in acc.ACCOUNT_FIELDS)},
         row_number() OVER (PARTITION BY ACCOUNTNUMBER ORDER BY AuditColumn) AS version,
         lead(AuditColumn) OVER (PARTITION BY ACCOUNTNUMBER ORDER BY AuditColumn) AS valid_to_ms
  FROM v)
SELECT ACCOUNTNUMBER, CAST(version AS INTEGER) AS version, AuditColumn AS valid_from_ms, valid_to_ms,
       valid_to_ms IS NULL AS is_current,
       concat_ws(',', {", ".join(f"CASE WHEN {f} <> prev_{f} THEN '{f}' END" for f in acc.ACCOUNT_FIELDS)}) AS changed_fields
FROM w
"""


def account_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts inserted, updated and landed unchanged by each landing batch."""
    return acc.change_summary(landed_accounts(spark, folder))


ACCOUNT_CHANGES_PER_BATCH_SQL = f"""
SELECT valid_from_ms AS audit_ms,
       count(*) FILTER (WHERE version = 1) AS n_inserted,
       count(*) FILTER (WHERE version > 1 AND changed_fields <> '') AS n_updated,
       count(*) FILTER (WHERE version > 1 AND changed_fields = '') AS n_unchanged
FROM ({ACCOUNT_VERSION_HISTORY_SQL}) GROUP BY valid_from_ms
"""
