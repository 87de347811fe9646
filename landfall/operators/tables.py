"""Row counts, group counts and equality filters over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row with ``n``, the number of rows (partial counts, one final merge)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def group_count(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per exact value of the key columns, as ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the literal, case-sensitively; nulls drop out.

    A plain comparison, so Spark pushes it into the Parquet scan.
    """
    return df.where(F.col(column) == F.lit(value))
