"""Size checks before a broadcast.

A side is broadcast only after counting it: small metadata tables (one row per
topic partition, per schema, per currency) stay well under the bound, and
anything larger falls back to Spark's own join choice (a shuffle join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
