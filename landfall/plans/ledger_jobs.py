"""Reports over decoded ledger topics (``obj_ledger_*``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import ledger
from landfall.operators.accounts import account_versions
from landfall.operators.records import decode_records
from landfall.plans.decoded import decoded_topics, topic_schemas
from landfall.plans.landing_jobs import topic_stream
from landfall.plans.workspace import new_run
from landfall.sources.tables import read_table, table_path
from landfall.streaming.aggregates import run_to_table

LEDGER_TOPICS = ("obj_ledger_main", "obj_ledger_backfill")
ENVELOPE_KEEP = ("topic", "partition", "offset", "timestamp", "value")


def ledger_entries(spark: SparkSession, folder: str, topics=LEDGER_TOPICS, distinct: bool = True) -> DataFrame:
    """Ledger messages that decode, with their envelope columns.

    ``distinct`` collapses re-copied rows first.  Reports that keep one
    transaction per txn_id do without it: copies of a message carry the same
    identity and content, so the per-transaction minimum already collapses
    them, and the payloads are not shuffled twice.
    """
    schemas = topic_schemas(spark, folder, list(topics))
    return decoded_topics(spark, folder, schemas, keep=ENVELOPE_KEEP, distinct=distinct)


def ledger_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.daily_totals(ledger_entries(spark, folder, distinct=False))


def ledger_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.running_balance(ledger_entries(spark, folder, distinct=False))


def ledger_late_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.late_bookings(ledger_entries(spark, folder))


def ledger_duplicate_txn_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.duplicate_txn_ids(ledger_entries(spark, folder))


def enrich_ledger_with_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with the account details that were valid when it was booked."""
    accounts = read_table(spark, table_path(folder, "landed_accounts"))
    return ledger.with_account_details(ledger_entries(spark, folder, distinct=False), account_versions(accounts))


def ledger_currency_totals_stream(spark: SparkSession, folder: str, topics=LEDGER_TOPICS) -> DataFrame:
    """Streaming totals per currency over every decodable ledger row, repeats included."""
    schemas = topic_schemas(spark, folder, list(topics))
    stream = topic_stream(spark, folder, list(topics))
    parts = [
        decode_records(stream.where(F.col("topic") == topic), text, keep=())
        for topic, text in sorted(schemas.items())
    ]
    entries = reduce(lambda a, b: a.unionByName(b), parts)
    root = new_run(spark, "currency")
    path = run_to_table(ledger.currency_totals(entries), root + "/table", root + "/_checkpoint", f"currency {root[-12:]}")
    return read_table(spark, path)
