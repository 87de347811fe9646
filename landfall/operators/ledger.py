"""Decoded ledger entries: transactions, daily totals, balances, late bookings, duplicates.

A ledger entry has txn_id, account_no, amount, currency (an enum symbol),
booked_at (a local timestamp), memo, reversal and AUDITCOLUMN.  The same
transaction may arrive in several messages (and in several topics); the
message with the smallest (topic, partition, offset) is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import ntz_micros

IDENTITY = ("topic", "partition", "offset")
DAY_US = 86_400_000_000


def transactions(entries: DataFrame) -> DataFrame:
    """One row per txn_id: the entry of its first message by (topic, partition, offset).

    The minimum of a struct that starts with the message identity is that
    first message, so this is one partially aggregated hash aggregation.
    """
    first = F.min(F.struct(*IDENTITY, "account_no", "currency", "booked_at", "amount"))
    return entries.groupBy("txn_id").agg(first.alias("t")).select(
        "txn_id", "t.account_no", "t.currency", "t.booked_at", "t.amount"
    )


def daily_totals(entries: DataFrame) -> DataFrame:
    """Transactions and summed amount per account, booking day and currency."""
    return (
        transactions(entries)
        .groupBy("account_no", F.to_date("booked_at").alias("booked_date"), "currency")
        .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("amount").alias("total_amount"))
    )


HOUR_US = 3_600_000_000


def running_balance(entries: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Balance of each account and currency after every transaction, in booking order.

    Order is (booked_at, txn_id).  The running sum is split by booking hour:
    a window over one (account, currency, hour) gives the sum within the
    hour, and a window over per-hour totals (one row per account, currency
    and hour) gives what earlier hours carry in.  A very busy account is
    therefore spread over its hours instead of landing in one task.
    """
    txns = transactions(entries).withColumn("bucket", F.floor(ntz_micros(F.col("booked_at")) / bucket_us))
    per_bucket = txns.groupBy("account_no", "currency", "bucket").agg(F.sum("amount").alias("bucket_total"))
    before = (
        Window.partitionBy("account_no", "currency").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_bucket.select(
        "account_no",
        "currency",
        "bucket",
        F.coalesce(F.sum("bucket_total").over(before), F.lit(0.0)).alias("carry"),
    )
    within = (
        Window.partitionBy("account_no", "currency", "bucket")
        .orderBy("booked_at", "txn_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        txns.withColumn("run", F.sum("amount").over(within))
        .join(carry, ["account_no", "currency", "bucket"])
        .select(
            "txn_id",
            "account_no",
            "currency",
            "booked_at",
            "amount",
            (F.col("carry") + F.col("run")).alias("balance"),
        )
    )


def late_bookings(entries: DataFrame, limit_us: int = DAY_US) -> DataFrame:
    """Messages whose time is more than ``limit_us`` after their booking time (read as UTC)."""
    delay = F.unix_micros("timestamp") - ntz_micros(F.col("booked_at"))
    return (
        entries.withColumn("delay_us", delay)
        .where(F.col("delay_us") > limit_us)
        .select(*IDENTITY, "txn_id", "booked_at", "timestamp", "delay_us")
    )


def duplicate_txn_ids(entries: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one message, and whether all payloads agree.

    Payloads are compared by SHA-256 digest, so the aggregation buffers hold
    32 bytes per id and not the payloads.
    """
    digest = F.sha2("value", 256)
    return (
        entries.groupBy("txn_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min(digest).alias("lo"),
            F.max(digest).alias("hi"),
        )
        .where(F.col("n_messages") > 1)
        .select("txn_id", "n_messages", (F.col("lo") == F.col("hi")).alias("same_payload"))
    )


def currency_totals(entries: DataFrame) -> DataFrame:
    """Rows and summed amount per currency (works on a stream as well)."""
    return entries.groupBy("currency").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("sum_amount"))


ACCOUNT_DETAILS = ("valid_from_ms", "FIRST_NAME", "LAST_NAME", "COUNTRY", "BANK")


def with_account_details(entries: DataFrame, versions: DataFrame, bucket_us: int = HOUR_US) -> DataFrame:
    """Each transaction with the account version that was the latest when it was booked.

    The details are null when the account was unknown at that time.  Transactions and
    ``versions`` (from ``account_versions``) of one account and hour are read in order of
    time; the last version of earlier hours comes from a window over one row per account
    and hour.  So a busy account makes no pairs and is spread over its hours.
    """
    txns = transactions(entries).select(
        "account_no",
        ntz_micros(F.col("booked_at")).alias("at"),
        F.struct("txn_id", "currency", "booked_at", "amount").alias("txn"),
    )
    known = versions.select(
        F.col("ACCOUNTNUMBER").alias("account_no"),
        (F.col("valid_from_ms") * 1000).alias("at"),
        F.struct(*ACCOUNT_DETAILS).alias("version"),
    )
    # Transactions without an account or a time meet no version, nor each other.
    alone = F.when(F.col("account_no").isNull() | F.col("at").isNull(), F.col("txn.txn_id"))
    rows = txns.unionByName(known, allowMissingColumns=True).withColumns(
        {"bucket": F.floor(F.col("at") / bucket_us), "alone": alone}
    )
    last = F.max_by("version", F.when(F.col("version").isNotNull(), F.col("at")))
    earlier = Window.partitionBy("account_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy("account_no", "bucket")
        .agg(last.alias("last"))
        .select("account_no", "bucket", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    )
    upto = (
        Window.partitionBy("account_no", "bucket", "alone")
        .orderBy("at", F.col("txn").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("within", F.last("version", ignorenulls=True).over(upto))
        .where(F.col("txn").isNotNull())
        .join(carried, ["account_no", "bucket"], "left")
        .withColumn("valid", F.coalesce("within", "carried"))
        .select(
            "txn.txn_id", "account_no", "txn.currency", "txn.booked_at", "txn.amount",
            *[F.col("valid").getField(name).alias(name) for name in ACCOUNT_DETAILS],
        )
    )
