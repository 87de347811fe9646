"""Bucketed ordered scans give the same answers with tiny buckets (many carries)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.operators import accounts, ledger, messages
from landfall.plans import ledger_jobs, table_jobs, topic_jobs
from landfall.sources.topics import ENVELOPE

from conftest import assert_same_rows, duck_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("bucket", [1, 3, 1000])
def test_offset_gaps_with_small_buckets(spark, folder, bucket):
    df = spark.read.parquet(f"{folder}/topic_messages.parquet")
    assert_same_rows(messages.offset_gaps(df, bucket), duck_for(folder), topic_jobs.OFFSET_GAPS_SQL)


@pytest.mark.parametrize("bucket", [1, 3, 1000])
def test_late_messages_with_small_buckets(spark, folder, bucket):
    df = spark.read.parquet(f"{folder}/topic_messages.parquet")
    assert_same_rows(messages.late_messages(df, bucket), duck_for(folder), topic_jobs.LATE_MESSAGES_SQL)


@pytest.mark.parametrize("bucket_ms", [1, 60_000, 3_600_000])
def test_version_history_with_small_buckets(spark, folder, bucket_ms):
    df = table_jobs.landed_accounts(spark, folder)
    assert_same_rows(accounts.version_history(df, bucket_ms), duck_for(folder), table_jobs.ACCOUNT_VERSION_HISTORY_SQL)


@pytest.mark.parametrize("bucket_us", [1, 60_000_000])
def test_running_balance_with_small_buckets(spark, folder, bucket_us):
    entries = ledger_jobs.ledger_entries(spark, folder, distinct=False)
    base = {r["txn_id"]: r["balance"] for r in ledger.running_balance(entries).collect()}
    small = {r["txn_id"]: r["balance"] for r in ledger.running_balance(entries, bucket_us).collect()}
    assert set(base) == set(small)
    assert all(math.isclose(base[k], small[k], rel_tol=1e-9, abs_tol=1e-6) for k in base)


@st.composite
def partitions(draw):
    rows = []
    for p in range(draw(st.integers(min_value=1, max_value=3))):
        offsets = draw(st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=25))
        for o in offsets:
            rows.append(("t", p, o, draw(st.integers(min_value=0, max_value=50)), draw(st.sampled_from([0, 1]))))
    return rows


def brute_gaps(rows):
    out = set()
    for p in {r[1] for r in rows}:
        present = sorted({r[2] for r in rows if r[1] == p})
        for a, b in zip(present, present[1:]):
            if b - a > 1:
                out.add(("t", p, a + 1, b - 1, b - a - 1))
    return out


def brute_late(rows):
    # Repeats of an offset are copies: keep the first row seen for each offset.
    first = {}
    for r in rows:
        first.setdefault((r[1], r[2]), r)
    out = set()
    for (p, o), r in first.items():
        earlier = [x[3] for (q, oo), x in first.items() if q == p and oo < o]
        if r[4] == 0 and earlier and r[3] < max(earlier):
            out.add(("t", p, o, (max(earlier) - r[3]) * 1_000_000))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions(), st.sampled_from([1, 4, 1000]))
def test_gaps_and_lateness_on_random_partitions(spark, rows, bucket):
    # Copies of one offset must be verbatim, so every copy takes the first row's values.
    first = {}
    for r in rows:
        first.setdefault((r[1], r[2]), r)
    rows = [first[(r[1], r[2])] for r in rows]
    df = spark.createDataFrame(
        [(None, None, t, p, o, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s), k) for t, p, o, s, k in rows],
        ENVELOPE,
    )
    gaps = {tuple(r) for r in messages.offset_gaps(df, bucket).collect()}
    assert gaps == brute_gaps(rows)
    late = {(r["topic"], r["partition"], r["offset"], r["lateness_us"]) for r in messages.late_messages(df, bucket).collect()}
    assert late == brute_late(rows)
