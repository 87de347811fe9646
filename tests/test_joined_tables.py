"""Joins, cleaning and erasure against a plain-Python reading of the same rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from landfall.functions.text import ntz_micros
from landfall.operators import accounts as acc
from landfall.operators import ledger, people
from landfall.plans import landing_jobs, ledger_jobs, people_jobs
from landfall.plans.workspace import new_run, shared_dir


def test_transactions_get_the_version_valid_at_booking(spark, data_root):
    folder = f"{data_root}/sf0.001"
    txns = ledger.transactions(ledger_jobs.ledger_entries(spark, folder)).withColumn("us", ntz_micros("booked_at")).collect()
    versions = spark.read.parquet(f"{folder}/landed_accounts.parquet").collect()
    want = {}
    for t in txns:
        fits = [v for v in versions if v[acc.KEY] and v[acc.KEY] == t["account_no"] and v[acc.AUDIT] * 1000 <= t["us"]]
        best = max(fits, key=lambda v: (v[acc.AUDIT], *(v[f] for f in acc.ACCOUNT_FIELDS)), default=None)
        want[t["txn_id"]] = best and (best[acc.AUDIT], best["FIRST_NAME"], best["LAST_NAME"], best["COUNTRY"], best["BANK"])
    got = ledger_jobs.enrich_ledger_with_accounts(spark, folder).collect()
    assert len(got) == len(want)
    assert {r["txn_id"]: None if r["valid_from_ms"] is None else tuple(r[5:]) for r in got} == want


@pytest.mark.parametrize("bucket_us", [1, 7_000, 10**9])
def test_versions_at_booking_with_small_buckets(spark, bucket_us):
    # Accounts and transactions made up for the test; times are milliseconds after the epoch.
    versions = [("a", 0), ("a", 5), ("a", 6), ("a", 40), ("b", 10)]
    booked = {"1": ("a", 0), "2": ("a", 4), "3": ("a", 5), "4": ("a", 39), "5": ("a", 90), "6": ("b", 9), "7": ("b", 10), "8": (None, 7), "9": ("a", None), "10": ("c", 1)}
    at = lambda ms: None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    entries = spark.createDataFrame(
        [("t", 0, i, txn, account, "EUR", at(ms), 1.0) for i, (txn, (account, ms)) in enumerate(booked.items())],
        "topic string, partition int, offset bigint, txn_id string, account_no string, currency string, booked_at timestamp_ntz, amount double",
    )
    known = spark.createDataFrame(
        [(a, ms, f"{a}{ms}", "", "", "") for a, ms in versions],
        "ACCOUNTNUMBER string, valid_from_ms bigint, FIRST_NAME string, LAST_NAME string, COUNTRY string, BANK string",
    )
    got = {r["txn_id"]: r["FIRST_NAME"] for r in ledger.with_account_details(entries, known, bucket_us).collect()}
    assert got == {"1": "a0", "2": "a0", "3": "a5", "4": "a6", "5": "a40", "6": None, "7": "b10", "8": None, "9": None, "10": None}


def test_people_meet_the_accounts_they_hold(spark, data_root):
    folder = f"{data_root}/sf0.001"
    schemas = people_jobs.topic_schemas(spark, folder, prefix=people_jobs.PEOPLE_PREFIX)
    records = people_jobs.decoded_topics(spark, folder, schemas, keep=(*people.IDENTITY, "timestamp")).collect()
    persons = {r["CustomerId"]: r for r in sorted(records, key=lambda r: (r["timestamp"], *(r[c] for c in people.IDENTITY)))}
    rows = spark.read.parquet(f"{folder}/landed_accounts.parquet").collect()
    held = {r[acc.KEY]: r for r in sorted(rows, key=lambda r: (r[acc.AUDIT], *(r[f] for f in acc.ACCOUNT_FIELDS)))}
    pairs = {(r["customer_id"], r["account_number"]) for r in spark.read.parquet(f"{folder}/account_holders.parquet").collect()}
    want = sorted(
        (c, a, *(persons[c][f] for f in (*people.IDENTITY, "Name", "Dob", "Phone1")),
         *(held[a][f] for f in ("FIRST_NAME", "LAST_NAME", "PHONE_NO", "COUNTRY", "AuditColumn")))
        for c, a in pairs if c and a and c in persons and a in held
    )
    assert sorted(map(tuple, people_jobs.people_from_landed_accounts(spark, folder).collect())) == want


def test_accounts_in_one_spelling(spark):
    # Account fields made up for the test.
    given = {
        "GENDER": ["\u00a0Male ", "f", "x", "\u3000", ""],
        "COUNTRY": ["india", " in", "fr\n", "", "IN"],
        "FIRST_NAME": [" Zoe\u0308 \t de  la ", "A\u2003B", "", " ", "a"],
        "DATE": ["2025-02-28T23:59:59", "31/12/2024", "2025-02-30", "2025-1-05", "2025-02-28T24:00:00"],
    }
    rows = [tuple(given[f][i] if f in given else " v " for f in acc.ACCOUNT_FIELDS) + (i,) for i in range(5)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in acc.ACCOUNT_FIELDS) + ", AuditColumn bigint")
    got = acc.standardised(df).orderBy("AuditColumn").collect()
    assert [r["GENDER"] for r in got] == ["M", "F", "X", None, None]
    assert [r["COUNTRY"] for r in got] == ["IN", "IN", "FR", None, "IN"]
    assert [r["FIRST_NAME"] for r in got] == ["Zo\u00eb de la", "A B", None, None, "a"]
    assert [r["DATE"] for r in got] == [dt.date(2025, 2, 28), dt.date(2024, 12, 31), None, None, None]
    assert {r["CITY"] for r in got} == {"v"}


def test_tombstones_erase_earlier_messages_of_their_key(spark):
    # Messages made up for the test: (key, value), in offset order.
    sent = [(b"a", b"1"), (None, b"2"), (b"b", b"3"), (b"a", None), (b"a", b"4"), (None, None), (b"b", b"5")]
    rows = [("t", 0, i, k, v) for i, (k, v) in enumerate(sent)] + [("t", 1, 0, b"a", b"6")]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary")
    left = people.erase_before(log.where("value is not null"), people.tombstones(log))
    assert sorted(bytes(r["value"]) for r in left.collect()) == [b"2", b"3", b"4", b"5", b"6"]


def test_erased_people_are_the_records_that_stay(spark, data_root):
    folder = f"{data_root}/sf0.001"
    messages = landing_jobs.topic_table(spark, folder).where("topic like 'obj_people_%'").collect()
    last = {}
    for m in messages:
        if m["key"] is not None and m["value"] is None:
            place = (m["topic"], m["partition"], bytes(m["key"]))
            last[place] = max(last.get(place, -1), m["offset"])
    erased = {
        (m["topic"], m["partition"], m["offset"]) for m in messages
        if m["key"] is not None and m["offset"] < last.get((m["topic"], m["partition"], bytes(m["key"])), -1)
    }
    want = sorted(tuple(r) for r in people_jobs.person_records(spark, folder).collect() if tuple(r[:3]) not in erased)
    assert sorted(map(tuple, people_jobs.erase_tombstoned_people(spark, folder).collect())) == want
    runs = glob.glob(f"{shared_dir(spark).removeprefix('file:')}/landfall-runs/people-erased-*")
    files = glob.glob(f"{max(runs, key=os.path.getmtime)}/**/part-*.parquet", recursive=True)
    on_disk = {tuple(r) for r in spark.read.parquet(*files).select("topic", "partition", "offset").collect()}
    assert not on_disk & erased and {tuple(r[:3]) for r in want} <= on_disk


def test_topics_in_one_table_land_once(spark, data_root):
    folder, target = f"{data_root}/sf0.001", new_run(spark, "test-one-table") + "/people"
    topics = landing_jobs.PEOPLE_TOPICS
    first = sorted(map(tuple, landing_jobs.land_into_one_table(spark, folder, topics, target).collect()))
    again = sorted(map(tuple, landing_jobs.land_into_one_table(spark, folder, topics[::-1], target).collect()))
    schemas = people_jobs.topic_schemas(spark, folder, list(topics))
    want = people_jobs.decoded_topics(spark, folder, schemas, keep=(), distinct=False).select(*people.PERSON_FIELDS)
    assert [r[:20] for r in first] == sorted(map(tuple, want.collect()))
    assert again == first
