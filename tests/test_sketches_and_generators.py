"""Approximate reports within their stated error, sampling, generators, encoders, masking."""

from __future__ import annotations

import datetime as dt
import math
import re
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.functions.avro import decode_avro
from landfall.operators import accounts
from landfall.operators import messages as msg
from landfall.plans import generator_jobs, record_jobs, table_jobs, topic_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(folder):
    return pq.read_table(f"{folder}/topic_messages.parquet").to_pylist()


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def test_approx_distinct_keys_within_five_percent(spark, folder, raw):
    exact = defaultdict(set)
    for r in raw:
        exact[r["topic"]]
        if r["key"] is not None:
            exact[r["topic"]].add(r["key"])
    got = {r["topic"]: r["approx_keys"] for r in topic_jobs.approx_distinct_keys_per_topic(spark, folder).collect()}
    assert set(got) == set(exact)
    for t, keys in exact.items():
        assert abs(got[t] - len(keys)) <= 0.05 * len(keys)


def test_approx_daily_distinct_keys_stream(spark, folder, raw):
    exact = defaultdict(set)
    for r in raw:
        if r["key"] is not None:
            day = r["timestamp"].astimezone(dt.timezone.utc).date()
            exact[(r["topic"], day)].add(r["key"])
    got = {(r["topic"], r["day"]): r["approx_keys"] for r in topic_jobs.approx_daily_distinct_keys_stream(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_payload_quantiles_within_rank_error(spark, folder, raw):
    sizes = defaultdict(list)
    for r in raw:
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    got = {r["topic"]: (r["p50"], r["p90"], r["p99"]) for r in topic_jobs.approx_payload_size_quantiles(spark, folder).collect()}
    for t, s in sizes.items():
        s.sort()
        for q, v in zip((0.5, 0.9, 0.99), got[t]):
            assert v in s
            lo = sum(x < v for x in s) / len(s)
            hi = sum(x <= v for x in s) / len(s)
            assert lo - 0.01 <= q <= hi + 0.01


def test_heavy_keys_meet_their_bounds(spark, folder, raw):
    total = len(raw)
    counts = Counter(r["key"] for r in raw if r["key"] is not None)
    got = {bytes(r["key"]): r["est_count"] for r in topic_jobs.approx_heavy_keys(spark, folder).collect()}
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * total


def test_heavy_keys_with_few_counters_on_a_skewed_made_up_stream(spark):
    # Keys made up for the test: one key holds a third of the rows.
    rows = [(b"hot",)] * 3000 + [(f"k{i % 700}".encode(),) for i in range(6000)]
    df = spark.createDataFrame(rows, "key binary").repartition(7)
    got = {bytes(r["key"]): r["est_count"] for r in msg.heavy_keys(df, share=0.01, counters=399).collect()}
    assert b"hot" in got and abs(got[b"hot"] - 3000) <= 0.005 * 9000
    assert all(k == b"hot" for k in got)


def test_sample_is_stratified_reproducible_and_unchanged(spark, folder, raw):
    a = topic_jobs.sample_messages_per_topic(spark, folder)
    b = topic_jobs.sample_messages_per_topic(spark, folder)
    ka = sorted((r["topic"], r["partition"], r["offset"]) for r in a.collect())
    kb = sorted((r["topic"], r["partition"], r["offset"]) for r in b.collect())
    assert ka == kb and len(set(ka)) == len(ka)
    per_topic = Counter(r["topic"] for r in distinct(raw))
    kept = Counter(t for t, _, _ in ka)
    for t, n in per_topic.items():
        assert abs(kept[t] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    originals = {(r["topic"], r["partition"], r["offset"]): r for r in raw}
    for r in a.collect():
        o = originals[(r["topic"], r["partition"], r["offset"])]
        assert (r["key"], r["value"]) == (o["key"], o["value"])


def test_sample_does_not_depend_on_partitioning(spark, folder):
    df = spark.read.parquet(f"{folder}/topic_messages.parquet")
    a = sorted(tuple(r) for r in msg.sample_messages(df.repartition(3)).select("topic", "partition", "offset").collect())
    b = sorted(tuple(r) for r in msg.sample_messages(df.repartition(11)).select("topic", "partition", "offset").collect())
    assert a == b


WORD = re.compile(r"(?:[a-z]{3,10} )")


def test_people_table_layout_and_reproducibility(spark, sf):
    df = generator_jobs.generate_people_table(spark, sf)
    rows = df.collect()
    n = spark.read.parquet(f"{sf}/topic_messages.parquet").where(F.col("topic").startswith("obj_people_")).count()
    assert len(rows) == n and sorted(r["id"] for r in rows) == list(range(n))
    words = {"Name": 1, "Address1": 20, "Description1": 15, "Description3": 20, "CustomerId": 1, "Index": 1}
    for r in rows:
        for f, k in words.items():
            assert re.fullmatch(f"{WORD.pattern}{{{k}}}", r[f]), (f, r[f])
        assert r["Sex"] in ("M", "F")
        assert 1 <= float(r["Age"]) < 80 and 5 <= float(r["Height"]) < 7
        assert 9_000_000_000 <= int(r["Phone1"]) < 9_999_999_999
        for f in ("Dob", "Doj"):
            y, m, d = (int(x) for x in r[f].split("-"))
            assert 1950 <= y <= 2018 and dt.date(y, m, d) and r[f] == f"{y}-{m}-{d}"
    again = generator_jobs.generate_people(spark, n, 7).repartition(5).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_generate_and_publish_round_trips(spark, sf):
    back = generator_jobs.generate_and_publish_people(spark, sf).collect()
    n = spark.read.parquet(f"{sf}/topic_messages.parquet").where(F.col("topic").startswith("obj_people_")).count()
    direct = generator_jobs.generate_people(spark, n, 7).drop("id").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, direct))


def test_generated_columns_follow_message_identity(spark, sf):
    a = generator_jobs.generate_uniform_values(spark, sf).collect()
    for r in a:
        assert 1 <= float(r["age"]) < 80 and 9_000_000_000 <= int(r["phone"]) < 9_999_999_999 and r["sex"] in "MF"
    dates = generator_jobs.generate_calendar_dates(spark, sf).collect()
    by_id = {}
    for r in dates:
        key = (r["topic"], r["partition"], r["offset"])
        assert by_id.setdefault(key, r["day_text"]) == r["day_text"]
        y, m, d = (int(x) for x in r["day_text"].split("-"))
        assert 1950 <= y <= 2018 and dt.date(y, m, d)
    texts = generator_jobs.generate_word_text(spark, sf).collect()
    assert all(re.fullmatch(f"{WORD.pattern}{{12}}", r["words"]) for r in texts)


def test_encoded_accounts_decode_back(spark, sf):
    schema = record_jobs.account_schema(spark, sf)
    enc = record_jobs.encode_records_to_avro(spark, sf)
    back = enc.select(decode_avro(F.col("payload"), schema).alias("r")).select("r.*")
    src = table_jobs.landed_accounts(spark, sf)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    # An empty string stays a string: union branch 1 with length 0.
    row = enc.where(F.col("ACCOUNTNUMBER") != "").first()
    assert bytes(row["payload"])[:1] == b"\x02"


def test_published_accounts_are_keyless_and_decode_back(spark, sf):
    pub = record_jobs.publish_table_to_topic(spark, sf)
    assert pub.where(F.col("key").isNotNull()).count() == 0
    assert {r["topic"] for r in pub.select("topic").distinct().collect()} == {"obj_accounts_replay"}
    schema = record_jobs.account_schema(spark, sf)
    back = pub.select(decode_avro(F.col("value"), schema).alias("r")).select("r.*")
    src = table_jobs.landed_accounts(spark, sf)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_reencoded_payloads(spark, sf):
    rows = record_jobs.reencode_payloads(spark, sf).collect()
    originals = {
        (r["topic"], r["partition"], r["offset"]): r["value"]
        for r in pq.read_table(f"{sf}/topic_messages.parquet").to_pylist()
    }
    assert rows and len({(r["topic"], r["partition"], r["offset"]) for r in rows}) == len(rows)
    for r in rows:
        original = originals[(r["topic"], r["partition"], r["offset"])]
        assert r["same_bytes"] == (bytes(r["reencoded"]) == original)
        if not r["same_bytes"]:
            # Only trailing bytes or replaced invalid UTF-8 may differ.
            assert len(original) != len(r["reencoded"]) or b"\xef\xbf\xbd" in bytes(r["reencoded"])
    assert sum(r["same_bytes"] for r in rows) > 0.9 * len(rows)


def test_stringify_ledger_fields(spark, sf):
    df = record_jobs.stringify_decoded_fields(spark, sf)
    types = dict(df.dtypes)
    assert types["AUDITCOLUMN"] == "bigint" and all(t == "string" for c, t in types.items() if c != "AUDITCOLUMN")
    for r in df.collect():
        assert r["memo"] is not None and r["reversal"] in ("true", "false")
        assert re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d*[1-9])?", r["booked_at"])


def test_stamp_audit_column_sets_one_run_time(spark, sf):
    start = int(time.time() * 1000)
    rows = record_jobs.stamp_audit_column(spark, sf).collect()
    end = int(time.time() * 1000)
    stamps = {r["AuditColumn"] for r in rows}
    assert len(stamps) == 1 and start <= stamps.pop() <= end


def test_quarantine_reasons(spark, folder, raw):
    got = {(r["topic"], r["partition"], r["offset"]): (r["reason"], r["n_bytes"]) for r in record_jobs.quarantine_bad_payloads(spark, folder).collect()}
    for key, (reason, n) in got.items():
        if reason == "null":
            assert n is None
        elif reason == "empty":
            assert n == 0
        else:
            assert n and n > 0
    nulls = {(r["topic"], r["partition"], r["offset"]) for r in raw if r["value"] is None}
    assert nulls <= set(got)


def test_sensitive_columns_and_masking(spark, sf):
    report = {r["column_name"]: r for r in table_jobs.detect_sensitive_columns(spark, sf).collect()}
    for c in ("PHONE_NO", "EMAIL_ADDRESS", "PASSPORT_NUMBER", "NATIONAL_IDENTIFICATION_NUMBER", "DRIVERS_LICENSE", "FIRST_NAME", "LAST_NAME", "CITY"):
        assert report[c]["sensitive"], c
    for c in ("GENDER", "COUNTRY", "DESIGNATION", "ADR_TYPE", "NATIONALITY", "DATE"):
        assert not report[c]["sensitive"], c
    masked = table_jobs.mask_sensitive_fields(spark, sf)
    src = table_jobs.landed_accounts(spark, sf)
    assert masked.count() == src.count() and masked.columns == src.columns
    emails = {r["EMAIL_ADDRESS"] for r in src.collect()} - {""}
    assert not emails & {r["EMAIL_ADDRESS"] for r in masked.collect()}
    phones = [r["PHONE_NO"] for r in masked.collect() if r["PHONE_NO"]]
    assert all(re.fullmatch(r"9+\d{0,4}", p) for p in phones)


def test_sensitive_values_are_masked_in_mixed_columns(spark):
    """Made-up contact data: no kind reaches half of the column."""
    values = [*[f"98765432{i}" for i in range(10, 14)], *[f"person{i}@mail.example" for i in range(4)], "call later", None]
    rows = spark.createDataFrame([(v, 1234567890123) for v in values], "NOTE string, stamp bigint")
    report = accounts.sensitive_columns(rows, ["NOTE"]).collect()
    assert not report[0]["sensitive"]
    masked = accounts.mask_columns(rows, {}).collect()
    assert [r["NOTE"] for r in masked] == [*[f"9999999{v[-3:]}" for v in values[:4]], *["p***@mail.example"] * 4, "call later", None]
    assert {r["stamp"] for r in masked} == {1234567890123}


def test_dates_stay_and_addresses_go(spark):
    # Values made up for the test.
    row = {"DATE": "2025-04-08", "NOTE": "04/08/2025", "NATIONALITY": "IN", "CITY": "Pune", "POSTAL_CODE": "411001", "ADDRESS_LINE_1": "1 Some Road",
           "ACCOUNTNUMBER": "AC000000004936", "ADR_TYPE": "HOME"}
    rows = spark.createDataFrame([tuple(row.values())], list(row))
    report = {r["column_name"]: r["kind"] for r in accounts.sensitive_columns(rows, list(row)).collect() if r["sensitive"]}
    assert report == {"CITY": "address", "POSTAL_CODE": "address", "ADDRESS_LINE_1": "address", "ACCOUNTNUMBER": "card_or_account"}
    masked = accounts.mask_columns(rows, report).first().asDict()
    assert {name for name in row if masked[name] == row[name]} == {"DATE", "NOTE", "NATIONALITY", "ADR_TYPE"}
