"""Ledger and person reports against plain-Python computations over the decoded records."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.operators import people
from landfall.plans import ledger_jobs, people_jobs
from landfall.plans.decoded import decoded_topics, topic_schemas
from landfall.plans.workspace import new_run

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
YMD = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def ledger_rows(spark, folder):
    return [r.asDict() for r in ledger_jobs.ledger_entries(spark, folder).collect()]


@pytest.fixture(scope="module")
def person_rows(spark, folder):
    return [r.asDict() for r in people_jobs.person_records(spark, folder).collect()]


def txns(rows):
    first = {}
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if r["txn_id"] not in first or k < first[r["txn_id"]][0]:
            first[r["txn_id"]] = (k, r)
    return [r for _, r in first.values()]


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_daily_totals(spark, folder, ledger_rows):
    want = defaultdict(lambda: [0, 0.0])
    for r in txns(ledger_rows):
        k = (r["account_no"], r["booked_at"].date(), r["currency"])
        want[k][0] += 1
        want[k][1] += r["amount"]
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in ledger_jobs.ledger_daily_totals(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, total) in want.items():
        assert got[k][0] == n and close(got[k][1], total)


def test_running_balance(spark, folder, ledger_rows):
    per = defaultdict(list)
    for r in txns(ledger_rows):
        per[(r["account_no"], r["currency"])].append(r)
    want = {}
    for rows in per.values():
        balance = 0.0
        for r in sorted(rows, key=lambda r: (r["booked_at"], r["txn_id"])):
            balance += r["amount"]
            want[r["txn_id"]] = balance
    got = {r["txn_id"]: r["balance"] for r in ledger_jobs.ledger_running_balance(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(close(got[k], v) for k, v in want.items())


def test_late_bookings(spark, folder, ledger_rows):
    want = set()
    for r in ledger_rows:
        booked = r["booked_at"].replace(tzinfo=dt.timezone.utc)
        delay = (r["timestamp"].replace(tzinfo=dt.timezone.utc) - booked) // dt.timedelta(microseconds=1)
        if delay > 86_400_000_000:
            want.add((r["topic"], r["partition"], r["offset"], r["txn_id"], delay))
    got = {(r["topic"], r["partition"], r["offset"], r["txn_id"], r["delay_us"]) for r in ledger_jobs.ledger_late_bookings(spark, folder).collect()}
    assert got == want


def test_duplicate_txn_ids(spark, folder, ledger_rows):
    groups = defaultdict(list)
    for r in ledger_rows:
        groups[r["txn_id"]].append(bytes(r["value"]))
    want = {t: (len(v), len(set(v)) == 1) for t, v in groups.items() if len(v) > 1}
    got = {r["txn_id"]: (r["n_messages"], r["same_payload"]) for r in ledger_jobs.ledger_duplicate_txn_ids(spark, folder).collect()}
    assert got == want


def test_currency_totals_stream_counts_every_row(spark, folder):
    schemas = topic_schemas(spark, folder, list(ledger_jobs.LEDGER_TOPICS))
    rows = decoded_topics(spark, folder, schemas, keep=(), distinct=False).collect()
    want = defaultdict(lambda: [0, 0.0])
    for r in rows:
        want[r["currency"]][0] += 1
        want[r["currency"]][1] += r["amount"]
    got = {r["currency"]: (r["n_rows"], r["sum_amount"]) for r in ledger_jobs.ledger_currency_totals_stream(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, s) in want.items():
        assert got[k][0] == n and close(got[k][1], s)


def real_date(text, lo=None, hi=None):
    m = YMD.fullmatch(text or "")
    if not m:
        return None
    try:
        d = dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None
    if lo is not None and not lo <= d.year <= hi:
        return None
    return d


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def checks(r):
    failed = []
    if r["Sex"] not in ("M", "F"):
        failed.append("sex")
    age = number(r["Age"])
    if age is None or not 1 <= age < 80:
        failed.append("age")
    for p in ("Phone1", "Phone2", "Phone3"):
        v = r[p]
        if not (re.fullmatch(r"[0-9]{10}", v) and 9_000_000_000 <= int(v) < 9_999_999_999):
            failed.append("phones")
            break
    if real_date(r["Dob"], 1950, 2018) is None:
        failed.append("dob")
    if real_date(r["Doj"], 1950, 2018) is None:
        failed.append("doj")
    h = number(r["Height"])
    if h is None or not 5 <= h < 7:
        failed.append("height")
    return ",".join(failed)


def test_validate_person_records(spark, folder, person_rows):
    want = {(r["topic"], r["partition"], r["offset"]): checks(r) for r in person_rows}
    got = {(r["topic"], r["partition"], r["offset"]): (r["valid"], r["failed"]) for r in people_jobs.validate_person_records(spark, folder).collect()}
    assert got == {k: (v == "", v) for k, v in want.items()}


def test_type_person_fields(spark, folder, person_rows):
    got = {(r["topic"], r["partition"], r["offset"]): r for r in people_jobs.type_person_fields(spark, folder).collect()}
    assert len(got) == len(person_rows)
    for r in person_rows:
        t = got[(r["topic"], r["partition"], r["offset"])]
        for f in ("Age", "Height"):
            v = r[f].strip(" ")
            assert t[f] == (float(v) if NUMBER.fullmatch(v) else None)
        for f in ("Phone1", "Phone2", "Phone3"):
            v = r[f].strip(" ")
            want = int(v) if INTEGER.fullmatch(v) and -(1 << 63) <= int(v) < (1 << 63) else None
            assert t[f] == want
        for f in ("Dob", "Doj"):
            assert t[f] == real_date(r[f].strip(" "))
        assert t["Name"] == r["Name"] and t["Sex"] == r["Sex"]


def test_infer_field_types(spark, folder, person_rows):
    got = {r["field"]: (r["inferred_type"], r["n_nonempty"], r["n_parsed"]) for r in people_jobs.infer_field_types(spark, folder).collect()}
    for f in people_jobs.people.PERSON_FIELDS:
        values = [r[f].strip(" ") for r in person_rows if r[f].strip(" ") != ""]
        counts = {
            "bigint": sum(bool(INTEGER.fullmatch(v)) for v in values),
            "double": sum(bool(NUMBER.fullmatch(v)) for v in values),
            "date": sum(real_date(v) is not None for v in values),
        }
        kind = next((k for k in ("bigint", "double", "date") if values and counts[k] >= 0.95 * len(values)), "string")
        assert got[f] == (kind, len(values), counts.get(kind, len(values)))


def test_sex_and_age_bands(spark, folder, person_rows):
    want = Counter()
    for r in person_rows:
        a = number(r["Age"])
        want[(r["Sex"], None if a is None else int(math.floor(a / 10) * 10))] += 1
    got = {(r["Sex"], r["age_band"]): r["n"] for r in people_jobs.people_by_sex_and_age_band(spark, folder).collect()}
    assert got == dict(want)


def test_duplicate_person_candidates(spark, folder, person_rows):
    groups = defaultdict(list)
    for r in person_rows:
        key = " ".join(unicodedata.normalize("NFC", r["Name"]).split()).lower()
        dob = real_date(r["Dob"])
        if key and dob:
            groups[(key, dob)].append((r["topic"], r["partition"], r["offset"]))
    want = {k: (len(v), min(v)) for k, v in groups.items() if len(v) > 1}
    got = {(r["name_key"], r["dob"]): (r["n"], (r["first_topic"], r["first_partition"], r["first_offset"])) for r in people_jobs.duplicate_person_candidates(spark, folder).collect()}
    assert got == want


def test_phone_clusters_match_union_find(spark, folder, person_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in person_rows:
        node = (r["topic"], r["partition"], r["offset"])
        find(node)
        for p in {r["Phone1"], r["Phone2"], r["Phone3"]} - {""}:
            if p in owner:
                a, b = find(owner[p]), find(node)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[p] = node
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        if len(nodes) >= 2:
            for n in nodes:
                want[n] = (min(nodes), len(nodes))
    got = {
        (r["topic"], r["partition"], r["offset"]): ((r["group_topic"], r["group_partition"], r["group_offset"]), r["group_size"])
        for r in people_jobs.link_people_by_shared_phone(spark, folder).collect()
    }
    assert got == want


@st.composite
def phone_graphs(draw):
    n = draw(st.integers(min_value=1, max_value=30))
    phones = st.sampled_from(["", "p1", "p2", "p3", "p4", "p5", "p6", "p7", "p8", "p9", "p10", "p11", "p12"])
    return [("t", 0, i, draw(phones), draw(phones), draw(phones)) for i in range(n)]


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for t, p, o, *ph in rows:
        node = (t, p, o)
        find(node)
        for phone in set(ph) - {""}:
            if phone in owner:
                a, b = find(owner[phone]), find(node)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[phone] = node
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    return {n: (min(ms), len(ms)) for ms in members.values() if len(ms) >= 2 for n in ms}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(phone_graphs())
def test_phone_clusters_on_random_graphs(spark, rows):
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, Phone1 string, Phone2 string, Phone3 string")
    got = {tuple(r)[:3]: (tuple(r)[3:6], r["group_size"]) for r in people.phone_clusters(df, new_run(spark, "test-phones")).collect()}
    assert got == union_find_clusters(rows)


def test_numbers_with_a_line_end_and_huge_ages(spark):
    """Made-up records whose values end in a newline or exceed every integer type."""
    rows = [("M", "30\n"), ("M", "99999999999"), ("M", "31")]
    df = spark.createDataFrame(rows, "Sex string, Age string")
    assert {(r["age_band"], r["n"]) for r in people.sex_age_bands(df).collect()} == {(None, 2), (30, 1)}
