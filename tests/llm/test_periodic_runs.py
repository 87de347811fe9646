"""Periodic runs equal those of a plain search over every period."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import jobs, periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(0, 40), st.integers(1, 9), st.integers(0, 40))
def test_runs_equal_a_plain_search(words, start, period, length):
    loop = (words[start : start + period] or [0]) * length
    words = words[:start] + loop[:length] + words[start:]
    assert periodic_runs.find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_long_looping_texts():
    for period in (1, 3, 2_000):
        words = np.tile(np.arange(period), 60_000 // period)
        assert periodic_runs.find_runs(words) == [(0, len(words), period)]
    lines = np.concatenate([[10 + i, 1, 1, 1, 1, 1, 1] for i in range(5_000)])
    assert len(periodic_runs.find_runs(lines)) == 5_000


def plain_row(text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = plain_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    digest = [hashlib.sha256(part).hexdigest() for part in (
        "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode(), b" ".join(w for i, w in enumerate(words) if i not in gone))]
    return (len(runs), *(best or (None, None, None)), 1000 * best[1] // best[2] if best else None, *digest)


def test_report_on_odd_texts(spark):
    # Texts made up for the test.
    texts = [None, "", " \n", "a b c", "x " * 5, "x " * 6, "é  " * 9, "a b c d " * 4 + "z " * 9, "a b " * 4 + "c " + "a b " * 4, "a b c " * 4 + "a b"]
    rows = [(i, t, 7) for i, t in enumerate(texts + texts)] + [(None, "y " * 8, 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = {(r["doc_id"], *r[1:]) for r in jobs.collapsed_runs(table).collect()}
    assert found == {(i, *plain_row(t)) for i, t, _ in rows}
    assert jobs.collapsed_runs(table.limit(0)).count() == 0


def test_report_on_a_table(spark, odd):
    documents = jobs.table(spark, odd, "documents").where("length(text) < 20000")
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.collapsed_runs(documents).collect()}
    assert found == {r["doc_id"]: plain_row(r["text"]) for r in documents.collect()}
