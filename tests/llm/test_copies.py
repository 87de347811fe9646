"""Near copies, repeated passages, benchmark passages and secrets equal plain brute-force searches."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import decontamination, near_duplicates, repeated_passages, secret_scan

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute_groups(rows: list[tuple[int, str | None]], width: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in rows:
        words = SPACE.findall(lower(text or ""))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {doc: doc for doc in sets}

    def find(doc: int) -> int:
        while root[doc] != doc:
            doc = root[doc]
        return doc

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= 80 * large and find(a) != find(b):
                common = len(sets[a] & sets[b])
                if 100 * common >= 80 * (small + large - common):
                    root[max(find(a), find(b))] = min(find(a), find(b))
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups(documents, folder, width):
    rows = near_duplicates.near_duplicate_groups(documents, folder, width=width).collect()
    want = brute_groups([(r["doc_id"], r["text"]) for r in documents.collect()], width)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
    assert len(rows) == len(want)


def test_near_duplicate_groups_of_a_table(spark, odd, folder):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    rows = near_duplicates.near_duplicate_groups(table, folder, width=2).collect()
    want = brute_groups([(r["doc_id"], r["text"]) for r in table.collect()], 2)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want


def test_near_duplicates_of_an_empty_table(documents, folder):
    assert near_duplicates.near_duplicate_groups(documents.limit(0), folder).count() == 0


def brute_kept(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = SPACE.findall(text or "")
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 19):
            window = hashlib.md5(" ".join(words[i : i + 20]).encode()).digest()
            if window in seen:
                gone[i : i + 20] = True
            seen.add(window)
        out[doc] = (len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.mark.parametrize("table", [False, True])
def test_repeated_passages(spark, documents, odd, folder, table):
    given = spark.read.parquet(f"{odd}/documents.parquet") if table else documents
    rows = repeated_passages.drop_repeated_passages(given, folder).collect()
    want = brute_kept([(r["doc_id"], r["text"]) for r in given.collect()])
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == want
    assert sum(w[1] for w in want.values()) > 0


def test_repeated_rows_keep_their_passages(spark, folder):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = words("p", 45)
    rows = [(1, passage), (1, passage), (2, f"{words('a', 9)} {passage}"), (3, f"{passage} {words('b', 30)}"), (3, words("c", 50)), (3, words("d", 3))]
    given = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(1, passage), (1, passage), (2, words("a", 9)), (3, words("b", 30)), (3, words("c", 50)), (3, words("d", 3))]
    for parts in (1, 6):
        found = repeated_passages.drop_repeated_passages(given.repartition(parts), f"{folder}/{parts}").collect()
        assert sorted((r["doc_id"], r["kept"]) for r in found) == sorted(kept)


def test_repeated_passages_of_an_empty_table(documents, folder):
    assert repeated_passages.drop_repeated_passages(documents.limit(0), folder).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_hits(text: str | None, items: list[tuple[str, str | None]]) -> tuple[int, int, list[str]]:
    words = WORD.findall(lower(text or ""))
    hit, found = np.zeros(len(words), bool), set()
    for item, content in items:
        own = WORD.findall(lower(content or ""))
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if own and tuple(words[i : i + size]) in windows:
                hit[i : i + size] = True
                found.add(item)
    return len(words), int(hit.sum()), sorted(found)


def test_benchmark_hits(spark, documents, texts):
    passage = texts[-9].split()  # a text with the shared passage in it
    items = [(1, " ".join(passage[8:30])), (2, "ONE"), (3, None), (4, "!!"), (10, " ".join(passage[3:12])), (None, "w1"), (5, "café-x")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_benchmarks(documents, benchmark).collect()
    named = [(str(i), t) for i, t in items if i is not None]
    assert any(r["hits"]["n_hit"] for r in rows)
    for row in rows:
        hits = row["hits"]
        assert (hits["n_words"], hits["n_hit"], hits["items"]) == brute_hits(row["text"], named)
        covered = [w for s in hits["spans"] for w in WORD.findall(row["text"][s["start"] : s["end"]])]
        assert len(covered) == hits["n_hit"]


def test_no_benchmark(spark, documents):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_benchmarks(documents, empty).where("hits.n_hit > 0").count() == 0


def secret_documents(spark):
    """Made-up credentials for the test, in the forms the rules know and in one they don't."""
    rng = np.random.default_rng(0)

    def code(letters: str, n: int) -> str:
        return "".join(rng.choice(list(letters), n))

    rows = [(0, None), (1, ""), (2, "token=short secret: 'abcdefgh' PASSWORD = x=12345678"), (3, "AKIA" + "B" * 11 + " AKIA" + "C" * 12)]
    rows += [(4, "ToKen=abcdefghK"), (5, "é😀 api_key: abcdef-123 " + "0f" * 16 + " " + "0f" * 15)]
    for i in range(10, 200, 3):
        rows.append((i, f"some words token = \"{code('0123456789abcdef', 40)}\" and more"))
        rows.append((i + 1, f"some order 2024-01-{i}-item_{i}/page-{i} and more"))
        rows.append((i + 2, f"words {code('0123456789ABCDEFabcdef', 36)} more"))
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_secrets(spark, folder):
    documents = secret_documents(spark)
    model = secret_scan.fit_secrets(documents, folder)
    found = documents.withColumn("found", secret_scan.secret_spans("text", model))
    rows = {r["doc_id"]: r for r in found.withColumn("clean", secret_scan.redact("text", "found")).collect()}
    rules = {
        "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+",
        "hex": "[0-9a-f]+",
    }
    for row in rows.values():
        want = []
        for order, (kind, rule) in enumerate(rules.items()):
            for m in re.finditer(rule, row["text"] or "", re.ASCII):
                if len(m[2] if kind == "assign" else m[0]) >= (8, 16, 32)[order]:
                    want.append((m.start(), order, kind, m.end()))
        got = [(s["kind"], s["start"], s["end"]) for s in row["found"] if s["kind"] != "model"]
        assert got == [(k, a, b) for a, _, k, b in sorted(want)]
    added = [any(s["kind"] == "model" for s in rows[i + 2]["found"]) for i in range(10, 200, 3)]
    wrong = [bool(rows[i + 1]["found"]) for i in range(10, 200, 3)]
    assert np.mean(added) > 0.5 and np.mean(wrong) < 0.1
    assert rows[10]["clean"] == "some words [secret]\" and more" and rows[0]["clean"] is None


def test_secrets_deep_in_long_tokens(spark, folder):
    """Made-up keys at the end of, or amid, paths that are longer than what the network reads at once."""
    documents = secret_documents(spark)
    model = secret_scan.fit_secrets(documents, folder)
    keys = [r["text"].split()[1] for r in documents.where("doc_id >= 10 and doc_id % 3 = 0").collect()]
    path = "order/2024-01-17-item_17/page-17/order/2024-01-18-item_18/page-18/"
    rows = [(i, f"some {path}{key}{('', '/' + path)[i % 2]} and more", f"some {path}{path} and more") for i, key in enumerate(keys)]
    texts = spark.createDataFrame(rows, "id int, secret string, plain string")
    spans = texts.select(secret_scan.secret_spans("secret", model).alias("secret"), secret_scan.secret_spans("plain", model).alias("plain"))
    found = spans.collect()
    assert np.mean([len(r["secret"]) > 0 for r in found]) > 0.5 and np.mean([len(r["plain"]) > 0 for r in found]) < 0.1


def test_highest_probability_of_all_windows(spark, folder, monkeypatch):
    model = secret_scan.fit_secrets(secret_documents(spark), folder)
    text = "".join(map(chr, np.random.default_rng(1).integers(33, 127, 300)))
    token = (30, 280)
    parts = [secret_scan.window(text, token, (at, at + secret_scan.VALUE)) for at in range(30, 281 - secret_scan.VALUE)]
    monkeypatch.setattr(secret_scan, "STRETCH", 50)
    assert model.highest(secret_scan.window(text, token, token)) == pytest.approx(model.probabilities(np.stack(parts)).max())


def test_every_finding_trains_the_network(spark, folder):
    """More findings of both labels than one part holds."""
    documents = secret_documents(spark)
    model = secret_scan.fit_secrets(documents, folder, part_size=25)
    findings = {(f["label"], bytes(f["window"])) for f in secret_scan.findings(documents).collect()}
    parts = [r["findings"] for r in spark.read.parquet(f"{folder}/parts").collect()]
    assert len(parts) > 2 and sorted((f["label"], bytes(f["window"])) for part in parts for f in part) == sorted(findings)
    rows = {r["doc_id"]: len(r["spans"]) for r in documents.select("doc_id", secret_scan.secret_spans("text", model).alias("spans")).collect()}
    assert np.mean([rows[i + 2] > 0 for i in range(10, 200, 3)]) > 0.5 and np.mean([rows[i + 1] > 0 for i in range(10, 200, 3)]) < 0.1


def test_rare_secrets_train_the_network(spark, folder):
    """Made-up credentials in one of 10,000 documents."""
    secret = "concat('some words token = \"', sha1(cast(id as string)), '\" and more')"
    plain = "concat('some order 2024-01-', id % 500, '-item_7/page-7 and more')"
    documents = spark.range(200_000).selectExpr("id as doc_id", f"if(id % 10000 = 0, {secret}, {plain}) as text")
    secret_scan.fit_secrets(documents, folder)
    labels = {r["label"]: r["n"] for r in spark.read.parquet(f"{folder}/findings").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert labels == {0: 500, 1: 20}


def test_secrets_of_a_corpus_without_any(spark, documents, folder):
    """The network then knows made-up examples alone, and still tells a key from a name."""
    model = secret_scan.fit_secrets(documents.limit(0), folder)
    texts = ["Zx81" + "kQ9wLp2RtY7v" * 2, "rivers-and-roads-of-2019"]
    key, name = model.probabilities(np.stack([secret_scan.window(t, (0, len(t)), (0, len(t))) for t in texts]))
    assert key > name
    assert documents.select(secret_scan.secret_spans("text", model).alias("s")).where("s is null").count() == 0


def test_long_lists_of_hashes_take_seconds():
    text = "\n".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(40_000))
    start = time.monotonic()
    spans, tokens = secret_scan.rule_spans(text), secret_scan.candidates(text)
    assert len(spans) == 40_000 and all(secret_scan.covered(tokens, spans)) and time.monotonic() - start < 5
    assert secret_scan.covered([(0, 4), (4, 6), (9, 12)], [(1, 3, "hex"), (2, 9, "hex"), (12, 14, "hex")]) == [True, True, False]
    assert secret_scan.covered([(0, 4)], []) == [False]
