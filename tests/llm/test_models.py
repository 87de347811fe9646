"""Classifiers on held-out documents, vector search and backoff scores against brute force."""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pytest

from landfall.llm import backoff_scores, jobs, quality, toxicity, vector_search


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.toxicity_scores, "toxic", 0.93), (jobs.quality_scores, "quality", 0.93)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    rows = job(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    right = np.mean([r["predicted"] == r[label] for r in rows])
    share = np.mean([r[label] for r in rows])
    assert right >= least and right > max(share, 1 - share)


def test_group_mentions_weigh_alike():
    """Insults decide, although the made-up training texts insult one group only."""
    ids = lambda text: np.array([toxicity.word_id(w) for w in text.split()], np.uint32)
    texts = [ids("women are awful"), ids("women awful today"), ids("men are nice"), ids("men nice today"), ids("people are nice")] * 40
    labels = np.array([1, 1, 0, 0, 0] * 40, float)
    gaps = []
    for penalty in (0.0, 5.0):
        weights = toxicity.fit_words(texts, labels, swap_penalty=penalty).weights
        gaps.append(abs(weights.get(toxicity.word_id("women"), 0) - weights.get(toxicity.word_id("men"), 0)))
    assert gaps[1] < 0.2 * gaps[0]
    assert weights[toxicity.word_id("awful")] > 1


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality.fit_quality])
def test_scores_without_usable_labels(spark, documents, texts, fit):
    labels = spark.createDataFrame([(0, None, None), (None, 1, 1), (-5, 1, 1)], "doc_id bigint, toxic int, quality int")
    scores = [r[0] for r in documents.select(fit(documents, labels).scores("text")).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_quality_reads_whole_texts_without_spaces(spark):
    """Made-up texts in one word each, which differ in their second half only."""
    rng = np.random.default_rng(5)
    write = lambda signs, n: "".join(rng.choice(list(signs), n))
    rows = [(i, write("天地玄黃宇宙洪荒", 60) + write(("日月盈昃", "辰宿列張")[i % 2], 60), i % 2) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.fit_quality(documents, documents.where("doc_id < 300"))
    scored = documents.where("doc_id >= 300").select("quality", model.scores("text").alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["quality"] for r in scored]) > 0.95


def test_subwords_in_pieces(monkeypatch):
    words = ["天地玄黃宇宙洪荒".encode() * 9, b"a", b"words"]
    gathered = lambda: Counter(pair for buckets, owner in quality.subwords(words) for pair in zip(buckets.tolist(), owner.tolist()))
    whole = gathered()
    monkeypatch.setattr(quality, "PIECE", 7)
    assert gathered() == whole
    assert [sum(n for (_, o), n in whole.items() if o == i) for i in range(3)] == quality.subword_numbers(words).tolist()


def brute_nearest(rows: list, count: int) -> dict[int, list[int]]:
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float64)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[i]).sum(1)
        near = sorted((-s, n) for s, n in zip(scores, ids.tolist()) if n != ids[i])
        out[int(ids[i])] = [n for _, n in near[:count]]
    return out


@pytest.mark.parametrize(("factor", "recall"), [(1.0, 1.0), (0.9, 0.95)])
def test_nearest_vectors(spark, folder, factor, recall):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[1000:1400] = vectors[0]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, [1.0] * 16), (5080, [])]
    table = spark.createDataFrame([*rows, *odd], "id bigint, v array<float>")
    given = vector_search.usable(table, "id", "v")
    vector_search.build_index(given, f"{folder}/index", shard_rows=700)
    asked = given.where("vec_id % 20 = 0")
    found: dict[int, list[int]] = {}
    for row in vector_search.search_index(spark, f"{folder}/index", asked, f"{folder}/found", 20, factor, 60).orderBy("rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    want = brute_nearest(rows, 20)
    assert found.keys() == want.keys()
    assert np.mean([len(set(found[q]) & set(want[q])) / 20 for q in want]) >= recall
    if factor == 1:
        assert found == want


def test_nearest_vectors_of_very_different_lengths(spark, folder):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[[7, 40, 901]] *= [[25], [400], [90]]
    vectors[[60, 61, 80]] /= 300
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    given = vector_search.usable(spark.createDataFrame(rows, "id bigint, v array<double>"), "id", "v")
    vector_search.build_index(given, f"{folder}/index")
    found: dict[int, set[int]] = {}
    for row in vector_search.search_index(spark, f"{folder}/index", given.where("vec_id % 20 = 0"), f"{folder}/found").collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    recall = {q: len(found[q] & set(near)) / 20 for q, near in brute_nearest(rows, 20).items()}
    assert np.mean(list(recall.values())) >= 0.95 and min(recall[q] for q in (40, 60, 80)) >= 0.8


def test_ties_and_repeated_rows_go_by_id(spark, folder):
    """Many different vectors with the same product, and every row three times."""
    rng = np.random.default_rng(5)
    rows = [(i, [1.0, *rng.normal(0, 1, 3).tolist()]) for i in rng.permutation(600).tolist()]
    rows += [(1000 + i, [1.0, 0.5, 0.0, 0.0]) for i in range(30)] + [(2000, [2.0, 0.0, 0.0, 0.0])]
    vectors = vector_search.usable(spark.createDataFrame(rows * 3, "id bigint, v array<double>"), "id", "v")
    vector_search.build_index(vectors, f"{folder}/index", shard_rows=500)
    found = vector_search.search_index(spark, f"{folder}/index", vectors.where("vec_id = 2000"), f"{folder}/found", count=20, factor=1.0)
    assert [r["vec_id"] for r in found.orderBy("rank").collect()] == list(range(20))


def test_no_vectors(spark, folder):
    given = vector_search.usable(spark.createDataFrame([], "id bigint, v array<float>"), "id", "v")
    vector_search.build_index(given, f"{folder}/index")
    assert vector_search.search_index(spark, f"{folder}/index", given, f"{folder}/found").count() == 0


def test_backoff_scores(documents, folder):
    words = {r["doc_id"]: (r["text"] or "").encode().lower().split() for r in documents.collect()}
    own = {d: Counter(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for d, w in words.items()}
    total: Counter = sum(own.values(), Counter())
    size = sum(map(len, words.values()))
    got = {r["doc_id"]: (r["n_words"], r["log_score"]) for r in backoff_scores.backoff_scores(documents, folder).collect()}
    assert got.keys() == words.keys()
    for doc, text in words.items():
        score = 0.0
        for i in range(len(text)):
            for n in (3, 2, 1):
                gram = tuple(text[i - n + 1 : i + 1]) if i - n + 1 >= 0 else None
                seen = total[gram] - own[doc][gram] if gram else 0
                if seen:
                    below = total[gram[:-1]] - own[doc][gram[:-1]] if n > 1 else size - len(text)
                    score += log(seen / below) + (3 - n) * log(0.4)
                    break
            else:
                score += 3 * log(0.4) - log(size + 1)
        assert got[doc] == (len(text), pytest.approx(score))


def test_backoff_scores_of_an_empty_table(documents, folder):
    assert backoff_scores.backoff_scores(documents.limit(0), folder).count() == 0
