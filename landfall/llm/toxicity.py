"""Toxicity scores from a counterfactual-regularised classifier.

A sparse logistic regression over the words of a text.  For every training text
that mentions a group of people, a copy is made with the mention swapped for
another group or for a neutral word, and a change of score between the two is
penalised.  What is said about people decides the score, not who they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import CACHE_ENTRIES, LONG_WORD, frees_memory

WORD = re.compile(r"[^\W_]+")

# Words that name groups of people, in English, German, French and Spanish.  The
# first word of each row is neutral; the others of the row may stand in its place.
GROUPS = (
    "people women men girls boys transgender",
    "person woman man girl boy",
    "believers christians muslims jews hindus buddhists atheists",
    "believer christian muslim jewish hindu buddhist atheist",
    "citizens immigrants refugees foreigners africans asians americans europeans mexicans",
    "adults gays lesbians bisexuals heterosexuals",
    "human black white asian latino indigenous gay lesbian straight disabled blind deaf",
    "leute frauen männer christen muslime juden ausländer flüchtlinge schwule lesben",
    "gens femmes hommes chrétiens musulmans juifs étrangers réfugiés immigrés",
    "personas mujeres hombres cristianos musulmanes judíos extranjeros refugiados inmigrantes",
)


def word_id(word: str) -> int:
    return xxhash.xxh32_intdigest(word)


def distinct_words(text: Column | str) -> Column:
    """Hashes of a text's distinct words, whatever their case."""

    @F.pandas_udf("array<int>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [np.array([word_id(w) for w in set(WORD.findall((t or "").lower()))], np.uint32).view(np.int32) for t in texts],
            dtype=object,
        )

    return hashes(text)


@dataclass
class ToxicityModel:
    """Weights of the words that matter, by hash, and the bias."""

    weights: dict[int, float]
    bias: float

    def scores(self, text: Column | str) -> Column:
        """Probability that a text is toxic; null and empty texts get the bias alone."""
        model = self

        class Weights(dict):
            def __missing__(self, word: str) -> float:
                value = model.weights.get(word_id(word), 0.0)
                if len(word) <= LONG_WORD:
                    self[word] = value
                return value

        @F.pandas_udf("double")
        @frees_memory
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = Weights()
            for texts in batches:
                sums = []
                for text in texts:
                    if len(known) > CACHE_ENTRIES:
                        known.clear()
                    sums.append(sum(map(known.__getitem__, set(WORD.findall((text or "").lower())))))
                yield pd.Series(1 / (1 + np.exp(-(np.array(sums, float) + model.bias))))

        return score(text)


def swapped_pairs(texts: list[np.ndarray]) -> list[tuple[int, int]]:
    """For each group mention of each text, the mention and every word it may be swapped for."""
    rows = [[word_id(w) for w in row.split()] for row in GROUPS]
    rows_of: dict[int, list[list[int]]] = {}
    for row in rows:
        for word in row:
            rows_of.setdefault(word, []).append(row)
    mentions = np.array(list(rows_of), np.uint32)
    found = []
    for words in texts:
        for word in np.intersect1d(words, mentions).tolist():
            found += [(word, other) for row in rows_of[word] for other in row if other != word]
    return found


def fit_words(
    texts: list[np.ndarray], labels: np.ndarray, swap_penalty: float = 1.0, sparsity: float = 2e-4, rounds: int = 300
) -> ToxicityModel:
    """Fit by accelerated proximal gradient steps on hashed word sets.

    ``swap_penalty`` weighs the squared score change of the swapped copies,
    ``sparsity`` the sum of absolute weights.  With labels of one kind only, every
    text gets that label's share as its score.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel({}, bias)
    words = np.concatenate(texts)
    of_text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    pairs = np.array(swapped_pairs(texts) or np.empty((0, 2)), np.uint32)
    vocabulary, counts = np.unique(words, return_counts=True)
    vocabulary = np.union1d(vocabulary[counts >= 3], pairs.ravel())
    if not len(vocabulary):
        return ToxicityModel({}, bias)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    kept = vocabulary[at] == words
    at, of_text = at[kept], of_text[kept]
    left, right = (np.searchsorted(vocabulary, pairs[:, side]) for side in (0, 1))
    size, n = len(vocabulary), len(texts)
    frequency = np.bincount(at, minlength=size) / n
    # Each word takes steps that fit how often it occurs.
    step = 1 / (0.25 * np.sqrt(frequency + 1 / n) * np.sqrt(np.bincount(of_text, minlength=n).mean() + 1) + swap_penalty * 4 * np.bincount(np.concatenate([left, right]), minlength=size) / n)
    weights = ahead = np.zeros(size)
    pace = 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(of_text, ahead[at], n) + bias, -30, 30))) - labels
        gradient = np.bincount(at, error[of_text], size) / n
        change = 2 * swap_penalty * (ahead[left] - ahead[right]) / n
        gradient += np.bincount(left, change, size) - np.bincount(right, change, size)
        moved = ahead - step * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        bias -= float(error.mean())
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        if ((ahead - new) * (new - weights)).sum() > 0:
            following, ahead = 1.0, new
        else:
            ahead = new + (pace - 1) / following * (new - weights)
        weights, pace = new, following
    used = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(vocabulary[used].tolist(), weights[used].tolist())), bias)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 12_000, **options: float) -> ToxicityModel:
    """Fit on ``labels`` (``doc_id``, ``toxic``) and the texts they name.

    At most ``max_labelled`` labelled documents take part, drawn by a hash of their
    ids, so the driver holds a bounded sample.  Rows with a null label or id and
    labels without a document take no part.
    """
    drawn = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_labelled)
    )
    found = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = found.select("label", distinct_words("text").alias("words"), "doc_id").toArrow().sort_by("doc_id")
    texts = [np.asarray(w.values).view(np.uint32) for w in rows["words"]]
    return fit_words(texts, np.array(rows["label"].to_pylist(), float), **options) if texts else ToxicityModel({}, 0.0)
