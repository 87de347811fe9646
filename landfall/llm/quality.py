"""Quality scores from supervised subword embeddings.

Every word and character n-gram has a learned vector in a hashed table.  A word is
the mean of its own vectors, a document the mean of its words, and a softmax over
that mean gives the class.  All of it is trained with numpy by stochastic gradient
descent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import CACHE_ENTRIES, in_chunks, mix

BUCKETS = 1 << 17
LENGTHS = (2, 3, 4)
PIECE = 1 << 20
SHORT = 64


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def subwords(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words and of their character n-grams with marked ends, and the word each belongs to.

    Some scripts put no spaces between words, so a word can be a whole text.  The n-grams
    come by pieces of the letters, which overlap so that none is lost, to bound memory.
    """
    yield bucket(np.array([crc32(word) for word in words], np.uint64)), np.arange(len(words))
    letters = np.frombuffer(b"".join(b"<" + word + b">" for word in words), np.uint8)
    ends = np.cumsum([len(word) + 2 for word in words])
    for low in range(0, len(letters), PIECE):
        piece = letters[low : low + PIECE + max(LENGTHS) - 1].astype(np.uint64)
        owner = np.searchsorted(ends, np.arange(low, low + len(piece)), "right")
        for length in LENGTHS:
            starts = max(min(PIECE, len(piece) - length + 1), 0)
            grams = np.full(starts, length, np.uint64)
            for at in range(length):
                grams = grams * np.uint64(257) + piece[at : at + starts]
            inside = owner[:starts] == owner[length - 1 : length - 1 + starts]
            yield bucket(grams[inside]), owner[:starts][inside]


def subword_numbers(words: list[bytes]) -> np.ndarray:
    """How many buckets ``subwords`` gives for each word."""
    letters = np.array([len(word) + 2 for word in words], np.int64)
    return 1 + sum(np.maximum(letters - length + 1, 0) for length in LENGTHS)


def subword_shares(text: Column | str) -> Column:
    """Each bucket's share in the mean over a text's words."""

    @F.pandas_udf("struct<buckets: array<int>, shares: array<float>>")
    def shares_of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = Counter((text or "").encode().split())
            numbers = np.array(list(counts.values()), float)
            shares = numbers / subword_numbers(list(counts)) / max(numbers.sum(), 1)
            total = np.zeros(BUCKETS)
            for buckets, owner in subwords(list(counts)):
                np.add.at(total, buckets, shares[owner])
            distinct = np.flatnonzero(total)
            rows.append((distinct.astype(np.int32), total[distinct].astype(np.float32)))
        return pd.DataFrame(rows, columns=["buckets", "shares"])

    return shares_of(text)


@dataclass
class QualityModel:
    """Embeddings projected on the difference of the two classes, and the bias."""

    margins: np.ndarray
    bias: float

    def scores(self, text: Column | str) -> Column:
        """Probability of label 1; null and empty texts get the bias alone."""
        margins, bias = self.margins, self.bias

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[bytes, float] = {}
            for texts in batches:
                means = []
                for group in in_chunks(["" if t is None else t for t in texts]):
                    words = [text.encode().split() for text in group]
                    new = list(set().union(*words) - known.keys())
                    if len(known) + len(new) > CACHE_ENTRIES:
                        known.clear()
                        new = list(set().union(*words))
                    sums = np.zeros(len(new))
                    for buckets, owner in subwords(new):
                        sums += np.bincount(owner, margins[buckets], len(new))
                    known.update(zip(new, (sums / subword_numbers(new)).tolist()))
                    means += [sum(map(known.__getitem__, w)) / max(len(w), 1) for w in words]
                    for word in new:
                        if len(word) > SHORT:  # rarely seen again, and large to keep
                            del known[word]
                yield pd.Series(1 / (1 + np.exp(-(np.array(means, float) + bias))))

        return score(text)


def fit_subwords(
    buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, size: int = 8, epochs: int = 12, rate: float = 20.0
) -> QualityModel:
    """Train the vectors and the softmax on documents given as bucket shares."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    output = rng.normal(0, 1.0, (size, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels.astype(int), minlength=2)[:2] + 0.5).astype(np.float32)
    full = np.array([len(b) > 0 for b in buckets])
    order, batch = np.flatnonzero(full), 32
    steps = max(1, epochs * -(-len(order) // batch))
    done = 0
    for _ in range(epochs):
        rng.shuffle(order)
        for low in range(0, len(order), batch):
            chosen = order[low : low + batch]
            at = np.concatenate([buckets[i] for i in chosen])
            weight = np.concatenate([shares[i] for i in chosen])[:, None]
            lengths = [len(buckets[i]) for i in chosen]
            means = np.add.reduceat(vectors[at] * weight, np.cumsum([0, *lengths[:-1]]))
            logits = means @ output + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen].astype(int)] -= 1
            now = rate * (1 - done / steps)
            back = np.repeat(error @ output.T, lengths, 0) * weight * now
            output -= 0.01 * now * means.T @ error / len(chosen)
            bias -= 0.01 * now * error.mean(0)
            np.subtract.at(vectors, at, back)
            done += 1
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = 4_000, **options: float) -> QualityModel:
    """Fit on ``labels`` (``doc_id``, ``quality``) and the texts they name.

    At most ``max_labelled`` labelled documents take part, drawn by a hash of their
    ids, so the driver holds a bounded sample.  Rows with a null label or id and
    labels without a document take no part; without any, every score is 0.5.
    """
    drawn = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_labelled)
    )
    found = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = found.select("doc_id", "label", subword_shares("text").alias("words")).select("doc_id", "label", "words.*")
    table = rows.toArrow().sort_by("doc_id")
    if not len(table):
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    buckets = [np.asarray(b.values) for b in table["buckets"]]
    shares = [np.asarray(s.values) for s in table["shares"]]
    return fit_subwords(buckets, shares, np.array(table["label"].to_pylist()), **options)
