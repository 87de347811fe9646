"""How well the rest of the corpus predicts a document: stupid-backoff scores.

A word after its context scores count(context + word) / count(context).  Where the
corpus has no such n-gram, the context loses its first word and the score is
multiplied by ``BACKOFF``.  A document's own n-grams don't count for it, so a text
is judged by all others.

The n-grams of a batch of documents are exploded to parts by hash.  Each part is one
partition of the count table, joined to the n-grams that every batch sent there.
The counts go back to their batches and are summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import WordHashes, in_chunks, loosen, lower_ascii, mix, runs, squeeze

BACKOFF = 0.4
ORDER = 3
PART_GRAMS = 4_000_000

BATCH = "batch bigint, doc_ids binary, lengths binary, vocabulary binary, words binary, n_words bigint"


def word_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents in batches of a few megabytes, each word a place in its batch's vocabulary."""
    known, batch = WordHashes(), TaskContext.get().partitionId() << 32
    for frame in frames:
        at = 0
        for texts in in_chunks(["" if t is None else t for t in frame["text"]]):
            hashes = [known.of(lower_ascii(text).split()) for text in texts]
            vocabulary, words, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            by_count = np.argsort(-counts, kind="stable")  # frequent words get small places, which compress well
            rank = np.empty(len(by_count), "<u4")
            rank[by_count] = np.arange(len(by_count))
            yield pd.DataFrame(
                {
                    "batch": [batch],
                    "doc_ids": [frame["doc_id"].iloc[at : at + len(texts)].to_numpy("<i8").tobytes()],
                    "lengths": [np.array([len(h) for h in hashes], "<u4").tobytes()],
                    "vocabulary": [squeeze(vocabulary[by_count])],
                    "words": [squeeze(rank[words])],
                    "n_words": [len(words)],
                }
            )
            batch, at = batch + 1, at + len(texts)


class Grams:
    """The n-grams of a batch: for each order where they end, and the distinct hashes with their counts."""

    def __init__(self, lengths: bytes, vocabulary: bytes, words: bytes, bits: int) -> None:
        self.lengths = np.frombuffer(lengths, "<u4").astype(np.int64)
        hashes = loosen(vocabulary, "<u8")[loosen(words, "<u4")]
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        place = np.arange(len(hashes)) - np.repeat(self.lengths.cumsum() - self.lengths, self.lengths)
        # An n-gram ends at each place that has enough words before it in its document.
        self.ends = [np.flatnonzero(place >= order - 1) for order in range(1, ORDER + 1)]
        grams = [mix(runs(hashes, order)[ends - order + 1] + np.uint64(order)) for order, ends in enumerate(self.ends, 1)]
        short = np.concatenate(grams) >> np.uint64(64 - bits)
        self.distinct, self.which, self.counts = np.unique(short, return_inverse=True, return_counts=True)


def hash_bits(n_grams: int) -> int:
    """Bits of a hash under which about one n-gram in a million shares its hash with another, at any corpus size."""
    return min(64, max(1, n_grams).bit_length() + 20)


def gram_parts(parts: int, bits: int):
    edges = (np.arange(parts, dtype=object) * (1 << bits) // parts).astype(np.uint64)

    def explode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for batch, lengths, vocabulary, words in zip(*(frame[c] for c in ("batch", "lengths", "vocabulary", "words"))):
                grams = Grams(lengths, vocabulary, words, bits)
                cuts = np.append(np.searchsorted(grams.distinct, edges), len(grams.distinct))
                places = list(zip(cuts[:-1], cuts[1:]))
                yield pd.DataFrame(
                    {
                        "part": np.arange(parts, dtype=np.int32),
                        "batch": batch,
                        "grams": [squeeze(np.diff(grams.distinct[a:b], prepend=np.uint64(0))) for a, b in places],
                        "counts": [squeeze(grams.counts[a:b].astype("<u4")) for a, b in places],
                    }
                )

    return explode


def count_part(rows: pd.DataFrame) -> pd.DataFrame:
    """One partition of the count table, looked up for every n-gram that was sent to it."""
    grams = [loosen(g, "<u8").cumsum(dtype=np.uint64) for g in rows["grams"]]
    _, which = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(which, np.concatenate([loosen(c, "<u4") for c in rows["counts"]])).astype("<u4")[which]
    parts = np.split(totals, np.cumsum([len(g) for g in grams])[:-1])
    return pd.DataFrame({"part": rows["part"], "batch": rows["batch"], "totals": [squeeze(t) for t in parts]})


def document_scores(n_words: int, bits: int):
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                grams = Grams(row.lengths, row.vocabulary, row.words, bits)
                totals = np.concatenate([loosen(t["totals"], "<u4") for t in row.parts]).astype(np.int64)
                size, documents = len(grams.document), len(grams.lengths)
                others = np.zeros((ORDER + 1, size), np.int64)  # by order and place, without the document's own
                start = 0
                for order, ends in enumerate(grams.ends, 1):
                    which = grams.which[start : start + len(ends)]
                    start += len(ends)
                    _, own, counts = np.unique(grams.document[ends] * len(totals) + which, return_inverse=True, return_counts=True)
                    others[order, ends] = totals[which] - counts[own]
                logs, open_places = np.zeros(size), np.ones(size, bool)
                for order in range(ORDER, 0, -1):
                    fits = open_places & (others[order] > 0)
                    at = np.flatnonzero(fits)
                    below = others[order - 1, at - 1] if order > 1 else (n_words - grams.lengths[grams.document[at]])
                    logs[at] = np.log(others[order, at] / below) + (ORDER - order) * np.log(BACKOFF)
                    open_places &= ~fits
                # A word that no other document has counts as seen once in one word more than there are.
                logs[open_places] = ORDER * np.log(BACKOFF) - np.log(n_words + 1)
                yield pd.DataFrame(
                    {
                        "doc_id": np.frombuffer(row.doc_ids, "<i8"),
                        "n_words": grams.lengths,
                        "log_score": np.bincount(grams.document, logs, documents),
                    }
                )

    return score


def backoff_scores(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score``, the sum of its words' log scores, of every document.

    Words are split at white space, A-Z in lower case.  Null and empty texts have no
    words and score 0.  Rows without a ``doc_id`` are left out.  Intermediate tables
    are written under ``folder``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    texts.mapInPandas(word_batches, BATCH).write.option("compression", "zstd").parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    n_words = batches.agg(F.sum("n_words")).first()[0] or 0
    parts, bits = max(1, -(-n_words * ORDER // PART_GRAMS)), hash_bits(n_words * ORDER)
    grams = batches.select("batch", "lengths", "vocabulary", "words").mapInPandas(
        gram_parts(parts, bits), "part int, batch bigint, grams binary, counts binary"
    )
    totals = grams.groupBy("part").applyInPandas(count_part, "part int, batch bigint, totals binary")
    by_batch = totals.groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("parts"))
    return batches.join(by_batch, "batch").mapInPandas(
        document_scores(n_words, bits), "doc_id bigint, n_words bigint, log_score double"
    )
