"""Passages that already occur earlier in the corpus, by seed and extend.

Winnowing picks an anchor, a short run of words, in every window of ``WINDOW``
words; equal windows pick equal anchors.  Occurrences of an anchor are joined and each
match is extended to both sides, as far as windows around the anchor reach.  Equal
surroundings settle all of an anchor's windows at once.  Where an anchor occurs in
different surroundings, the match ends somewhere in between, and its windows are
compared one by one.  The repeated windows together are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.llm.texts import WordHashes, mix, runs

WINDOW, SEED = 20, 10
REACH = WINDOW - SEED + 1


def word_hashes(text: str | None, words: WordHashes) -> np.ndarray:
    return words.of((text or "").encode().split())


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seed, surroundings, first window and window count of each anchor of a document."""
    if len(hashes) < WINDOW:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    seeds, windows = runs(hashes, SEED), runs(hashes, WINDOW)
    chosen = np.lib.stride_tricks.sliding_window_view(seeds, REACH).argmin(1) + np.arange(len(windows))
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    count = np.diff(np.append(first, len(windows)))
    # The first and the last window overlap, so together they fix every word between.
    around = mix(windows[first] * np.uint64(0x9E3779B97F4A7C15) + windows[first + count - 1] + count.astype(np.uint64))
    return seeds[chosen[first]], around, first, count


def settle(seed: np.ndarray, around: np.ndarray, doc: np.ndarray, content: np.ndarray, first: np.ndarray, count: np.ndarray) -> pd.DataFrame:
    """Mark the later ones of equal places within a batch, so that a common passage leaves it as one row.

    A marked place gets a seed of its own and waits for nobody.  Repeated rows have the
    same places, and none of them is later than the other.
    """
    order = np.lexsort((first, doc, around, seed))
    seed, around, doc, content, first, count = (x[order] for x in (seed, around, doc, content, first, count))
    new = np.concatenate([[True], (seed[1:] != seed[:-1]) | (around[1:] != around[:-1])])[: len(seed)]
    earliest = np.maximum.accumulate(np.where(new, np.arange(len(seed)), 0))
    later = (doc != doc[earliest]) | (first != first[earliest])
    seed = np.where(later, mix(doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + first.astype(np.uint64)), seed)
    return pd.DataFrame(
        {"seed": seed.view(np.int64), "around": around.view(np.int64), "doc_id": doc, "content": content, "first": first.astype(np.int32), "count": count.astype(np.int32), "later": later}
    )


PLACES = "seed bigint, around bigint, doc_id bigint, content bigint, first int, count int, later boolean"


def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors of whole documents."""
    words = WordHashes()
    for frame in frames:
        found = [anchors(word_hashes(text, words)) for text in frame["text"]]
        doc, content = (np.repeat(frame[name].to_numpy(np.int64), [len(f[0]) for f in found]) for name in ("doc_id", "content"))
        seed, around, first, count = (np.concatenate([f[i] for f in found]) for i in range(4))
        yield settle(seed, around, doc, content, first, count)


def open_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The single windows of the anchors in ``open``."""
    words = WordHashes()
    for frame in frames:
        keys, docs, contents, starts = [np.empty(0, np.uint64)], *([np.empty(0, np.int64)] for _ in range(3))
        for doc, content, text, ranges in zip(frame["doc_id"], frame["content"], frame["text"], frame["open"]):
            windows = runs(word_hashes(text, words), WINDOW)
            at = np.concatenate([np.arange(r["first"], r["first"] + r["count"]) for r in ranges])
            keys.append(windows[at])
            docs.append(np.full(len(at), doc, np.int64))
            contents.append(np.full(len(at), content, np.int64))
            starts.append(at)
        key, doc, content, start = map(np.concatenate, (keys, docs, contents, starts))
        yield settle(key, np.zeros(len(key), np.uint64), doc, content, start, np.ones(len(key), np.int64))


def after_earliest(equal: WindowSpec) -> Column:
    """Whether a place comes after the earliest of ``equal`` ones, which are in order."""
    return (F.first("doc_id").over(equal) != F.col("doc_id")) | (F.first("first").over(equal) != F.col("first"))


def repeated_ranges(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``content`` and ``repeats``: ranges of window starts whose words also start earlier.

    Earlier means a smaller ``doc_id`` or the same document before.  Documents without
    repeats have no row.  ``documents`` must hold ``doc_id`` (not null), ``text`` and
    its hash ``content``, which tells texts with the same ``doc_id`` apart.
    """
    spark = documents.sparkSession
    by_place = Window.partitionBy("seed").orderBy("around", "doc_id", "first")
    everywhere = by_place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    several = F.first("around").over(everywhere) != F.last("around").over(everywhere)
    equal = Window.partitionBy("seed", "around").orderBy("doc_id", "first")
    judged = documents.mapInPandas(places, PLACES).withColumn("open", several).select(
        "doc_id", "content", "first", "count", (F.col("later") | after_earliest(equal)).alias("later"), "open"
    )
    judged.where("later or open").write.parquet(f"{folder}/places")
    known = spark.read.parquet(f"{folder}/places")
    place = F.struct("first", "count")
    unsettled = known.where("not later").groupBy("doc_id", "content").agg(F.collect_set(place).alias("open"))
    single = documents.join(unsettled, ["doc_id", "content"]).mapInPandas(open_windows, PLACES)
    again = single.select(
        "doc_id", "content", "first", "count",
        (F.col("later") | after_earliest(Window.partitionBy("seed").orderBy("doc_id", "first"))).alias("later"),
    )
    repeated = known.where("later").drop("later", "open").union(again.where("later").drop("later"))
    return repeated.groupBy("doc_id", "content").agg(F.collect_set(place).alias("repeats"))


def without_repeats(text: Column | str, repeats: Column | str) -> Column:
    """``n_words``, ``n_removed`` and ``kept``: the words no repeat covers, joined by one space."""

    @F.pandas_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def clean(texts: pd.Series, rows: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, rows):
            words = (text or "").encode().split()
            gone = 0
            if ranges is not None and len(ranges):
                change = np.zeros(len(words) + 1, np.int64)
                first = np.array([r["first"] for r in ranges])
                np.add.at(change, first, 1)
                np.add.at(change, first + np.array([r["count"] for r in ranges]) + WINDOW - 1, -1)
                stay = change[:-1].cumsum() == 0
                gone = int((~stay).sum())
                kept = [word for word, stays in zip(words, stay.tolist()) if stays]
            else:
                kept = words
            out.append((len(words), gone, b" ".join(kept).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return clean(text, repeats)


def drop_repeated_passages(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the text without repeats) of every document.

    A word goes when a window of ``WINDOW`` consecutive words around it also starts
    earlier in the corpus.  Words are split at ASCII white space and compared as
    they are.  Null and empty texts have no words; shorter texts stay whole.  Repeated
    rows are no repeats of each other: all of them keep their words.  Rows without a
    ``doc_id`` are left out.  Intermediate tables are written under ``folder``.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("content"))
    texts = texts.where("doc_id is not null")
    joined = texts.join(repeated_ranges(texts, folder), ["doc_id", "content"], "left")
    return joined.select("doc_id", without_repeats("text", "repeats").alias("w")).select("doc_id", "w.*")
