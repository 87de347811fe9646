"""Draw the documents that look most like a target corpus.

Every text becomes a histogram of its word runs over a fixed number of buckets.  A
bucket's gain is how much more of the target than of the corpus falls into it, on a
logarithmic scale.  A document's gains, summed, are its weight; seeded noise makes
the ranking a draw without replacement in which heavier documents are likelier.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from landfall.llm.texts import lower_ascii

BETWEEN = re.compile(r"[^a-z0-9\x80-\U0010ffff]+")
PIECE_CHARS = 1_000_000
HISTOGRAM = "struct<n_words: bigint, n_features: bigint, buckets: array<int>, counts: array<int>>"


def pieces(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut between words."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = BETWEEN.search(text, start + PIECE_CHARS)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def features(text: str, splitter: pre_tokenizers.Split, longest: int) -> Iterator[list[bytes]]:
    """Every run of 1 to ``longest`` words, its words joined by one space, in lists of bounded size."""
    carried: list[str] = []
    for piece in pieces(lower_ascii(text).decode()):
        before = len(carried)
        piece = " ".join([*carried, piece])
        places = [place for _, place in splitter.pre_tokenize_str(piece)]
        yield [piece[start:end].encode() for start, end in places[before:]]
        for width in range(2, longest + 1):
            windows = zip(places[max(0, before - width + 1) :], places[max(width - 1, before) :])
            yield [BETWEEN.sub(" ", piece[start:end]).encode() for (start, _), (_, end) in windows]
        carried = [piece[start:end] for start, end in places[max(0, len(places) - longest + 1) :]]


def histogram(text: Column | str, longest: int, buckets: int) -> Column:
    """Number of words and features of a text, and how many features fall into each of its buckets."""

    @F.pandas_udf(HISTOGRAM)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        splitter = pre_tokenizers.Split(Regex(r"[^a-z0-9\x{80}-\x{10ffff}]+"), "removed")
        for texts in batches:
            rows = []
            for text in texts:
                n_words, total, found = 0, 0, []
                for number, group in enumerate(features(text or "", splitter, longest)):
                    n_words += len(group) if number % longest == 0 else 0
                    total += len(group)
                    hashes = np.fromiter(map(zlib.crc32, group), np.int64, len(group))
                    found.append(np.stack(np.unique(hashes % buckets, return_counts=True)))
                places, counts = np.hstack(found)
                if len(found) > 1:
                    places, index = np.unique(places, return_inverse=True)
                    counts = np.bincount(index, counts, len(places))
                rows.append((n_words, total, places.astype(np.int32), counts.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "buckets", "counts"])

    return count(text)


def bucket_totals(histograms: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket over all rows; a task sends one row per bucket at most."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            if len(batch):
                np.add.at(totals, np.concatenate(batch["buckets"].to_list()), np.concatenate(batch["counts"].to_list()))
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": used, "n": totals[used]})

    parts = histograms.select("buckets", "counts").mapInPandas(add, "bucket int, n bigint")
    totals = np.zeros(buckets)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, add-one smoothed."""
    more = (target + 1) * (corpus.sum() + len(corpus))
    less = (corpus + 1) * (target.sum() + len(target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in more / less], np.int64)


def summed_gains(buckets: Column | str, counts: Column | str, gains: np.ndarray) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(gains)

    @F.pandas_udf("bigint")
    def weigh(buckets: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([int(shared.value[b] @ n.astype(np.int64)) for b, n in zip(buckets, counts)], dtype="int64")

    return weigh(buckets, counts)


def seeded_noise(doc_id: Column | str, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and the document's id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))


def ranked(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``rows`` with ``place``, their number from 1 in the given order over the whole table.

    Rows are sorted in ranges and stored under ``path``; only one count per range is
    summed, so no task holds them all.
    """
    spark = rows.sparkSession
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    starts, before = [], 0
    for row in sorted(stored.groupBy("_range").count().collect()):
        starts.append((row["_range"], before))
        before += row["count"]
    placed = stored.join(F.broadcast(spark.createDataFrame(starts, "_range bigint, _before bigint")), "_range")
    inside = F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("place", F.col("_before") + inside + 1).drop("_at", "_range", "_before")


def resample(
    documents: DataFrame,
    target: DataFrame,
    folder: str,
    longest: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` numbers the drawn documents from 1, best score first, ties by ``doc_id``;
    it is null for those not drawn.  Drawn are ``percent`` hundredths of the documents
    with at least ``least_words`` words.  Words are letters a-z, digits and characters
    beyond ASCII; A-Z count as a-z.  Null, empty and wordless texts have weight 0 and
    are never drawn unless ``least_words`` is 0.  Repeated rows count and rank each for
    itself, rows without an id as those with an empty one.  An empty ``target`` leaves
    the smoothing alone to tell buckets apart.  Intermediate tables go under ``folder``.
    """
    spark = documents.sparkSession
    documents.select("doc_id", histogram("text", longest, buckets).alias("h")).select("doc_id", "h.*").write.parquet(f"{folder}/histograms")
    counted = spark.read.parquet(f"{folder}/histograms")
    wanted = bucket_totals(target.select(histogram("text", longest, buckets).alias("h")).select("h.*"), buckets)
    gains = bucket_gains(bucket_totals(counted, buckets), wanted)

    eligible = F.col("n_words") >= least_words
    scored = counted.select("doc_id", "n_words", "n_features", summed_gains("buckets", "counts", gains).alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + seeded_noise("doc_id", seed)).withColumn("_out", ~eligible)
    drawn = counted.where(eligible).count() * percent // 100
    placed = ranked(scored, [F.col("_out"), F.col("score").desc(), F.col("doc_id")], f"{folder}/ranked")
    return placed.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("_out", "place")
