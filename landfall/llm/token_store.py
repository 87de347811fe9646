"""Token ids in files of directly addressable codes.

An id is split into bytes, lowest first.  Level 0 holds the lowest byte of every
token; a bitmap beside it marks the tokens that go on, and their next bytes stand
without gaps in level 1, and so on.  Each bitmap has a rank directory (the marks
before every 512th place), so the place of a token's next byte is one lookup and
any token is read without decoding its neighbours.

The codes of a document are one value of a Parquet table, written by Spark's
committer to any store that Spark can write, in ascending document order.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.byte_pairs import byte_letters
from landfall.llm.fragments import TOGETHER, FragmentEncoder, packed

BLOCK = 512
BARE_WORDS = 300_000

# Latin letters, each with one lower-case form, then signs that can't begin a contraction.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
LETTER_OF_BYTE = {byte: letter for letter, byte in byte_letters().items()}


def pack(ids: np.ndarray) -> bytes:
    """Codes of a document's ids: token count, level sizes, then each level's bytes, bitmap and ranks."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.add.reduceat(more, np.arange(0, len(more), BLOCK)).cumsum()[:-1]]) if len(more) else []
        levels.append((rest.astype(np.uint8).tobytes(), bits.tobytes(), np.asarray(ranks, "<u4").tobytes()))
        if not more.any():
            break
        rest = rest[more] >> 8
    sizes = [len(level[0]) for level in levels]
    return struct.pack(f"<B{len(sizes)}I", len(sizes), *sizes) + b"".join(part for level in levels for part in level)


def levels_of(codes: bytes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Views of each level's bytes, bitmap and rank directory; nothing is decoded."""
    sizes = struct.unpack_from(f"<{codes[0]}I", codes, 1)
    at, out = 1 + 4 * codes[0], []
    for n in sizes:
        parts = []
        for kind, count in ((np.uint8, n), (np.uint8, -(-n // 8)), (np.dtype("<u4"), -(-n // BLOCK))):
            parts.append(np.frombuffer(codes, kind, count, at))
            at += parts[-1].nbytes
        out.append(tuple(parts))
    return out


def unpack(codes: bytes) -> np.ndarray:
    """All ids of a document."""
    levels = levels_of(codes)
    ids = np.zeros(0, np.uint32)
    for values, bits, _ in reversed(levels):
        own = values.astype(np.uint32)
        if len(ids):
            own[np.unpackbits(bits, count=len(values), bitorder="little").astype(bool)] |= ids << 8
        ids = own
    return ids


def token_at(codes: bytes, position: int) -> int:
    """One id, read through the rank directories."""
    value = shift = 0
    for values, bits, ranks in levels_of(codes):
        value |= int(values[position]) << shift
        if not bits[position >> 3] >> (position & 7) & 1:
            break
        start = position // BLOCK * BLOCK
        before = np.unpackbits(bits[start >> 3 : (position >> 3) + 1], bitorder="little")[: position - start]
        position, shift = int(ranks[start // BLOCK]) + int(before.sum()), shift + 8
    return value


class WordIds(FragmentEncoder):
    """Ids under a tokenizer that lowers letters and drops white space, from the ids of the words.

    Words in lower case and without signs repeat most, so their ids stay in the worker from task to task.
    """

    remembered = 400_000

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.bare: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return super().__getstate__() | {"bare": {}}

    def fragments(self, text: str) -> Iterator[list[str]]:
        words = text.replace("\n", " ").split(" ")
        for start in range(0, len(words), TOGETHER):
            yield words[start : start + TOGETHER]

    def learn(self, new: list[str]) -> None:
        """Plain letters go straight to the tokenizer's model, signs after them apart; the rest takes the whole way."""
        known, bare, tokenize, rest = self.known, self.bare, self.library.model.tokenize, []
        if len(bare) > BARE_WORDS:
            bare.clear()
        for word in new:
            match = PLAIN.fullmatch(word)
            if match is None:
                rest.append(word)
                continue
            letters, after = match.groups()
            if after not in known:
                super().learn([after])
            letters = letters.lower()
            ids = bare.get(letters)
            if ids is None:
                spelled = letters if letters.isascii() else letters.encode().decode("latin-1").translate(LETTER_OF_BYTE)
                ids = bare[letters] = packed([token.id for token in tokenize(spelled)])
            known[word] = ids + known[after]
        super().learn(rest)


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode every text, end it with ``end_id`` and store the codes in ascending ``doc_id`` order.

    Null and empty texts hold the end id alone.  Rows without a ``doc_id`` have no
    place in the order and are left out; rows that share one stay apart.
    """
    words = documents.sparkSession.sparkContext.broadcast(WordIds(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            codes, starts, counts = [], [], []
            for packed in words.value.encode(["" if t is None else t for t in batch["text"]]):
                ids = np.frombuffer(packed + end, "<u4")
                codes.append(pack(ids))
                starts.append(start)
                counts.append(len(ids))
                start += len(ids)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part, "part_start": starts, "n_tokens": counts, "codes": codes})
        words.value.release()

    ordered = (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInPandas(encode, "doc_id bigint, part int, part_start bigint, n_tokens bigint, codes binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``codes``.

    Only one row per written part (a file) is summed and broadcast to place the parts.
    """
    stored = spark.read.parquet(path)
    sizes = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    starts, total = [], 0
    for part in sorted(sizes):
        starts.append((part, total))
        total += sizes[part]
    placed = F.broadcast(spark.createDataFrame(starts, "part int, before bigint"))
    return stored.join(placed, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "codes"
    )


def packed_ids(codes: Column | str) -> Column:
    """All ids of a document as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def ids_of(codes: pd.Series) -> pd.Series:
        return pd.Series([unpack(c).astype("<u4").tobytes() for c in codes], dtype=object)

    return ids_of(codes)


def id_at(codes: Column | str, position: Column | str) -> Column:
    """The id at a position of a document (from 0); null outside it."""

    @F.pandas_udf("bigint")
    def pick(codes: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series(
            [token_at(c, int(p)) if 0 <= p < struct.unpack_from("<I", c, 1)[0] else None for c, p in zip(codes, positions)],
            dtype="Int64",
        )

    return pick(codes, position)
