"""Shared pieces: word splitting, hashing and bounded per-task caches."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from landfall.functions.memory import free_memory

CACHE_ENTRIES = 200_000
LONG_WORD = 100  # bytes; in scripts without spaces a word can be a whole text
CHUNK_CHARS = 6_000_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class WordHashes(dict):
    """64-bit hash of each word (bytes), remembered for the words seen lately unless they are long."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONG_WORD:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHE_ENTRIES:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def lower_ascii(text: str) -> bytes:
    """UTF-8 of the text with A-Z in lower case and every other character as it is."""
    return text.encode().lower()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by doubling: a run is two shorter ones."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    done, width, out, offset = hashes, 1, None, 0
    while True:
        if length & width:
            part = done[offset : offset + len(hashes) - length + 1]
            out = mix(part) if out is None else mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
            offset += width
        if 2 * width > length:
            return out
        done = mix(done[:-width] * np.uint64(0xD6E8FEB86659FD93) + done[width:])
        width *= 2


def squeeze(values: np.ndarray) -> bytes:
    """Compressed integers, each of their bytes stored together."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 1)


def loosen(packed: bytes, kind: str) -> np.ndarray:
    """The integers of ``squeeze``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def in_chunks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts in groups of a few megabytes, so that work tables stay small."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of bounded bytes, unless the session sets its own bound.

    Texts differ in length by orders of magnitude, so Spark's usual bound, a number of
    rows, says little about the memory that a batch takes.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(CHUNK_CHARS))


def frees_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Give a task's memory back to the system once ``work`` is through its batches.

    Spark keeps Python workers for later tasks, and without this each of them would
    hold on to the most that any earlier task took.
    """

    @functools.wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        free_memory()

    return run


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document belongs to the fifth of all documents kept out of training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
