"""Find benchmark questions and answers inside documents.

The items' word windows form one Aho-Corasick automaton.  Each text is normalised
and scanned once; the hits are mapped back to the words and places of the original.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import frees_memory

WINDOW = 13

# Bytes that may stand in a word (digits, letters and all parts of non-ASCII
# characters, A-Z as a-z); every other byte separates words.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
HITS = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: int, end: int>>>"


def item_windows(text: str | None) -> set[bytes]:
    """The windows of an item: ``WINDOW`` consecutive words, or all of them if there are fewer."""
    words = (text or "").encode().translate(NORMAL).split()
    return {b" ".join(words[i : i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1))} if words else set()


def automaton(items: list[tuple[str, str]]) -> ahocorasick.Automaton:
    """The automaton over all windows; each leads to its word count and the items that hold it."""
    owners: dict[bytes, list[str]] = {}
    for item, text in items:
        for window in item_windows(text):
            owners.setdefault(window, []).append(item)
    machine = ahocorasick.Automaton()
    for window, names in owners.items():
        # The library takes str; latin-1 keeps one character for each byte.
        machine.add_word(f" {window.decode('latin-1')} ", (len(window.split()), names))
    machine.make_automaton()
    return machine


def scan(text: str, machine: ahocorasick.Automaton) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Word count, words hit, items found and the hit stretches of the original text in characters."""
    data = text.encode()
    clean = data.translate(NORMAL)
    words = clean.split()
    joined = b" " + b" ".join(words) + b" "
    if not words or not len(machine):
        return len(words), 0, [], []
    found = list(machine.iter(joined.decode("latin-1")))
    if not found:
        return len(words), 0, [], []
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)  # the space after word i is ends[i + 1]
    change, items = np.zeros(len(words) + 1, np.int64), set()
    for at, (length, names) in found:
        last = int(np.searchsorted(ends, at))
        change[last - length] += 1
        change[last] -= 1
        items.update(names)
    hit = np.concatenate([[0], change[:-1].cumsum() > 0, [0]]).astype(np.int8)
    starts, stops = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    letter = np.concatenate([[0], np.frombuffer(clean, np.uint8) != 32, [0]]).astype(np.int8)
    first, after = np.flatnonzero(np.diff(letter) == 1), np.flatnonzero(np.diff(letter) == -1)
    characters = np.concatenate([[0], ((np.frombuffer(data, np.uint8) & 0xC0) != 0x80).cumsum()])
    spans = [(int(characters[first[a]]), int(characters[after[b - 1]])) for a, b in zip(starts, stops)]
    return len(words), int(hit.sum()), sorted(items), spans


def benchmark_hits(text: Column | str, items: list[tuple[str, str]]) -> Column:
    """Scan a text column for the items of one block; see ``find_benchmarks``."""

    @F.pandas_udf(HITS)
    @frees_memory
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = automaton(items)
        for texts in batches:
            rows = [scan("" if t is None else t, machine) for t in texts]
            frame = pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])
            frame["spans"] = [[{"start": a, "end": b} for a, b in spans] for spans in frame["spans"]]
            yield frame

    return hits(text)


def benchmark_items(benchmark: DataFrame, max_bytes: int) -> list[tuple[str, str]]:
    """The items for the automaton, refused when their texts exceed ``max_bytes``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    items = items.where(F.col("item").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"benchmark texts take {size} bytes, above {max_bytes}; scan the documents with parts of the benchmark")
    return sorted((r["item"], r["text"]) for r in items.collect())


def find_benchmarks(documents: DataFrame, benchmark: DataFrame, max_bytes: int = 16_000_000) -> DataFrame:
    """Add ``hits`` to the documents: word counts, found items and hit stretches.

    Test sets are small and do not grow with the corpus; their size is checked
    against ``max_bytes`` before every task gets them.  Null and empty texts have no
    words and no hits; an item without words or without an id is never found.
    """
    return documents.withColumn("hits", benchmark_hits("text", benchmark_items(benchmark, max_bytes)))


def contaminated(hits: str = "hits") -> Column:
    """Whether at least a twentieth of a document's words stem from the benchmark."""
    n_hit, n_words = F.col(f"{hits}.n_hit"), F.col(f"{hits}.n_words")
    return (n_hit > 0) & (20 * n_hit >= n_words)
