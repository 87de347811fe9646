"""Find and collapse stretches of words that repeat periodically.

A maximal pair is two places of a text from which the same words follow, with
different words before the two and after the two.  If the places lie at most a
third of the common words apart, both copies overlap in one periodic stretch that
starts at the first place, ends with the second copy and can't be extended.

The pairs come from the tree of common beginnings (LCP intervals) over the sorted
suffixes, built from the longest beginnings up.  Each interval lists its places in
text order, each with the class of its left word.  Two places of one stretch, a
period apart, have no third place of their interval between them, so a place joining
an interval is compared with its two neighbours only, and the work stays in
proportion to the text's length times its logarithm.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

REPEATS = 4  # a run holds its period at least this often
LEAST = 6  # and at least this many words
SHARED = LEAST - 1  # words that the two places of any such run have in common, at least

Run = tuple[int, int, int]  # first word, number of words, period
REPORT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, strongest: int, collapsed: string>"


def pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks of pairs of ranks."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    """The rank ``by`` places later, counted from 1; 0 beyond the end."""
    out = np.zeros_like(ranks)
    out[: len(ranks) - by] = ranks[by:] + 1
    return out


def sorted_suffixes(words: np.ndarray) -> np.ndarray | None:
    """Places of the text sorted by what follows them; None if no ``SHARED`` words occur twice."""
    twos = pair_ranks(words, shifted(words, 1))
    fours = pair_ranks(twos, shifted(twos, 2))
    ranks, known = pair_ranks(fours, shifted(words, 4)), SHARED
    if ranks.max() == len(ranks) - 1:
        return None
    while ranks.max() < len(ranks) - 1:
        ranks = pair_ranks(ranks, shifted(ranks, known))
        known *= 2
    return np.argsort(ranks)


def common_beginnings(words: list[int], suffixes: list[int]) -> list[int]:
    """How many words each sorted suffix shares with the one before it."""
    n, shared = len(words), 0
    before, lengths = [-1] * n, [0] * n
    for left, right in zip(suffixes, suffixes[1:]):
        before[right] = left
    for place in range(n):
        other = before[place]
        if other < 0:
            shared = 0
            continue
        limit = n - max(place, other)
        while shared < limit and words[place + shared] == words[other + shared]:
            shared += 1
        lengths[place] = shared
        shared = max(shared - 1, 0)
    return [lengths[place] for place in suffixes]


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of a text of word numbers, by start and then period."""
    suffixes = sorted_suffixes(words) if len(words) >= LEAST else None
    if suffixes is None:
        return []
    order, text = suffixes.tolist(), words.tolist()
    depths = common_beginnings(text, order)[1:] + [0]
    left_word = [-1, *text]
    periods: dict[tuple[int, int], int] = {}

    def join(places: list[int], more: list[int], depth: int) -> list[int]:
        """Places of two children of an interval in one list; its maximal pairs that are runs are noted."""
        if len(places) < len(more):
            places, more = more, places
        for place in more:
            at = bisect_left(places, place)
            for other in places[max(at - 1, 0) : at + 1]:
                period = abs(place - other)
                if period * (REPEATS - 1) <= depth and left_word[place] != left_word[other]:
                    start = min(place, other)
                    stretch = (start, start + period + depth)
                    periods[stretch] = min(period, periods.get(stretch, period))
        if len(more) * 16 < len(places):
            for place in more:
                insort(places, place)
        else:
            places += more
            places.sort()
        return places

    open_intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(order, depths):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= max(depth, SHARED):
            inner, siblings = open_intervals.pop()
            places = join(siblings, places, inner)
        if depth >= SHARED:
            open_intervals.append((depth, places))
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def strongest_run(runs: list[Run]) -> int | None:
    """Number of the run that holds its period most often; the earliest of several."""
    return max(range(len(runs)), key=lambda i: (Fraction(runs[i][1], runs[i][2]), -i), default=None)


def kept_words(count: int, runs: list[Run]) -> np.ndarray:
    """Which words stay when every run keeps its first period only."""
    edges = np.zeros(count + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return edges.cumsum()[:count] == 0


def periodic_runs(text: Column | str) -> Column:
    """``n_words``, ``runs``, ``strongest`` (number of a run, from 0) and ``collapsed`` of each text.

    Words are whatever stands between ASCII white space.  A run is a stretch of at least
    six words that repeats its smallest period four times or more and can't be extended.
    ``collapsed`` holds the words that stay when each run keeps its first period, joined
    by one space.  Null, empty and blank texts have no words, no runs, a null
    ``strongest`` and an empty ``collapsed``.
    """

    @F.pandas_udf(REPORT)
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").encode().split()
                numbers: dict[bytes, int] = {}
                coded = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
                runs = find_runs(coded)
                if runs:
                    stay = kept_words(len(words), runs)
                    words = [word for word, kept in zip(words, stay) if kept]
                named = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                rows.append((len(coded), named, strongest_run(runs), b" ".join(words).decode()))
            frame = pd.DataFrame(rows, columns=["n_words", "runs", "strongest", "collapsed"])
            yield frame.astype({"strongest": "Int32"})

    return report(text)
