"""Reproducible synthetic values: words, dates, uniform numbers and labels.

Every value is a function of a seed, the row's key columns and a field label,
drawn with ``xxhash64`` inside the JVM.  Nothing depends on partitioning or
task order, so the same seed and keys give the same rows however the work is
split, and there is no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS_62 = (1 << 62) - 1
BITS_53 = (1 << 53) - 1
BITS_48 = (1 << 48) - 1
# Base-26 digits as ``conv`` writes them, and the letters they stand for.
BASE26_DIGITS = "0123456789abcdefghijklmnop"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def draw(seed: int, keys: list[Column], label: str, *extra: Column) -> Column:
    """A non-negative 62-bit integer determined by seed, keys, label and extras."""
    return F.xxhash64(F.lit(seed), F.lit(label), *keys, *extra).bitwiseAND(F.lit(BITS_62))


def unit(seed: int, keys: list[Column], label: str) -> Column:
    """A uniform double in [0, 1)."""
    return F.xxhash64(F.lit(seed), F.lit(label), *keys).bitwiseAND(F.lit(BITS_53)).cast("double") / float(1 << 53)


def word(seed: int, keys: list[Column], label: str, i: Column) -> Column:
    """One word of 3-10 letters a-z followed by a space.

    One 62-bit draw gives the length (3 bits) and a number below 26**10 whose
    ten base-26 digits (``conv``) become letters (``translate``).  Built-in
    expressions only, so the whole record stays in generated code.
    """
    h = draw(seed, keys, label, i)
    length = (h % 8 + 3).cast("int")
    body = F.shiftright(h, 3) % (26**10)
    digits = F.lpad(F.conv(body.cast("string"), 10, 26), 10, "0")
    letters = F.translate(F.lower(digits), BASE26_DIGITS, LETTERS)
    return F.concat(F.substring(letters, F.lit(1), length), F.lit(" "))


def words(seed: int, keys: list[Column], label: str, n: int) -> Column:
    """``n`` words of 3-10 letters a-z, each followed by one space."""
    if n == 1:
        return word(seed, keys, label, F.lit(0))
    indexes = F.sequence(F.lit(0), F.lit(n - 1))
    return F.array_join(F.transform(indexes, lambda i: word(seed, keys, label, i)), "")


def calendar_date(seed: int, keys: list[Column], label: str, first_year: int = 1950, last_year: int = 2018) -> Column:
    """A real date: a year in [first_year, last_year], then a day of that year, as y-M-d."""
    years = last_year - first_year + 1
    year = (draw(seed, keys, label + ".year") % years + first_year).cast("int")
    start = F.make_date(year, F.lit(1), F.lit(1))
    days_in_year = F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), start)
    day = (draw(seed, keys, label + ".day") % days_in_year).cast("int")
    return F.date_format(F.date_add(start, day), "y-M-d")


def uniform_double(seed: int, keys: list[Column], label: str, lo: float, hi: float) -> Column:
    """A double in [lo, hi)."""
    return F.lit(lo) + unit(seed, keys, label) * F.lit(hi - lo)


def uniform_long(seed: int, keys: list[Column], label: str, lo: int, hi: int) -> Column:
    """An integer in [lo, hi)."""
    return (draw(seed, keys, label) % (hi - lo) + lo).cast("bigint")


def choice(seed: int, keys: list[Column], label: str, labels: list[str]) -> Column:
    """One of ``labels``, each equally likely."""
    options = F.array(*[F.lit(x) for x in labels])
    return F.element_at(options, (draw(seed, keys, label) % len(labels) + 1).cast("int"))
