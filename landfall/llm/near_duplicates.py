"""Groups of near-duplicate documents by MinHash with sequential Bayesian checks.

Texts with equal shingle sets become one.  The others are bucketed by bands of their
MinHash signature.  A candidate pair compares its signatures batch by batch and is
dropped as soon as the chance that it is similar enough falls below ``miss``; what
survives is verified on the full shingle sets.

No bucket is expanded into all its pairs.  In two rounds each member is compared with
the leaders of its buckets and joined to the likeliest, which unites the bulk of a large
group.  Only members that still
belong to different groups then meet, in blocks of bounded size.  There the likeliest
pair of a member and a foreign group is verified first, and the others only while the
two are still apart, so no link between groups is lost and each one is found once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import WordHashes, frees_memory, in_chunks, lower_ascii, mix, runs
from landfall.operators.graphs import connected_components

BANDS, ROWS = 40, 6
MARKS = 320  # hash functions to compare; the bands use the first BANDS * ROWS
FINE = 1_000  # for members that still look alike without being joined
STEP = 40
SET_BYTES = 5
BLOCK_BYTES = 4_000_000  # of shingle sets and marks that meet at once
LEADERS = 2
BLOCK = ["band", "row", "column"]


def shingles(text: str | None, width: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; of all words if there are fewer."""
    hashes = words.of(lower_ascii(text or "").split())
    return np.unique(runs(hashes, min(width, len(hashes)))) if len(hashes) else hashes


def signature(found: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    values, low = (found >> np.uint64(32)).astype(np.uint32), np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(low, (values[start : start + 1024, None] * factors + shifts).min(0), out=low)
    return low


def sketch(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text), ``n_shingles``, ``content`` (digest of the set), ``bands`` and ``marks`` (a byte per hash function)."""
    factors, shifts = hash_functions(MARKS, 5)

    @F.pandas_udf("struct<n_shingles: bigint, content: binary, bands: array<bigint>, marks: binary>")
    @frees_memory
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        for texts in (group for batch in batches for group in in_chunks([text or "" for text in batch])):
            rows = []
            for text in texts:
                found = shingles(text, width, words)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                low = signature(found, factors, shifts)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in low[: BANDS * ROWS].reshape(BANDS, ROWS).T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                marks = mix(low.astype(np.uint64)).astype(np.uint8).tobytes()
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), keys.view(np.int64), marks))
            yield pd.DataFrame(rows, columns=["n_shingles", "content", "bands", "marks"])

    return documents.select("doc_id", "version", digest("text").alias("s")).select("doc_id", "version", "s.*")


def with_sets(documents: DataFrame, width: int) -> DataFrame:
    """The documents with their shingle ``set`` in place of the text."""

    @F.pandas_udf("binary")
    @frees_memory
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordHashes()
        for batch in batches:
            yield pd.Series([narrow(shingles(text, width, words)) for text in batch], dtype=object)

    return documents.withColumn("set", packed("text")).drop("text")


def least_matches(similarity: float, miss: float, functions: int = MARKS) -> list[tuple[int, int]]:
    """After each batch of hash functions, the fewest matches that keep a pair in the race.

    With fewer, the posterior chance of at least ``similarity`` (every similarity
    equally likely before) is below ``miss``.
    """
    grid = np.linspace(0, 1, 2001)
    equal = np.clip(grid + (1 - grid) / 256, 1e-12, 1 - 1e-12)
    needs, matches = [], 0
    for seen in range(STEP, functions + 1, STEP):
        for matches in range(matches, seen + 1):
            odds = matches * np.log(equal) + (seen - matches) * np.log1p(-equal)
            odds = np.exp(odds - odds.max())
            if odds[grid >= similarity].sum() >= miss * odds.sum():
                break
        needs.append((seen, matches))
    return needs


def plausible(left: np.ndarray, right: np.ndarray, needs: list[tuple[int, int]]) -> np.ndarray:
    """Which rows of two tables of marks stay in the race to the end."""
    alive, matches, start = np.arange(len(right)), np.zeros(len(right), int), 0
    left = np.broadcast_to(left, right.shape)
    for seen, least in needs:
        matches = matches + (left[alive, start:seen] == right[alive, start:seen]).sum(1)
        alive, matches, start = alive[matches >= least], matches[matches >= least], seen
    return alive


def marks_of(column: pd.Series, functions: int = MARKS) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, functions)


def hash_functions(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    factors, shifts = (rng.integers(0, 1 << 32, count, np.uint64).astype(np.uint32) for _ in range(2))
    return factors | np.uint32(1), shifts


def fine_marks(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``set`` and its ``marks`` under ``FINE`` hash functions, from stored shingle sets."""
    factors, shifts = hash_functions(FINE, 6)

    @F.pandas_udf("binary")
    def digest(packed: pd.Series) -> pd.Series:
        lows = (signature(wide(p) << np.uint64(32), factors, shifts) for p in packed)
        return pd.Series([mix(low.astype(np.uint64)).astype(np.uint8).tobytes() for low in lows], dtype=object)

    return sets.select("doc_id", "set", digest("set").alias("marks"))


def likeliest(pairs: DataFrame, sketches: DataFrame, needs: list[tuple[int, int]]) -> DataFrame:
    """For every ``a`` of the pairs (``a``, ``b``) the ``b`` with the most alike signature, if it stays in the race."""

    @F.pandas_udf("int")
    def matches(left: pd.Series, right: pd.Series) -> pd.Series:
        left, right = marks_of(left), marks_of(right)
        out, alive = np.full(len(left), -1, np.int32), plausible(left, right, needs)
        out[alive] = (left[alive] == right[alive]).sum(1)
        return pd.Series(out)

    left = sketches.select(F.col("doc_id").alias("a"), F.col("marks").alias("marks_a"))
    right = sketches.select(F.col("doc_id").alias("b"), F.col("marks").alias("marks_b"))
    # Spark would run a deterministic function once for the filter and again for the column.
    number = matches.asNondeterministic()("marks_a", "marks_b").alias("n")
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", number).where("n >= 0")
    return compared.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    both = np.sort(np.concatenate([left, right]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` hundredths of their union."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([alike(wide(a), wide(b), percent) for a, b in zip(left, right)], dtype=bool)

    left = sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a"), F.col("n_shingles").alias("n_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b"), F.col("n_shingles").alias("n_b"))
    possible = (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
    right = right.join(pairs.select("b").distinct(), "b", "left_semi")  # so that no other sets are shuffled
    return pairs.join(left, "a").join(right, "b").where(possible).where(similar("set_a", "set_b")).select("a", "b")


def narrow(found: np.ndarray) -> bytes:
    """A shingle set with the low ``SET_BYTES`` bytes of each hash."""
    return np.ascontiguousarray(found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES]).tobytes()


def wide(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // SET_BYTES, 8), np.uint8)
    out[:, :SET_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SET_BYTES)
    return out.view("<u8").ravel()


def leader_pairs(members: DataFrame, groups: DataFrame, number: int) -> DataFrame:
    """Each member of a bucket (``a``) with the bucket's leader (``b``), where their groups differ.

    In the first round one document leads most of the buckets that it is in, so a pair
    is rarely met twice.  Later rounds give every bucket a leader of its own.
    """
    labelled = members.join(groups, "doc_id")
    rank = F.xxhash64("doc_id", "band") if number else F.xxhash64("doc_id")
    leaders = labelled.groupBy("band").agg(
        F.min(F.struct(rank.alias("rank"), "doc_id", "component")).alias("leader"),
        (F.min("component") < F.max("component")).alias("several"),
    )
    met = labelled.join(leaders.where("several").select("band", "leader"), "band").where("component <> leader.component")
    return met.select(F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b")).distinct()


def joined_groups(groups: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``groups`` (``doc_id``, ``component``) after the groups that a link connects became one."""
    left = groups.select(F.col("doc_id").alias("a"), F.col("component").alias("group_a"))
    right = groups.select(F.col("doc_id").alias("b"), F.col("component").alias("group_b"))
    edges = links.join(left, "a").join(right, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct()
    merged = connected_components(edges, folder).select(F.col("node").alias("component"), F.col("component").alias("root"))
    return groups.join(merged, "component", "left").select("doc_id", F.coalesce("root", "component").alias("component"))


def remaining_links(
    members: DataFrame, groups: DataFrame, bands: DataFrame, sets: DataFrame, needs: list[tuple[int, int]], percent: int
) -> DataFrame:
    """Verified pairs that connect the groups which still share a bucket.

    The members outside a bucket's largest group meet all others.  Both sides are dealt
    to blocks by their size, so one block fits into memory whatever the bucket holds, and
    the work is in proportion to the members outside the largest group.
    """
    labelled = members.join(groups, "doc_id").join(sets.select("doc_id", (F.col("n_shingles") * SET_BYTES + FINE).alias("size")), "doc_id")
    sizes = labelled.groupBy("band", "component").agg(F.sum("size").alias("size"))
    buckets = sizes.groupBy("band").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"),
        F.sum("size").alias("size"),
        F.max("size").alias("main_size"),
        F.count("*").alias("groups"),
    )

    def parts(size: Column) -> Column:
        return F.greatest(F.ceil(size / BLOCK_BYTES), F.lit(1)).cast("int")

    dealt = labelled.join(buckets.where("groups > 1").withColumnRenamed("size", "all_size"), "band").select(
        "band", "doc_id", "component",
        (F.col("component") != F.col("main")).alias("minor"),
        parts(F.col("all_size") - F.col("main_size")).alias("rows"),
        parts(F.col("all_size")).alias("columns"),
    )
    row, column = (F.pmod(F.xxhash64("doc_id", F.lit(side)), side).cast("int") for side in ("rows", "columns"))

    def line(count: str, cell: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), cell)

    own_row = line("columns", lambda at: F.struct(F.col("row"), at.alias("column")))
    own_column = line("rows", lambda at: F.struct(at.alias("row"), F.col("column")))
    dealt = dealt.withColumns({"row": row, "column": column})
    cells = F.when(F.col("minor"), F.array_union(own_row, own_column)).otherwise(own_column)
    spread = dealt.select(
        "band", "doc_id", "component", F.col("row").alias("own_row"), F.col("column").alias("own_column"), "minor", F.explode(cells).alias("cell")
    ).select(
        "band", "cell.*", "doc_id", "component", "minor",
        (F.col("minor") & (F.col("cell.row") == F.col("own_row"))).alias("asks"),
        (F.col("cell.column") == F.col("own_column")).alias("answers"),
    )
    open_sets = sets.join(dealt.select("doc_id").distinct(), "doc_id", "left_semi")
    spread = spread.join(fine_marks(open_sets), "doc_id").join(bands.select("doc_id", "bands"), "doc_id")

    def meet(block: pd.DataFrame) -> Iterator[tuple[int, int]]:
        marks, ids, band = marks_of(block["marks"], FINE), block["doc_id"].to_numpy(), block["band"].iloc[0]
        group, minor, answers = block["component"].to_numpy().copy(), block["minor"].to_numpy(), block["answers"].to_numpy()
        bands, packed = np.stack(block["bands"].to_numpy()), block["set"].to_numpy()
        for i in np.flatnonzero(block["asks"].to_numpy()):
            others = np.flatnonzero(answers & (group != group[i]) & (~minor | (ids > ids[i])))
            others = others[plausible(marks[i], marks[others], needs)]
            # A pair that shares several buckets is judged in the first of them.
            others = others[bands[i][(bands[others] == bands[i]).argmax(1)] == band]
            others = others[np.argsort(-(marks[others] == marks[i]).sum(1), kind="stable")]
            own = wide(packed[i])
            for j in others:
                if group[j] != group[i] and alike(own, wide(packed[j]), percent):
                    yield ids[i], ids[j]
                    group[group == group[j]] = group[i]

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole blocks from rows that arrive sorted by block."""
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = (rest[BLOCK] == rest[BLOCK].iloc[-1]).all(axis=1)
            yield found(rest[~last])
            rest = rest[last]
        if rest is not None:
            yield found(rest)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        links = [link for _, block in rows.groupby(BLOCK, sort=False) if len(block) > 1 for link in meet(block)]
        return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])

    count = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = spread.repartition(count, *BLOCK).sortWithinPartitions(*BLOCK)
    return ordered.mapInPandas(batches, "a bigint, b bigint")


def near_duplicate_groups(
    documents: DataFrame, folder: str, width: int = 5, percent: int = 80, miss: float = 1e-3
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest document reachable over links) of every document.

    Documents are linked when their sets of ``width``-word shingles share at least
    ``percent`` hundredths of their union.  Letter case (A-Z) is ignored.  A text with
    fewer words is one shingle; null and empty texts have none and are linked with
    nothing.  Rows without a ``doc_id`` are left out.  Repeated rows are grouped alike;
    of several different texts under one id, copies of each are found, but only one is
    compared with near copies.  ``documents`` is read twice, and intermediate tables are
    written under ``folder``.
    """
    spark = documents.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    texts = texts.where("doc_id is not null")
    sketches = stored(sketch(texts, width), "sketches")
    needs = least_matches(percent / 100, miss)
    first = sketches.where("content is not null").groupBy("content").agg(F.min(F.struct("doc_id", "version")).alias("first"))
    first = stored(first.select("content", F.col("first.doc_id").alias("first"), "first.version"), "first")
    copies = sketches.select("doc_id", "content", "n_shingles").join(first.drop("version"), "content", "left")
    compared = stored(first.groupBy(F.col("first").alias("doc_id")).agg(F.min("version").alias("version")), "compared")

    text = ["doc_id", "version"]
    bands = sketches.select(*text, "bands").join(compared, text, "left_semi").select(*text, F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg((F.min("doc_id") < F.max("doc_id")).alias("several")).where("several").select("band")
    met = stored(bands.join(shared, "band", "left_semi").distinct(), "members")
    members = met.select("doc_id", "band")
    # Most texts share no bucket; only those that do are read again for their full sets.
    signed = sketches.drop("content").join(met.select(*text).distinct(), text, "left_semi").dropDuplicates(["doc_id"])
    distinct = stored(with_sets(texts.join(signed, text).dropDuplicates(["doc_id"]), width), "candidates")
    sets = distinct.select("doc_id", "n_shingles", "set")
    groups = members.select("doc_id").distinct().withColumn("component", F.col("doc_id"))

    for number in range(LEADERS):
        # Stored pairs have a known size, so a short list goes to the sets instead of all sets to the list.
        pairs = stored(likeliest(leader_pairs(members, groups, number), distinct, needs), f"pairs-{number}")
        links = verified(pairs, sets, percent)
        groups = stored(joined_groups(groups, links, f"{folder}/components-{number}"), f"groups-{number}")
    links = remaining_links(members, groups, distinct, sets, least_matches(percent / 100, miss, FINE), percent)
    groups = joined_groups(groups, links, f"{folder}/components").withColumnRenamed("doc_id", "node")
    return copies.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )
