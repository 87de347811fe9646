"""Nearest neighbours by inner product in vantage-point trees, one per shard.

A shard holds vectors of similar length.  They get one more component that brings all
of them to the length of the shard's longest, and queries are brought to it too, which
leaves their order of neighbours as it is.  The largest inner product is then the
smallest distance, and the triangle inequality prunes.  ``factor`` relaxes the pruning: a subtree is skipped when it cannot hold
anything nearer than ``factor`` times the distance of the worst neighbour so far.  With 1
the search is exact; smaller factors skip more.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAF = 128
SPARE = 1e-7
TIE_DIGITS = 12  # squared distances that agree so far are equal but for rounding
# Lengths within a shard differ by this factor at most.  Far shorter vectors would all lie at
# nearly the same distance from every query, and relaxed pruning would skip them.
BAND = 1.25


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` (double) of the rows that can be compared."""
    vector = F.col(vector_column).cast("array<double>")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound
    )


class Tree:
    """A vantage-point tree over distinct vectors, each with the ids that carry it, in the order of their smallest ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int) -> None:
        order = np.argsort(ids, kind="stable")
        points, place = np.unique(vectors[order], axis=0, return_inverse=True)
        by_point = np.argsort(place.ravel(), kind="stable")
        starts = np.searchsorted(place.ravel()[by_point], np.arange(len(points) + 1))
        # More copies of one vector than a query can return are never needed.
        carriers = [np.unique(ids[order[by_point[a:b]]])[:keep] for a, b in zip(starts[:-1], starts[1:])]
        by_id = np.argsort([own[0] for own in carriers], kind="stable")
        self.ids = [carriers[i] for i in by_id]
        self.points = points = points[by_id]
        lengths = np.sqrt((points**2).sum(1))
        unit = points / max(lengths.max(), np.finfo(float).tiny)
        self.raised = np.hstack([unit, np.sqrt(np.maximum(1 - (unit**2).sum(1), 0))[:, None]])
        self.root = self.grow(np.arange(len(points)))

    def grow(self, members: np.ndarray) -> tuple:
        if len(members) <= LEAF:
            return (members,)
        centre = self.raised[members[len(members) // 2]]
        far = np.sqrt(((self.raised[members] - centre) ** 2).sum(1))
        inner = far <= np.median(far)
        if inner.all():
            return (members,)
        near, rest = far[inner], far[~inner]
        return (
            centre,
            (near.min(), near.max(), self.grow(members[inner])),
            (rest.min(), rest.max(), self.grow(members[~inner])),
        )

    def search(self, queries: np.ndarray, count: int, factor: float) -> np.ndarray:
        """Places of the nearest distinct vectors of each query, -1 where there are fewer."""
        lengths = np.sqrt((queries**2).sum(1, keepdims=True))
        raised = np.hstack([queries / np.maximum(lengths, np.finfo(float).tiny), np.zeros((len(queries), 1))])
        norms = (raised**2).sum(1)
        best = np.full((len(queries), count), np.inf)
        places = np.full((len(queries), count), -1)

        def visit(node: tuple, active: np.ndarray) -> None:
            if not len(active):
                return
            if len(node) == 1:
                points = self.raised[node[0]]
                far = norms[active, None] + (points**2).sum(1) - 2 * raised[active] @ points.T
                both = np.hstack([best[active], np.sqrt(np.maximum(far.round(TIE_DIGITS), 0))])
                which = np.hstack([places[active], np.broadcast_to(node[0], far.shape)])
                order = np.lexsort((which, both))[:, :count]
                best[active] = np.take_along_axis(both, order, 1)
                places[active] = np.take_along_axis(which, order, 1)
                return
            centre, inner, outer = node
            far = np.sqrt(((raised[active] - centre) ** 2).sum(1))
            first_inner = far <= inner[1]
            visit(inner[2], active[first_inner])
            visit(outer[2], active[~first_inner])
            for (low, high, child), waiting in ((outer, first_inner), (inner, ~first_inner)):
                least = np.maximum(np.maximum(low - far, far - high), 0)
                visit(child, active[waiting & (least <= factor * best[active, -1] + SPARE)])

        visit(self.root, np.arange(len(queries)))
        return places


def build_index(vectors: DataFrame, path: str, shard_rows: int = 8_000, keep: int = 64) -> None:
    """Write one tree per shard of up to about ``shard_rows`` vectors; ``keep`` bounds the results of later searches.

    Vectors of another length than most take no part.
    """
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        vectors.select(F.lit(0).alias("band"), F.lit(0).alias("part"), F.lit(b"").alias("tree")).write.parquet(path)
        return
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    band = F.coalesce(F.floor(F.log(length) / F.log(F.lit(BAND))).cast("int"), F.lit(0))
    banded = vectors.where(F.size("vector") == most["size"]).withColumn("band", band)
    parts = banded.groupBy("band").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        tree = Tree(group["vec_id"].to_numpy(), np.stack(group["vector"].to_numpy()), keep + 1)
        return pd.DataFrame({"band": group["band"].iloc[:1], "part": group["part"].iloc[:1], "tree": [pickle.dumps(tree.__dict__)]})

    (
        banded.join(F.broadcast(parts), "band")
        .select("band", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector")
        .groupBy("band", "part")
        .applyInPandas(grow, "band int, part int, tree binary")
        .write.parquet(path)
    )


def search_index(
    spark: SparkSession, index: str, queries: DataFrame, out: str, count: int = 20, factor: float = 0.9, block_rows: int = 20_000
) -> DataFrame:
    """The ``count`` nearest other vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries go to the shards in blocks of about ``block_rows``, so what each task gets
    is bounded however many there are.  Each block's finds are added to ``out``.
    """
    shards = spark.read.parquet(index)
    blocks = max(1, -(-queries.count() // block_rows))
    columns = "query_id bigint, vec_id bigint, score double"
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids = np.array(rows["vec_id"].to_pylist(), np.int64)
        asked = spark.sparkContext.broadcast((ids, [np.asarray(v.values) for v in rows["vector"]]))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, vectors = asked.value
            for batch in batches:
                for blob in batch["tree"]:
                    tree = Tree.__new__(Tree)
                    tree.__dict__ = pickle.loads(blob)
                    fits = [i for i, v in enumerate(vectors) if len(v) == tree.points.shape[1]]
                    if not fits:
                        continue
                    own, wanted = ids[fits], np.stack([vectors[i] for i in fits])
                    for low in range(0, len(own), 1024):
                        some = wanted[low : low + 1024]
                        found = []
                        for query, vector, places in zip(own[low : low + 1024], some, tree.search(some, count + 4, factor)):
                            places = places[places >= 0]
                            scores = (tree.points[places] * vector).sum(1)
                            near = [(-s, i, query) for p, s in zip(places, scores) for i in tree.ids[p].tolist() if i != query]
                            found += sorted(near)[:count]
                        yield pd.DataFrame(
                            {"query_id": [f[2] for f in found], "vec_id": [f[1] for f in found], "score": [-f[0] for f in found]}
                        )

        shards.repartition("band", "part").mapInPandas(find, columns).write.mode("append").parquet(out)
        asked.destroy()
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(columns).parquet(out).distinct().withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
