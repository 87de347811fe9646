"""Connected components over edges of 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest one, then its
    smaller neighbours to the smallest of them, until each component is a star.
    Minimums are partly aggregated before the shuffle and the joins' large side can
    be split, so a node with very many edges is no hot spot.  Every round is a table
    under ``folder``, so a lost executor repeats one round at most.  Rows with a null
    end are ignored; an edge from a node to itself makes a component of one.
    """
    spark = edges.sparkSession
    given = edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a is not null and b is not null")
    given.write.parquet(f"{folder}/edges")
    given = spark.read.parquet(f"{folder}/edges")
    stars = given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, step = None, 0
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small.union(lowest).distinct().write.parquet(f"{folder}/round-{step}")
        stars = spark.read.parquet(f"{folder}/round-{step}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
    roots = stars.select(F.col("b").alias("node")).union(given.where("a = b").select("a")).distinct()
    joined = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = roots.join(joined, "node", "left_anti").select("node", F.col("node").alias("component"))
    return joined.union(alone)
