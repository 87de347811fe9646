"""Connected components: long chains, hubs, loops and empty graphs."""

from __future__ import annotations

from landfall.operators.graphs import connected_components
from landfall.plans.workspace import new_run


def components(spark, edges):
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    return {r["node"]: r["component"] for r in connected_components(df, new_run(spark, "test-graph")).collect()}


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    hub = [(100, i) for i in range(101, 300)]
    got = components(spark, [*chain, *hub, *hub[:5], (7, 7), (None, 3), (60, 10)])
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 300)} | {7: 7}


def test_no_edges(spark):
    assert components(spark, []) == {}
