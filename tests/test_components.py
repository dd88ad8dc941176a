"""Connected components agree with a union-find over the same graph."""

import random

from roadflow.operators.components import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_random_graph(spark):
    rng = random.Random(5)
    nodes = list(range(300))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # a long chain, the slow case for plain label propagation
    edges += [(1000 + i, 1001 + i) for i in range(60)]
    nodes += list(range(1000, 1061))
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    e = spark.createDataFrame(edges, "u long, v long")
    got = {r.node: r.component for r in connected_components(n, e).collect()}
    assert got == _union_find(nodes, edges)


def test_isolated_nodes_and_self_loops(spark):
    n = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    e = spark.createDataFrame([("b", "b")], "u string, v string")
    got = {r.node: r.component for r in connected_components(n, e).collect()}
    assert got == {"a": "a", "b": "b", "c": "c"}


def test_nodes_are_not_sent_through_the_driver(spark):
    edges = spark.range(1, 200).selectExpr("id AS u", "id - 1 AS v")
    found = connected_components(spark.range(200).withColumnRenamed("id", "node"), edges)
    assert {r.component for r in found.collect()} == {0}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
