"""Connected components against a plain union-find, and salted joins."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from regflow.operators import components
from regflow.operators.components import connected_components
from regflow.operators.joins import salted_join


def expected(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        root[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in root if find(x) != x}


def test_chain_hub_and_random_links(spark):
    rng = random.Random(3)
    chain = list(range(400))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(1000, 1001 + i) for i in range(200)]
    pairs += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    pairs += [(5, 5), (1001, 1000)]
    rows = [*pairs, (None, 4), (7, None)]
    links = spark.createDataFrame(rows, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == expected(pairs)


def test_nodes_with_one_neighbour_need_no_join(spark, monkeypatch):
    joined = []

    def counted(rows, lookup, *how):
        joined.append(lookup.count())
        return salted_join(rows, lookup, *how)

    monkeypatch.setattr(components, "salted_join", counted)
    links = spark.createDataFrame([(1, 2 + i) for i in range(50)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {2 + i: 1 for i in range(50)}
    assert max(joined) == 1


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_salted_join_equals_plain_join(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("x"))
    lookup = spark.createDataFrame([(0, "a"), (1, "b"), (9, "c")], "k long, y string")
    for how in ("inner", "left", "left_semi"):
        one = salted_join(rows, lookup, ["k"], F.col("x"), how)
        two = rows.join(lookup, "k", how)
        assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, two.collect()), key=str)
