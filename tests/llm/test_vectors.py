"""Top inner products and hard negatives against plain searches over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regflow.llm import vectors as V
from regflow.llm.negatives import cover_tree, hard_negatives
from regflow.llm.topk import top_products

SCHEMA = "vec_id long, embedding array<double>, label int, share int, numbers string"


def rows_with_copies(n=260, width=7, seed=1):
    """Vectors of very different lengths, groups of copies, and rows that can't take part."""
    rng = random.Random(seed)
    base = [[rng.gauss(0, 1) * 2 ** (i % 5) for _ in range(width)] for i in range(40)]
    rows = []
    for i in range(n):
        v = list(rng.choice(base)) if i % 3 else [x + rng.gauss(0, .01) for x in base[3]]
        rows.append((i, v, rng.randrange(3), i, "x"))
    odd = [None, [1.0, None], [math.nan] * width, [math.inf] * width, [], [2.0, 3.0], [1e12] * width, [-3e17] + [0.5] * (width - 1)]
    return rows + [(n + i, v, 1, None, None) for i, v in enumerate(odd)] + [(None, [1.0] * width, 1, 1, "")] + [
        (n + 20, [1.0] * width, None, 1, "")] + 2 * [(50, rows[50][1], rows[50][2], 9, "again")]


def sound(rows):
    """(id, whole numbers, label) of the rows that take part, with the width filled up."""
    out = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
           if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max(len(v) for _, v, _ in out)
    return [(i, tuple(v + [0] * (width - len(v))), label) for i, v, label in out]


def dot(a, b):
    return max(-2 ** 63, min(2 ** 63 - 1, sum(x * y for x, y in zip(a, b))))


@pytest.mark.parametrize("share", [V.SHARE, 300])
def test_top_products_equal_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(V, "SHARE", share)
    rows = rows_with_copies()
    df = V.whole_vectors(spark.createDataFrame(rows, SCHEMA).drop("numbers")).repartition(5)
    got = sorted(tuple(r) for r in top_products(df, df.filter("vec_id % 10 = 0"), 5).collect())
    all_rows, want = sound(rows), []
    for i, v, _ in set((i, v, None) for i, v, _ in all_rows if i % 10 == 0):
        best = sorted((-dot(v, w), j) for j, w, _ in all_rows if j != i)[:5]
        want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert got == sorted(want)


@pytest.mark.parametrize("share", [V.SHARE, 300])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(V, "SHARE", share)
    rows = rows_with_copies(seed=2)
    df = V.whole_vectors(spark.createDataFrame(rows, SCHEMA).drop("numbers")).repartition(5)
    got = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect())
    all_rows, want = [r for r in sound(rows) if r[2] is not None], []
    for i, v, label in set(r for r in all_rows if r[0] % 10 == 0):
        for s, p in sorted((-dot(v, w), j) for j, w, x in all_rows if j != i and x == label)[:5]:
            inside = sorted((-dot(v, w), j) for j, w, x in all_rows if x != label and -30 * s <= 100 * dot(v, w) <= -90 * s)
            want += [(i, p, rank + 1, j, -s, -t) for rank, (t, j) in enumerate(inside[:10])]
    assert got == sorted(want) and len(got) > 100


def test_small_and_empty_tables(spark):
    df = V.whole_vectors(spark.createDataFrame([(0, [0.5], 1, 0, ""), (10, [0.25], 1, 0, "")], SCHEMA).drop("numbers"))
    assert sorted(tuple(r) for r in top_products(df, df).collect()) == [(0, 1, 10, 8192), (10, 1, 0, 8192)]
    assert hard_negatives(df, F.lit(True)).count() == 0
    assert top_products(df.limit(0), df.limit(0)).count() == hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_cover_tree_holds_every_row_within_its_radii():
    rng = np.random.RandomState(3)
    x = np.concatenate([rng.normal(size=(900, 6)), np.repeat(rng.normal(size=(3, 6)), 200, 0)])
    row, first, count, radius = cover_tree(x)
    assert sorted(row) == list(range(len(x))) and count.sum() == len(x) - 1
    lengths = (x ** 2).sum(1)
    lifted = np.column_stack([x, np.sqrt(lengths.max() - lengths)])

    def check(node):
        below = [node]
        for child in range(first[node], first[node] + count[node]):
            below += check(child)
        assert np.linalg.norm(lifted[row[below]] - lifted[row[node]], axis=1).max() <= radius[node] + 1e-9
        return below

    assert len(check(0)) == len(x)
    assert (count > 0).sum() > 10
