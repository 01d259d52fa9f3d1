"""Nearest ultimate owners against a plain breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict

from regflow.operators.ownership import foreign_reach, ownership_levels

SCHEMA = "company_id string, document string"


def searched(pairs):
    owners = defaultdict(set)
    for child, owner in pairs:
        if child != owner:
            owners[child].add(owner)
    out = set()
    for child, first in owners.items():
        seen, level, steps = {child}, first, 1
        while level:
            tops = [x for x in level if x not in owners]
            if tops:
                break
            seen |= level
            level, steps = set().union(*(owners[x] for x in level)) - seen, steps + 1
        out.add((child, len(first), steps if level else None, min(tops) if level else None))
    return out


def levels(spark, pairs):
    rows = [(f"{a:08d}", f"{b:08d}000199") for a, b in pairs]
    return {tuple(r) for r in ownership_levels(spark.createDataFrame(rows, SCHEMA)).collect()}


def named(found):
    return {(f"{c:08d}", n, steps, None if top is None else f"{top:08d}") for c, n, steps, top in found}


def test_random_graphs_equal_a_plain_search(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(380)]
    pairs += [(500 + i, 500 + (i + 1) % 7) for i in range(7)] + [(600, 501), (601, 600), (601, 602)]  # a circle, and ways into it
    pairs += pairs[:50]
    assert levels(spark, pairs) == named(searched(pairs))


def test_long_chains_and_circles(spark):
    pairs = [(i, i + 1) for i in range(1000, 1700)]  # one chain of 700 companies
    pairs += [(1300, 2), (2, 3)]  # a short way up in its middle
    pairs += [(5000 + i, 5000 + (i + 1) % 300) for i in range(300)]
    assert levels(spark, pairs) == named(searched(pairs))


def test_only_corporate_documents_count(spark):
    rows = [("00000001", "00000002000100"), ("00000001", "99999999999999"), ("00000001", "***000002**"), ("00000001", None),
            ("1", "00000002000100"), (None, "00000002000100"), ("00000002", "00000002000100"), ("00000001", "00000002000100\n")]
    got = ownership_levels(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("00000001", 1, 1, "00000002")]
    assert ownership_levels(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_foreign_held_companies_equal_a_plain_search(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(330)]
    pairs += [(i, i + 1) for i in range(1000, 1200)] + [(5000 + i, 5000 + (i + 1) % 9) for i in range(9)]  # a chain and a circle
    foreign = {*rng.sample(range(300), 25), 1100, 1150, 5004, 7000}
    owners = defaultdict(set)
    for child, owner in pairs:
        owners[child].add(owner)
    want = set()
    for child in owners.keys() - foreign:
        seen, level, steps = {child}, owners[child], 1
        while level and not level & foreign:
            seen |= level
            level, steps = set().union(*(owners.get(x, set()) for x in level)) - seen, steps + 1
        if level:
            want.add((f"{child:08d}", steps, f"{min(level & foreign):08d}"))
    rows = [(f"{a:08d}", f"{b:08d}000199") for a, b in pairs + pairs[:40]] + [(f"{a:08d}", "9" * 9) for a in foreign]
    assert {tuple(r) for r in foreign_reach(spark.createDataFrame(rows, SCHEMA)).collect()} == want
    assert foreign_reach(spark.createDataFrame([], SCHEMA)).count() == 0
