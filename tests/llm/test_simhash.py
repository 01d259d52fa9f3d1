"""SimHash near-duplicates against all pairs on small rows."""

from __future__ import annotations

import random

import pytest
import xxhash

from regflow.llm import simhash as S
from tests.test_components import expected


def test_fingerprint_follows_its_definition():
    text = "One two\tthree\nfour  FIVE six é seven"
    words = "one two three four five six é seven".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    assert S.simhash(text.encode()) % (1 << 64) == bits
    assert S.simhash(b"Ab cd") % (1 << 64) == xxhash.xxh64_intdigest(b"ab cd", 42)
    assert S.simhash(b" \n\t") == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("bucket", [2, 64])
def test_links_equal_all_pairs(spark, distance, bucket):
    rng = random.Random(distance)
    base = [rng.getrandbits(64) for _ in range(12)] + [0]
    prints = set(base)
    for _ in range(250):  # neighbours of neighbours, so that chains form
        prints.add(rng.choice(sorted(prints)[:60] + base) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3]))))
    signed = sorted(S._signed(p) for p in prints)
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
             if ((a ^ b) % (1 << 64)).bit_count() <= distance]
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    links = [tuple(r) for r in S.near_links(df, distance, bucket).collect()]
    assert expected(links) == expected(pairs)


def test_thresholds_spend_the_distance():
    import numpy as np
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2, (1000, 64)).astype(float)
    for total in (1000, 10 ** 10):
        both = bits.T @ bits * (total / 1000)
        parts = S.allocate(total, both, 2)
        assert sum(t + 1 for _, t in parts) == 3
        assert len({b for group, _ in parts for b in group}) == sum(len(g) for g, _ in parts)


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text + " end"), (9, text), (9, text), (None, text), (7, None), (8, ""), (2, "a b"),
            (None, "something else entirely here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fp", "'x' as component_id")
    got = [(r.doc_id, r.component_id) for r in S.near_duplicates(docs).collect()]
    near = ((S.simhash(text.encode()) ^ S.simhash((text + " end").encode())) % (1 << 64)).bit_count() <= 2
    same = 3 if near else 5
    wanted = [(5, same), (3, 3), (9, same), (9, same), (None, same), (7, 7), (8, 7), (2, 2), (None, None)]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert S.near_duplicates(docs.limit(0)).count() == 0
    kept = S.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, {same, 3} | {7, 2, None}))
