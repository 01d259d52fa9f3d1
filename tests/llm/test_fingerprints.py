"""Order MinHash: equal texts agree, edits and reordering lower the likeness."""

from __future__ import annotations

import random

import numpy as np

from regflow.llm import fingerprints as P


def plain(text: bytes) -> str:
    """The same by a loop over k-mers and functions."""
    mix = lambda x: int(P._mixed(np.array([x % (1 << 64)], np.uint64))[0])
    bits, seen, numbered = len(text).bit_length(), {}, []
    for i in range(len(text)):
        kmer = mix(int.from_bytes((text + bytes(P.K))[i:i + P.K], "little")) >> bits
        seen[kmer] = seen.get(kmer, -1) + 1
        numbered.append(mix(kmer + seen[kmer] * 0x9E3779B97F4A7C15) >> 32)
    out = ""
    for factor, mask in zip(P.FACTORS.tolist(), P.MASKS.tolist()):
        low = sorted(range(len(text)), key=lambda i: (numbered[i] ^ mask) * factor % (1 << 32))[:2]
        a, b = sorted(low * 2)[:1] + sorted(low * 2)[-1:]
        out += f"{mix(numbered[a] << 32 | numbered[b]) >> 48:04x}"
    return out


def test_equals_a_loop():
    rng = random.Random(0)
    for n in (2, 3, 9, 300):
        text = bytes(rng.choice(b"abc ") for _ in range(n))
        assert P.order_minhash(text) == plain(text)


def test_likeness_follows_edits(spark):
    rng = random.Random(1)
    words = lambda n: [("".join(rng.choice("abcdefghij") for _ in range(5))) for _ in range(n)]
    a = words(600)
    half = a[300:] + a[:300]
    shuffled = rng.sample(a, 600)
    texts = [a, [*a[:590], *words(10)], [*a[:400], *words(200)], half, shuffled, words(600)]
    rows = [(i, " ".join(t), " ".join(a)) for i, t in enumerate(texts)] + [(7, None, ""), (8, "x", "x"), (8, "é" * 70000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string").selectExpr("*", "1 as a")
    found = P.fingerprint(df, {"text": "a", "other": "b"})
    assert found.columns == ["doc_id", "a", "b"]
    near = {r.doc_id: r.n for r in found.filter("doc_id < 8").select("doc_id", P.likeness("a", "b").alias("n")).collect()}
    assert near[0] == near[7] == 1 and near[1] > 0.85 > near[2] > near[5] and near[3] < 0.8 and near[4] < 0.2 and near[5] < 0.05
    assert P.fingerprint(df.limit(0), {"text": "a"}).count() == 0
