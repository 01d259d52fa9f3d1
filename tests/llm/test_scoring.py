"""Context-tree weighting against a tree that codes the texts bit by bit."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from regflow.llm import scoring
from regflow.llm.scoring import _keys, _numbers, _packed, _planes, score_texts


class Tree:
    """Textbook context-tree weighting: nodes update as bits arrive."""

    def __init__(self, depth):
        self.depth, self.counts = depth, defaultdict(lambda: [0, 0])
        self.own, self.weighted = defaultdict(float), defaultdict(float)
        self.children = defaultdict(set)

    def path(self, context, prefix):
        return [(context[len(context) - d:], prefix) for d in range(self.depth + 1)]

    def chance(self, context, prefix, bit, learn):
        path = self.path(context, prefix)
        before = self.weighted[path[0]]
        old = {n: (list(self.counts[n]), self.own[n], self.weighted[n]) for n in path}
        for d in range(self.depth, -1, -1):
            node = path[d]
            c = self.counts[node]
            self.own[node] += math.log((c[bit] + 0.5) / (c[0] + c[1] + 1))
            c[bit] += 1
            if d == self.depth:
                self.weighted[node] = self.own[node]
            else:
                self.children[node].add(path[d + 1])
                below = sum(self.weighted[x] for x in self.children[node])
                high = max(below, self.own[node])
                self.weighted[node] = high + math.log((math.exp(below - high) + math.exp(self.own[node] - high)) / 2)
        gain = self.weighted[path[0]] - before
        if not learn:
            for n, (c, own, weighted) in old.items():
                self.counts[n], self.own[n], self.weighted[n] = c, own, weighted
        return gain

    def text(self, words, learn):
        data, total = b"\n" * self.depth + b" ".join(words) + b"\n", 0.0
        for i in range(self.depth, len(data)):
            prefix = 1
            for j in range(7, -1, -1):
                bit = data[i] >> j & 1
                total += self.chance(data[i - self.depth:i], prefix, bit, learn)
                prefix = 2 * prefix + bit
        return total / math.log(10)


@pytest.mark.parametrize("depth", [1, 3])
def test_scores_equal_the_textbook_tree(spark, monkeypatch, depth):
    monkeypatch.setattr("regflow.llm.scoring.BLOCK", 300)  # several blocks and slices
    monkeypatch.setattr("regflow.llm.scoring.SLICE", 60)
    rng = random.Random(depth)
    rows = [(i, " ".join(rng.choice(["the", "then", "Hen", "é", "other"]) for _ in range(rng.randrange(9)))) for i in range(40)]
    rows += [(40, None), (41, "unseen  Words\there"), (None, "the hen"), (40, "the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as block", "2 as key")
    train = (docs.doc_id % 4 != 1)
    tree, counts, n = Tree(depth), Counter(), 0
    words = lambda t: (t or "").encode().lower().split()
    for i, t in rows:
        if i is not None and i % 4 != 1:
            tree.text(words(t), True)
            counts.update([*words(t), None])
    n = sum(counts.values())
    wanted = sorted((str(i), i is not None and i % 4 != 1, len(words(t)) + 1, sum(counts[w] > 0 for w in [*words(t), None]),
                     sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in [*words(t), None]), tree.text(words(t), False))
                    for i, t in rows)
    got = sorted((str(r.doc_id), r.trained, r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(docs, train, depth).collect())
    assert {r.train_tokens for r in score_texts(docs, train, depth).collect()} == {n}
    assert len(got) == len(wanted)
    for a, b in zip(got, wanted):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4]) and a[5] == pytest.approx(b[5], abs=1e-3, rel=1e-3)


def test_empty_tables_and_no_training(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert score_texts(docs.limit(0), docs.doc_id > 0).count() == 0
    assert score_texts(docs, docs.doc_id > 5).first().score == pytest.approx(-24 * math.log10(2))


def test_held_out_texts_score_better_than_by_single_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcd") for _ in range(8)) for _ in range(200)]
    after = {w: rng.sample(words, 3) for w in words}

    def text():
        out = [rng.choice(words)]
        while len(out) < 60:
            out.append(rng.choice(after[out[-1]]))
        return " ".join(out)

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    held = [r for r in score_texts(docs, docs.doc_id % 7 != 2).collect() if not r.trained]
    assert len(held) == 57 and all(r.score > r.base_score for r in held)


def test_sequences_travel_in_few_bytes():
    keys = np.cumsum(np.random.default_rng(1).integers(1, 1 << 16, 100_000))
    counts = np.where(np.arange(len(keys)) % 10, 1, 300)
    for numbers, pack, unpack, most in ((keys, _packed, _keys, 3), (counts, _planes, _numbers, 1)):
        assert (unpack(pack(numbers)) == numbers).all() and len(pack(numbers)) < most * len(numbers)
        assert len(unpack(pack(numbers[:0]))) == 0


def test_sequences_of_short_texts_are_merged_seldom(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh", k=12)).encode() for _ in range(40 * 512)]
    sizes, merged = [], scoring._merged
    monkeypatch.setattr(scoring, "_merged", lambda keys, counts: sizes.append(sum(map(len, keys))) or merged(keys, counts))
    block = pa.record_batch({"block": pa.array([0] * len(texts), pa.int32()), "text": texts, "train": [i % 7 != 2 for i in range(len(texts))]})
    listed = [r for r in scoring._listed(iter([block]), 6, 4) if not r.column("is_word")[0].as_py()]
    assert sum(int(_numbers(r.column("n")[0].as_py()).sum()) for r in listed) == 13 * sum(block.column("train").to_pylist())
    assert sum(sizes) <= 2 * 13 * len(texts)


def test_sums_look_each_number_up_once(monkeypatch):
    rng = np.random.default_rng(4)
    keys, lengths = np.unique(rng.integers(0, 1 << 56, 500)), rng.integers(1, 40, scoring.TEXTS)
    values = rng.random(len(keys))
    at = rng.integers(0, len(keys), lengths.sum())
    wanted = [values[x].sum() for x in np.split(at, np.cumsum(lengths)[:-1])]
    search, asked = np.searchsorted, []
    monkeypatch.setattr(np, "searchsorted", lambda a, v: asked.append(len(v)) or search(a, v))
    assert scoring._sums(keys[at], lengths, keys, values) == pytest.approx(wanted)
    assert asked == [len(np.unique(at))]
