"""Distances and telling terms of sources against plain loops."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from regflow.llm import divergence as D


def expected(rows, least, top):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        groups[lang].add(source)
        count[lang, source].update(terms)
        count[lang, None].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        p = {}
        for s in [*sources, None]:
            total = sum(count[lang, s][t] for t in kept) + 5 * len(kept)
            p[s] = {t: 1 + 10 ** 9 * (count[lang, s][t] + 5) // total for t in kept}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            over = [(p[None][t] - p[s][t], t.encode(), t) for t in kept if count[lang, s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(over)[:top])):
                out += [(lang, s, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("sources, terms", [(D.SOURCES, D.TERMS), (3, 20)])
def test_audit_equals_a_plain_loop(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(D, "SOURCES", sources)
    monkeypatch.setattr(D, "TERMS", terms)
    monkeypatch.setattr(D, "GATHERED", 100)
    rng = random.Random(sources)
    words = ["Über", "naïve", "Ünder", "éa"] + ["".join(rng.choice("abCD") for _ in range(4)) for _ in range(150)]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice([None, "", *(f"s{k}" for k in range(9)), "é"])
        own = words[sum(map(ord, source or "")) % 100:][:60]
        rows.append((rng.choice([" ", "1", "\n", "_"]).join(rng.choice(own) for _ in range(rng.randrange(40))), lang, source))
    rows += [(None, "en", "nothing"), ("", "empty", "a"), ("rare words", "empty", "b"), ("long " * 50000, "en", "s1")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, term int, p string").repartition(5)
    got = sorted(tuple(r) for r in D.source_divergence(docs, 5, 7).collect())
    assert got == expected(rows, 5, 7)
    assert D.source_divergence(docs.limit(0), 5, 7).count() == 0


@pytest.mark.parametrize("rows, columns, share", [(1, 1, 1), (9, 3, .5), (30, 100, .02), (17, 260, .3), (5, 0, 0)])
def test_quadrants_give_exact_distances(rows, columns, share):
    rng = np.random.RandomState(rows)
    filled, empty = rng.rand(rows, columns) < share, rng.randint(1, 10 ** 9, rows)
    p = np.where(filled, rng.randint(1, 10 ** 9, (rows, columns)), empty[:, None])
    assert (D.pair_distances(p, filled, empty) == np.abs(p[:, None] - p).sum(2)).all()
