"""Line deduplication against a plain loop."""

from __future__ import annotations

import random

from regflow.llm.lines import dedup_lines


def brute(docs):
    seen, cut = set(), {}
    for doc_id, text in sorted(docs, key=lambda r: r[0]):
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" \t\n\v\f\r")]
        gone = set()
        for w in zip(full, full[1:], full[2:]):
            key = tuple(lines[i] for i in w)
            if key in seen:
                gone |= set(w)
            seen.add(key)
        cut[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return cut


def test_equals_a_plain_loop(spark):
    rng = random.Random(5)
    passages = [[f"shared {p} {i}" for i in range(rng.randrange(2, 7))] for p in range(6)]
    docs = []
    for d in range(120):
        lines = []
        for k in range(rng.randrange(1, 6)):
            lines += rng.choice([[f"own {d} {k}"], rng.choice(passages), ["", " \t"], ["x"] * rng.randrange(1, 6)])
        docs.append((d, "\n".join(lines)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.text for r in dedup_lines(df).collect()} == brute(docs)


def test_odd_rows(spark):
    long = "\n".join(f"line {i}" for i in range(20000))
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc\nd"), (1, "a\nb\nc\nd"), (2, None), (3, ""), (4, long), (5, "z\n" + long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'k' as window", "1 as removed", "2 as removed_lines")
    out = dedup_lines(docs)
    assert out.columns == ["doc_id", "text", "window", "removed", "removed_lines"]
    got = sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    assert got == sorted([(None, "a\nb\nc"), (1, "d"), (1, "d"), (2, None), (3, ""), (4, long), (5, "z")], key=str)
    assert dedup_lines(docs.limit(0)).count() == 0
