"""The corpus pipeline: stages keep the columns, drop what they should, and odd rows pass."""

from __future__ import annotations

import random

import corpus_pipeline as P


def test_stages_on_small_documents(spark, scratch):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeilmnorst") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(n))
    clean = [prose(rng.randrange(8, 30)) for _ in range(300)]
    passage = prose(5)
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(clean)]
    rows += [(1000 + i, clean[i], "en", "web", 1) for i in range(5)]  # copies
    rows += [(2000 + i, prose(9) + "\n" + passage, "en", "web", None) for i in range(5)]
    rows += [(3000, None, None, None, None), (3001, "", "en", "web", 0), (None, prose(20), None, "web", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)] + [(2, None, None), (None, 1, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    now = docs
    for name, stage in P.STAGES[:-1]:
        now = P.stored(stage(spark, now, scratch), "stage")
        assert now.columns == docs.columns, name
    left = {r.doc_id: r.text for r in now.collect()}
    assert set(range(300)) <= set(left) and not {1000, 1001, 3000, 3001} & set(left)
    assert None in left and sum(passage in t for t in left.values()) == 1
    packed = P.packing(spark, now, scratch)
    assert {r.doc_id for r in packed.collect()} == set(left)

    empty = docs.limit(0)
    for name, stage in P.STAGES:
        assert stage(spark, empty, scratch).count() == 0, name
