"""Quality rules: counts by definition, estimates that junk doesn't move, odd rows."""

from __future__ import annotations

import random
import re

import numpy as np

from regflow.llm import quality as Q


def test_counts_follow_their_definitions():
    text = "Aé b c\na b c\n\n \na b c\nx <|> b c a b c é!"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    got = dict(zip(Q.COUNTS, map(int, Q.text_counts(text.encode()))))
    assert got == {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": 3, "n_dup_lines": 1,
                   "n_repeat_words": len(repeated), "n_lines": 4, "n_capitals": 1, "n_marks": 4}
    assert not any(Q.text_counts(b""))


def test_estimates_withstand_junk(spark):
    rng = np.random.default_rng(0)
    cov = np.array([[1.0, 0.8], [0.8, 1.0]])
    good = rng.multivariate_normal([3, -2], cov, 3000)
    junk = rng.normal([30, 40], 0.5, (600, 2))
    rows = [("a", x.tolist(), i) for i, x in enumerate([*good, *junk])]
    points = spark.createDataFrame(rows, "part string, x array<double>, key long")
    e = Q.covariance_estimates(points, [1e-3, 1e-3]).first()
    assert np.allclose(e.center, [3, -2], atol=0.2)
    root = np.array(e.root).reshape(2, 2)
    found = np.linalg.inv(root.T @ root) * e.scale
    # The median is that of all points, a sixth of which are junk, so the scale comes out somewhat large.
    assert np.allclose(found, cov, atol=0.45) and abs(found[0, 1] / found[0, 0] - 0.8) < 0.1


def test_junk_goes_and_odd_rows_have_results(spark):
    rng = random.Random(2)
    prose = lambda n: ". ".join(" ".join("".join(rng.choice("abcdeilmnorst") for _ in range(rng.randrange(2, 9)))
                                         for _ in range(8)).capitalize() for _ in range(n)) + "."
    rows = [(i, prose(rng.randrange(8, 60)), "en", rng.choice(["big", "big", f"small{i % 9}"])) for i in range(900)]
    rows += [(1000 + i, prose(12).upper().replace(" ", "!! "), "en", "big") for i in range(60)]
    rows += [(1100 + i, prose(12).replace(" ", "%%% "), "en", "small1") for i in range(20)]
    odd = [(2000, None, "en", "big"), (2001, "", None, None), (2002, prose(9), None, "x"), (2003, prose(9), "de", None),
           (None, prose(9), "en", "big"), (2004, prose(20000), "en", "big")]
    docs = spark.createDataFrame(rows + odd + odd[-1:], "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr("*", "'a' as key", "1 as part", "false as kept")
    out = Q.judge_documents(docs, min_group=150).collect()
    kept = {r.doc_id: r.kept for r in out}
    assert len(out) == len(rows) + len(odd) + 1
    assert sum(kept[i] for i in range(900)) >= 897 and not any(kept[i] for i in kept if i and 1000 <= i < 2000)
    assert [kept[i] for i in (2000, 2001, 2002, 2003, None)] == [False, False, True, True, True]
    assert Q.keep_ordinary(docs).columns == docs.columns
    assert Q.judge_documents(docs.limit(0)).count() == 0


def test_small_sources_and_languages_are_judged(spark):
    rng = random.Random(3)
    prose = lambda: ". ".join(" ".join("".join(rng.choice("abcdeilmnorst") for _ in range(rng.randrange(2, 9)))
                                       for _ in range(8)).capitalize() for _ in range(rng.randrange(8, 40))) + "."
    junk = lambda: prose().replace(" ", "%%% ")
    rows = [(i, prose(), "en", "big") for i in range(400)]
    rows += [(1000 + i, prose(), *[("en", "small"), ("de", "web"), (None, None)][i % 3]) for i in range(30)]
    rows += [(2000 + i, junk(), *[("en", "small"), ("de", "web"), (None, None), ("fr", "web")][i % 4]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = Q.judge_documents(docs).collect()
    assert len(out) == len(rows) and all(r.distance is not None for r in out)
    assert {r.doc_id for r in out if not r.kept} == {r[0] for r in rows if r[0] >= 2000}
    few = Q.judge_documents(docs.filter("doc_id < 5 or doc_id = 2000")).collect()
    assert all(r.distance is not None and r.kept == (r.doc_id < 5) for r in few)
