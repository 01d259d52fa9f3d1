"""Content-defined chunks: cuts follow content, and repeated passages go once found."""

from __future__ import annotations

import random

from regflow.llm.chunks import GEAR, LEAST, MASK, MOST, RUN, cuts, dedup_substrings


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuéö") for _ in range(rng.randrange(2, 10))) for _ in range(n))


def test_cuts_equal_a_rolling_loop():
    text = (words(random.Random(1), 800) + "é" * 3000 + "a" * 3000).encode()
    out, last, h = [], 0, 0
    for i, b in enumerate(text[:-1]):
        h = ((h << 1) + int(GEAR[b])) % (1 << 32)
        whole = text[i + 1] & 0xC0 != 0x80
        if whole and (not h & MASK and i + 1 - last >= LEAST or i + 1 - last >= MOST):
            out.append(i + 1)
            last = i + 1
    assert cuts(text) == [*out, len(text)]
    assert b"".join(text[a:b] for a, b in zip([0, *out], [*out, len(text)])).decode() == text.decode()


def test_insertions_shift_few_cuts():
    text = words(random.Random(2), 2000).encode()
    chunks = lambda t: {t[a:b] for a, b in zip([0, *cuts(t)], cuts(t))}
    assert len(chunks(text) & chunks(b"inserted " + text)) > 0.98 * len(chunks(text))


def test_passages_go_but_for_the_first(spark):
    rng = random.Random(3)
    passages = [words(rng, 60) for _ in range(40)]
    rows = []
    for d in range(200):
        own = [words(rng, rng.randrange(5, 80)), words(rng, 30)]
        rows.append((d, " ".join([own[0], passages[d % 40], own[1]]) if d < 120 else own[0], own))
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(7)
    got = {r.doc_id: r for r in dedup_substrings(df).collect()}
    for d, text, own in rows:
        r = got[d]
        if 40 <= d < 120:  # repeats the passage of an earlier document
            assert d % 40 in {i for x in r.removed for i in x.first_ids}
            assert len(r.text) < len(text) - 160
            assert r.text.startswith(own[0][:-60]) and r.text.endswith(own[1][60:])
        else:
            assert r.text == text and not r.removed


def test_odd_rows(spark):
    text = words(random.Random(4), 100)
    rows = [(None, text), (1, text), (1, text), (2, None), (3, ""), (4, "é" * 50000), (5, "short"), (6, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as found")
    got = {str(r.doc_id): r.text for r in dedup_substrings(docs).collect()}
    assert got["None"] == text and got["1"] == "" and got["2"] is None and got["3"] == "" and got["5"] == got["6"] == "short"
    assert 0 < len(got["4"]) < 3000  # one character over and over repeats itself
    assert dedup_substrings(docs.limit(0)).count() == 0


def test_short_passages_go_whole(spark):
    rng = random.Random(6)
    passages = [words(rng, 51) for _ in range(100)]
    rows = [(d, words(rng, 20) + " ", passages[d % 100], " " + words(rng, 20)) for d in range(300)]
    rows.append((300, "", "ab" * 3000 + "!", ""))
    rows.append((301, "x", "ab" * 3000 + "!", "y"))  # cuts that never fall in step
    docs = spark.createDataFrame([(d, a + p + b) for d, a, p, b in rows], "doc_id long, text string")
    got = {r.doc_id: r for r in dedup_substrings(docs).collect()}
    whole = 0
    for d, before, passage, _ in rows[:300]:
        start, end = len(before.encode()), len((before + passage).encode())
        whole += any(start - 8 <= r.start <= start and end <= r.start + r.length <= end + 8 for r in got[d].removed)
        assert d >= 100 or not got[d].removed
    assert whole >= 196  # of 200; a passage is not found where the texts have no whole chunk in common
    assert got[301].text.endswith("!y") and len(got[301].text) < 1100


def test_passages_of_the_least_length_are_found(spark):
    """A plain search finds every passage; chunks must find nine in ten, and nothing else."""
    rng = random.Random(8)
    rows, passages = [], []
    for _ in range(400):
        passage = words(rng, 24)
        while len(passage.encode()) < RUN:
            passage += " " + words(rng, 1)
        passages.append(passage)
    for d in range(800):
        rows.append((d, words(rng, 15) + "|" + passages[d % 400] + "|" + words(rng, 15)))
    got = {r.doc_id: r for r in dedup_substrings(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    gone = sum(passages[d % 400] in text and passages[d % 400] not in got[d].text for d, text in rows[400:])
    assert gone >= 380
    assert all(got[d].text == text for d, text in rows[:400])
    assert all(len(text) - len(got[d].text) <= len(passages[d % 400]) + 8 for d, text in rows)
