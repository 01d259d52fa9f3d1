"""Tokenising and packing: ids equal the tokenizer's, sequences are gapless and full."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regflow.llm.packing import compose, default_tokenizer, pack, token_pieces

TEXTS = ["Hello, World! it's 42 tests", "", None, "á e x y ́b \x1c z<|endoftext|> q\r\n\tTab",
         "ΟΔΟΣ ΣΑΣ İstanbul", "word " * 9000, "x" * 5000, "  lead\n\n\ntrail  ",
         "Word, word. Word., ÉTÉ, Été. it's, 42. a.b, ., , ... <|ENDOFTEXT|> ÀB́, e\u0301T, ς. ﬁn, Ǆa. \u1112\u1161, ĲA."]


def test_ids_equal_the_tokenizers(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as length")
    got = defaultdict(bytes)
    for r in sorted(token_pieces(docs, default_tokenizer(), 100).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert (r.start, r.length) == (len(got[r.doc_id]) // 4, len(r.ids) // 4) and r.length <= 100
        got[r.doc_id] += bytes(r.ids)
    model = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(got[i], "<u4").tolist() == [*model.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("seed", range(6))
def test_compositions_use_every_piece_once(seed):
    rng = random.Random(seed)
    size = rng.choice([20, 100, 4096])
    counts = Counter(min(size, max(1, int(rng.lognormvariate(math.log(size / 4), 1)))) for _ in range(3000))
    out = compose(counts, size)
    used = Counter()
    for alike, parts in out:
        assert sum(x * n for x, n in parts) <= size
        for x, n in parts:
            used[x] += alike * n
    assert used == counts
    least = math.ceil(sum(x * n for x, n in counts.items()) / size)
    large = sum(n for x, n in counts.items() if 2 * x > size)
    assert sum(alike for alike, _ in out) <= max(least, large) * 1.01 + 1


def test_few_and_equal_lengths():
    assert compose({}, 10) == []
    assert sum(a for a, _ in compose({3: 10 ** 12}, 10)) == math.ceil(10 ** 12 / 3)
    assert sum(a for a, _ in compose({1: 25}, 10)) == 3
    assert sum(a for a, _ in compose({7: 5, 3: 5}, 10)) == 5
    assert sum(a for a, _ in compose({5: 1, 2: 1, 1: 3}, 10)) == 1


def test_places_are_gapless(spark, monkeypatch):
    monkeypatch.setattr("regflow.llm.packing.RANKED", 50)  # several ranked groups
    rng = random.Random(1)
    rows = [(d, 0, rng.choice([7, 7, 7, rng.randrange(1, 65)]), "x") for d in range(2000)] + [(None, 0, 7, "x")] * 3
    df = spark.createDataFrame(rows, "doc_id long, piece int, length long, rank string").repartition(4)
    out = pack(df, 64)
    assert out.columns == ["doc_id", "piece", "length", "rank", "sequence_id", "offset"]
    got = defaultdict(list)
    for r in out.collect():
        got[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, got.values())) == len(rows)
    for parts in got.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert pack(df.limit(0), 64).count() == 0
