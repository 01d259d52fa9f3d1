"""Language-model scores by context-tree weighting.

A text is read as bytes, each byte as eight binary decisions. Every context of the
last 0 to DEPTH bytes keeps a Krichevsky-Trofimov estimate of each decision; context-tree weighting
mixes them over all depths, by how well each has coded the training texts.

The tree has no size limit and never is in one place. Contexts that share the two bytes nearest to the
predicted one form a subtree that lies in one task, as sorted numbers; only the contexts of one byte or none are
common to all. Documents are dealt into blocks; each block asks the subtrees for the byte sequences that
it holds, and scores its documents with the answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.common import batches, row_key, text_bytes
from regflow.llm.vectors import meet
from regflow.session import stored
from regflow.sources.tables import read_table

#: Bytes of the longest contexts: most words with the blank before. With the next byte they must fit a 64-bit key.
DEPTH = 6
#: Bytes of text in a block, and in what is turned into numbers at once.
BLOCK = 20 << 20
SLICE = 1 << 20
#: Most texts that are turned into numbers at once: as many as one byte can tell apart.
TEXTS = 256
#: Most tasks that subtrees and words are dealt to, and keys that a task merges at once.
SHARES = 4096
MERGED = 4 << 20
#: Keys that are sorted at a time.
RANGE = 1 << 18


def _sequences(texts: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``depth`` before it as a number, text after text, and how many each text has.

    Texts are words; one blank stands between two, and a line end closes a text. The byte itself is lowest in its number, the
    one just before it highest. Before a text stand line ends, as if another had ended.
    """
    streams = [b"\n" * depth + b" ".join(t) + b"\n" for t in texts]
    lengths = np.array([*map(len, streams)])
    data = b"".join(streams) + bytes(8)
    use = np.ones(len(data) - 8 - depth, bool)
    for end in np.cumsum(lengths)[:-1]:
        use[end - depth:end] = False
    eight = np.ndarray(len(use), "<i8", data, strides=(1,))[use]  # the bytes from each place on, first one lowest
    return (eight & (1 << 8 * depth) - 1) << 8 | eight >> 8 * depth & 255, lengths - depth


def _words(texts: list[list[bytes]]) -> np.ndarray:
    """Every word as a number."""
    from xxhash import xxh3_64_intdigest
    return (np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64) >> np.uint64(1)).view(np.int64)


def _slices(texts: list[bytes]) -> list[slice]:
    """Neighbouring texts of about SLICE bytes together, at most TEXTS."""
    ends, size, start = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE or i + 1 in (len(texts), start + TEXTS):
            ends.append(slice(start, i + 1))
            start, size = i + 1, 0
    return ends


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed, after how many they are.

    All their lowest bytes come first, then the next ones: small numbers compress well so. They are compressed here
    because Spark holds many rows at once, as they are, when it reads, sorts and hands them to workers.
    """
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _numbers(packed: bytes) -> np.ndarray:
    planes = pa.decompress(memoryview(packed)[8:], 8 * int.from_bytes(packed[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _packed(keys: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them."""
    return _planes(np.diff(keys, prepend=0))


def _keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_numbers(packed))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of ascending arrays, ascending, with the sums of their counts; long ones are merged range by range."""
    total, longest = sum(map(len, keys)), max(keys, key=len, default=np.zeros(0, np.int64))
    step = len(longest) * RANGE // max(total, 1)
    if total > 2 * RANGE and 0 < step < len(longest):
        cuts = [[0, *np.searchsorted(k, longest[step::step]), len(k)] for k in keys]
        parts = [_merged([k[c[i]:c[i + 1]] for k, c in zip(keys, cuts)], [n[c[i]:c[i + 1]] for n, c in zip(counts, cuts)])
                 for i in range(len(cuts[0]) - 1)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    key, n = np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts])
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(n, first) if len(first) else n


def _hold(held: list[list[np.ndarray]], keys: np.ndarray, counts: np.ndarray) -> None:
    """Adds ascending keys and their counts to those held, which are merged when the later ones outweigh the first."""
    held[0].append(keys)
    held[1].append(counts)
    if len(held[0]) > 1 and sum(map(len, held[0][1:])) > max(MERGED, len(held[0][0])):
        held[:] = ([x] for x in _merged(*held))


def _listed(stream: Iterator[pa.RecordBatch], depth: int, shares: int) -> Iterator[pa.RecordBatch]:
    """A block's byte sequences and words with how often training texts hold them, by the task that knows them."""
    words, sequences = [[], []], [[], []]
    for part in batches(stream):
        block = part.column("block")[0].as_py()
        for train in (True, False):
            texts = [t for t, x in zip(part.column("text").to_pylist(), part.column("train").to_pylist()) if x is train]
            for some in _slices(texts):
                split = [t.lower().split() for t in texts[some]]
                for held, found in (words, _words(split)), (sequences, _sequences(split, depth)[0]):
                    key, n = np.unique(found, return_counts=True)
                    _hold(held, key, (train * n).astype(np.int32))
    numbers, times = _merged(*words)
    key, n = _merged(*sequences)
    del words, sequences, part, texts
    top = min(depth, 2)

    def row(is_word: bool, share: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        cells = (block, pa.int32()), (is_word, pa.bool_()), (share, pa.int32()), (_packed(keys), pa.binary()), (_planes(n), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in cells], names=["block", "is_word", "share", "keys", "n"])

    # Keys are ascending, so those of a subtree are neighbours.
    ends = np.searchsorted(key, np.arange(256 ** top + 1) << (8 * (depth - top) + 8))
    subtree = np.flatnonzero(np.diff(ends))
    share = (subtree * 2654435761 >> 12) % shares
    for x in np.unique(share):
        at = [slice(*ends[i:i + 2]) for i in subtree[share == x]]
        yield row(False, int(x), np.concatenate([key[i] for i in at]), np.concatenate([n[i] for i in at]))
    del key, n
    for x in np.unique(numbers % shares):
        at = numbers % shares == x
        yield row(True, int(x), numbers[at], times[at])
    pa.default_memory_pool().release_unused()  # the worker stays for later tasks


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series beyond 6."""
    w = x + 6
    below = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return ((w - 0.5) * np.log(w) - w + 0.5 * math.log(2 * math.pi) + 1 / (12 * w) - 1 / (360 * w ** 3)
            + 1 / (1260 * w ** 5) - np.log(below))


def _coded(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives ``a`` zeros and ``b`` ones."""
    return _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1.0) - math.log(math.pi)


def _parents(node: np.ndarray, a: np.ndarray, b: np.ndarray, weighted: np.ndarray) -> tuple:
    """The nodes with a context one byte shorter: (node, a, b, weighted, share of the own estimate), and each child's place.

    A node is its context and, in the lowest byte, the decisions before it. Its weighted probability is
    the mean of its own estimate and of the product over its children.
    """
    parent, place = np.unique(node >> 16 << 8 | node & 255, return_inverse=True)
    a, b, below = (np.bincount(place, x, len(parent)) for x in (a, b, weighted))
    own = _coded(a, b)
    share = 1 / (1 + np.exp(np.minimum(below - own, 700.0)))
    return (parent, a, b, np.logaddexp(own, below) - math.log(2), share), place


def _levels(keys: np.ndarray, counts: np.ndarray, j: int, depth: int, top: int) -> tuple[np.ndarray, list, list]:
    """The tree of the ``j``-th decision about the last byte, over contexts of ``depth`` down to ``top`` bytes.

    Returns what every key decides, the nodes level by level as in :func:`_parents`, and where each key or node hangs. Each decision
    has a tree of its own; callers go through them one by one, so that one at most is in memory.
    """
    byte = keys & 255
    node, place = np.unique(keys >> 8 << 8 | 1 << j | byte >> (8 - j), return_inverse=True)
    one = byte >> (7 - j) & 1
    a, b = (np.bincount(place, counts * (one == x), len(node)) for x in (0, 1))
    levels, places = [(node, a, b, _coded(a, b), np.ones(len(node)))], [place]
    for _ in range(depth - top):
        level, place = _parents(*levels[-1][:4])
        levels.append(level)
        places.append(place)
    return one, levels, places


def _tops(keys: np.ndarray, counts: np.ndarray, depth: int, top: int) -> list[np.ndarray]:
    """node, a, b and weighted probability of the contexts of ``top`` bytes."""
    tops = [_levels(keys, counts, j, depth, top)[1][-1][:4] for j in range(8)]
    return [np.concatenate(column) for column in zip(*tops)]


def _decided(keys: np.ndarray, counts: np.ndarray, j: int, depth: int, top: int, above: tuple | None) -> np.ndarray:
    """log10 probability of every key's ``j``-th decision."""
    one, levels, places = _levels(keys, counts, j, depth, top)
    node = levels[-1][0]
    said, left = np.zeros(len(node)), np.ones(len(node))
    if above is not None:
        place = np.searchsorted(above[0], node >> 16 << 8 | node & 255)
        said, left = above[1][place], above[2][place]
    for (_, a, b, _, share), place in zip(levels[::-1], places[::-1]):
        said, left = said + left * share * (b + 0.5) / (a + b + 1), left * (1 - share)
        said, left = said[place], left[place]
    return np.log10(np.where(one == 1, said, 1 - said))


def _predictions(keys: np.ndarray, counts: np.ndarray, depth: int, top: int,
                 above: tuple[np.ndarray, np.ndarray, np.ndarray] | None) -> np.ndarray:
    """log10 probability of every key's last byte after the ones before.

    ``above`` has, for the nodes one byte shorter than those here, what they and shorter ones ``said`` so far, and
    the share left ``open``.
    """
    total = np.zeros(len(keys))
    for j in range(8):
        total += _decided(keys, counts, j, depth, top, above)
    return total


def _sums(found: np.ndarray, lengths: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values of each text's ``found`` numbers, summed; ``lengths`` says how many each of at most TEXTS texts has.

    Numbers are sorted with their text in the lowest byte, so that each is looked up once, and near the one before.
    """
    both = found.view(np.uint64) << np.uint64(8) | np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    both.sort()
    number = (both >> np.uint64(8)).view(np.int64)
    first = np.flatnonzero(np.diff(number, prepend=-1))
    value = values[np.searchsorted(keys, number[first])]
    return np.bincount((both & np.uint64(255)).view(np.int64), np.repeat(value, np.diff(first, append=len(number))), len(lengths))


def _common(tops: DataFrame, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """What the contexts shorter than ``top`` (1 or 2) bytes say: at most 65,280 nodes, whatever the corpus."""
    if not top:
        return None
    parent = F.shiftleft(F.shiftright("node", 16), 8).bitwiseOR(F.col("node").bitwiseAND(F.lit(255)))
    sums = tops.groupBy(parent.alias("node")).agg(*[F.sum(c).alias(c) for c in ("a", "b", "weighted")]).orderBy("node").toArrow()
    node, a, b, below = (c.to_numpy() for c in sums.columns)
    own = _coded(a, b)
    level = node, a, b, np.logaddexp(own, below) - math.log(2), 1 / (1 + np.exp(np.minimum(below - own, 700.0)))
    said, left = np.zeros(len(node)), np.ones(len(node))
    if top == 2:
        (_, a, b, _, share), place = _parents(*level[:4])
        said, left = (share * (b + 0.5) / (a + b + 1))[place], (1 - share)[place]
    _, a, b, _, share = level
    return node, said + left * share * (b + 0.5) / (a + b + 1), left * (1 - share)


def score_texts(docs: DataFrame, train: Column, depth: int = DEPTH) -> DataFrame:
    """doc_id, ``trained``, n_tokens, n_known, train_tokens, base_score and ``score`` of every document.

    Learns from the rows where ``train`` holds (NULL counts as not). Texts are read with A-Z lower-cased and
    white space between words as one blank, closed by a line end, which counts as a token. ``score`` is the
    text's log10 probability; ``base_score`` is that of its single words with one added to every
    count, for comparison. NULL is the empty text. Without training texts, every decision is even.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    top, n_blocks = min(depth, 2), 1 + size // BLOCK
    shares = min(4 * n_blocks, SHARES)
    blocks = docs.select("doc_id", text_bytes().alias("text"), F.coalesce(train, F.lit(False)).alias("train"),
                         F.pmod(row_key(), F.lit(n_blocks)).cast("int").alias("block"))

    def listing(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _listed(stream, depth, shares)

    listed = stored(blocks.groupBy("block").applyInArrow(
        listing, "block int, is_word boolean, share int, keys binary, n binary"), "sequences")

    def merge(stream):
        found: dict[bool, list] = {False: [[], []], True: [[], []]}
        share = None
        for batch in stream:
            share = batch.column("share")[0].as_py() if batch.num_rows else share
            for is_word, keys, n in zip(*(batch.column(c).to_pylist() for c in ("is_word", "keys", "n"))):
                _hold(found[is_word], _keys(keys), _numbers(n))
        if share is None:
            return
        key, n = _merged(*found[False])
        words, times = _merged(*found[True])
        rows = [(share, is_word, _packed(k[i:i + MERGED]), _planes(c[i:i + MERGED]), None, None, None, None)
                for is_word, k, c in ((False, key, n), (True, words, times)) for i in range(0, len(k), MERGED)]
        tops = [x.tobytes() for x in _tops(key, n, depth, top)]
        rows.append((share, None, None, None, *tops))
        for row in rows:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.bool_(), *[pa.binary()] * 6))], names=[
                "share", "is_word", "keys", "n", "node", "a", "b", "weighted"])

    model = stored(listed.drop("block").repartitionById(shares, "share").mapInArrow(
        merge, "share int, is_word boolean, keys binary, n binary, node binary, a binary, b binary, weighted binary"), "context-trees")

    def numbers(stream):
        for batch in stream:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, t)) for x, t in zip(row, (np.int64, *[np.float64] * 3))],
                                                 names=["node", "a", "b", "weighted"])

    def known(stream):
        for batch in stream:
            counts = [_numbers(n) for n in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([int(n.sum()) for n in counts], pa.int64()), pa.array(
                [int((n > 0).sum()) for n in counts], pa.int64())], names=["n", "known"])

    above = _common(model.filter("node is not null").select("node", "a", "b", "weighted").mapInArrow(
        numbers, "node long, a double, b double, weighted double"), top)
    n_train, distinct = model.filter("is_word").select("n").mapInArrow(known, "n long, known long").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    ends = docs.filter(train).count()  # every text has one
    n_train, distinct = n_train + ends, distinct + (ends > 0)

    def load(batches):
        rows = [r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("is_word", "keys", "n")))]
        out = {}
        for kind in (False, True):
            keys = [_keys(k) for is_word, k, _ in rows if is_word is kind]
            counts = [_numbers(n) for is_word, _, n in rows if is_word is kind]
            out[kind] = _merged(keys, counts)
        out[False] = out[False][0], _predictions(*out[False], depth, top, above)
        return out

    def answer(index, batch):
        kinds, keys = batch.column("is_word").to_pylist(), batch.column("keys").to_pylist()
        values = [index[kind][1][np.searchsorted(index[kind][0], _keys(k))].astype(np.float64 if kind else np.float32).tobytes()
                  for kind, k in zip(kinds, keys)]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "is_word", "keys")), pa.array(values, pa.binary())],
                                          names=["block", "is_word", "keys", "answers"])

    answers = meet(model.filter("keys is not null").select("share", "is_word", "keys", "n"), listed.drop("n"), shares, "is_word", load, answer,
                   "block int, is_word boolean, keys binary, answers binary")

    def score(left, right):
        rows = list(zip(*(right[c].to_pylist() for c in ("is_word", "keys", "answers"))))
        table = {}
        for kind, dtype in ((False, np.float32), (True, np.float64)):
            key = np.concatenate([np.zeros(0, np.int64), *[_keys(k) for is_word, k, _ in rows if is_word is kind]])
            value = np.concatenate([np.zeros(0, dtype), *[np.frombuffer(v, dtype) for is_word, _, v in rows if is_word is kind]])
            order = np.argsort(key)
            table[kind] = key[order], value[order]
        whole, out, texts = n_train + distinct + 1, [], left["text"].to_pylist()
        for part in _slices(texts):
            split = [t.lower().split() for t in texts[part]]
            n_words = [*map(len, split)]
            count = table[True][1][np.searchsorted(table[True][0], _words(split))]
            text = np.repeat(np.arange(len(split)), n_words)
            known, base = (np.bincount(text, x, len(split)) for x in (count > 0, np.log10((count + 1) / whole)))
            out.append((np.add(n_words, 1), known + (ends > 0), base + math.log10((ends + 1) / whole),
                        _sums(*_sequences(split, depth), *table[False])))
        columns = [np.concatenate(c).astype(k) for c, k in zip(zip(*out), (np.int64, np.int64, np.float64, np.float64))]
        return pa.table([left["doc_id"], left["train"], *columns],
                        names=["doc_id", "trained", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, trained boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(n_train).cast("long"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's score by a model of about six in seven of them; the others are held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~out).select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                                          "train_tokens", "base_score", "score")
