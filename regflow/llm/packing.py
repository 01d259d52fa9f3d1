"""Packing tokenised documents into training sequences of a fixed length.

Only lengths decide how well documents fit, and there are at most ``size`` of them. So the
documents are counted by length, sequences are composed on those counts, and the
composition is dealt back to the documents by their rank among those of equal length.
Counts and composition stay small for any corpus.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.common import text_bytes
from regflow.session import stored
from regflow.sources.tables import read_table

SIZE = 4096
END = 1
#: Runs of letters or marks whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 800_000
#: New ones that are encoded together.
TOGETHER = 10_000
#: Bytes of text whose distinct words are looked up together.
TEXT = 16 << 20
#: Marks that are split from the letters before them.
MARKS = string.punctuation
#: Pieces of one length that are ranked together, on average.
RANKED = 1_000


class WordIds:
    """Token ids (little-endian unsigned 32-bit) of texts, each distinct word being encoded once.

    For tokenizers that split at white space and drop it, split letters from marks, lower-case
    everything and mark the last token of a run of letters: there a text's ids are those of its words in a row, and a
    word's are those of its letters, whatever their case, and of the marks after them.
    """

    #: By tokenizer. A worker process keeps what it knows from task to task.
    known: dict[str, WordIds] = {}

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer
        model = Tokenizer.from_str(tokenizer)
        self.encode = model.encode_batch_fast
        suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix") or "\0"
        self.last = np.zeros(model.get_vocab_size(), bool)
        self.last[[i for token, i in model.get_vocab().items() if token.endswith(suffix)]] = True
        self.parts: dict[str, bytes] = {}

    @classmethod
    def of_model(cls, tokenizer: str) -> WordIds:
        if tokenizer not in cls.known:
            cls.known[tokenizer] = cls(tokenizer)
        return cls.known[tokenizer]

    def _learn(self, parts: list[str], letters: bool) -> None:
        """Encode ``parts``; those of letters only go as one text, as it's known where each of them ends."""
        if letters:
            flat = np.array(self.encode([" ".join(parts)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.last[flat]) + 1
            if len(ends) != len(parts) or ends[-1] != len(flat):
                return self._learn(parts, False)
        else:
            found = [e.ids for e in self.encode(parts, add_special_tokens=False)]
            flat, ends = np.fromiter(chain.from_iterable(found), "<u4"), np.cumsum([*map(len, found)])
        ids, start = flat.tobytes(), 0
        for part, end in zip(parts, (4 * ends).tolist()):
            self.parts[part] = ids[start:end]
            start = end

    def of_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words."""
        if len(self.parts) > REMEMBERED:
            self.parts = {}
        bodies, marks = [], {}
        for at, word in enumerate(words):
            body = word.rstrip(MARKS)
            if body.isalpha():
                if len(body) < len(word):
                    marks[at] = word[len(body):]
                bodies.append(body.lower() if body.isascii() or max(body) < "\u0130" else body)
            else:
                bodies.append(word)
        new = set(bodies).union(marks.values()).difference(self.parts, [""])
        letters = [part for part in new if part.isalpha()]
        for some, whole in ((letters, True), (list(new.difference(letters)), False)):
            for at in range(0, len(some), TOGETHER):
                self._learn(some[at:at + TOGETHER], whole)
        self.parts[""] = b""
        ids = [*map(self.parts.__getitem__, bodies)]
        for at, mark in marks.items():
            ids[at] += self.parts[mark]
        return ids

    def of(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text; ``texts`` are UTF-8 bytes."""
        split = pc.split_pattern(pc.replace_substring(texts, b"\n", b" "), b" ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self.of_words([w.decode("utf-8", "replace") for w in words.dictionary.to_pylist()]), pa.binary())
        found = ids.take(words.indices)  # lies in memory in the order of the texts
        ends = np.frombuffer(found.buffers()[1], np.int32)[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        data = memoryview(found.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows whose second columns hold about TEXT bytes together."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, end: int = END) -> DataFrame:
    """Documents as pieces of at most ``size`` tokens: doc_id, piece, start, length, ids.

    ``tokenizer`` is a file of the tokenizers library whose model drops white space between
    words. Every document ends with id ``end``; only longer ones are cut. ``ids``
    are little-endian unsigned 32-bit numbers. A NULL text is empty: one piece, the end.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    last, width = np.array([end], "<u4").tobytes(), 4 * size

    def cut(stream):
        known = WordIds.of_model(model)
        for batch in chain.from_iterable(map(_slices, stream)):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), known.of(batch.column(1))):
                ids += last
                rows += [(doc_id, k, k * size, len(part) // 4, part) for k, part in enumerate(
                    ids[i:i + width] for i in range(0, len(ids), width))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes()).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _exact(gap: int, left: np.ndarray, pairs: np.ndarray) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, or none.

    ``left`` counts pieces by length; ``pairs`` counts, by sum, the pairs of lengths still there.
    """
    if left[gap]:
        return [gap]

    def pair(total: int, used: int = 0) -> list[int]:
        a = np.arange(total // 2, 0, -1)
        free = left.copy() if used else left
        if used:
            free[used] -= 1
        fits = (free[a] > 0) & (free[total - a] > (2 * a == total))
        return [int(total - a[k]), int(a[k])] if fits.any() and (k := int(np.argmax(fits))) >= 0 else []

    if pairs[gap] and (found := pair(gap)):
        return found
    thirds = np.arange(gap - 2, (gap + 2) // 3 - 1, -1)
    for c in thirds[(left[thirds] > 0) & (pairs[gap - thirds] > 0)]:
        if found := pair(gap - int(c), int(c)):
            return [int(c), *found]
    return []


def compose(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences for so many pieces of each length: (how many alike, [(length, times)]).

    The longest length left opens a sequence. Its gap is filled exactly by one, two or
    three lengths if any available ones add up to it; else the longest that fits goes in, and the
    rest of the gap is tried again. Each composition repeats until a length runs out, so there
    are about as many compositions as lengths, whatever the counts.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    here = (left > 0).astype(np.float64)
    width = 1 << (2 * size + 2).bit_length()
    pairs = np.rint(np.fft.irfft(np.fft.rfft(here, width) ** 2, width))[:size + 1].astype(np.int64)
    out = []
    for longest in range(size, 0, -1):
        while left[longest]:
            taken = {longest: 1}
            left[longest] -= 1
            gap = size - longest
            while gap:
                if found := _exact(gap, left, pairs):
                    for x in found:
                        taken[x] = taken.get(x, 0) + 1
                        left[x] -= 1
                    break
                fits = np.flatnonzero(left[1:gap + 1])
                if not len(fits):
                    break
                best = int(fits[-1]) + 1
                times = int(min(left[best], max(1, gap // best - 1)))
                taken[best] = taken.get(best, 0) + times
                left[best] -= times
                gap -= times * best
            more = int(min(left[x] // n for x, n in taken.items()))
            for x, n in taken.items():
                left[x] -= more * n
            out.append((1 + more, sorted(taken.items(), reverse=True)))
            for x in taken:
                if not left[x] and here[x]:  # its pairs are gone
                    sums = x + np.flatnonzero(here)
                    here[x] = 0
                    np.subtract.at(pairs, sums[sums <= size], np.where(sums[sums <= size] == 2 * x, 1, 2))
    return out


def _deal(compositions: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, offset, times) in order of rank."""
    dealt: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for alike, parts in compositions:
        offset = 0
        for length, times in parts:
            dealt.setdefault(length, []).append((ranks.get(length, 0), sequence, offset, times))
            ranks[length] = ranks.get(length, 0) + alike * times
            offset += length * times
        sequence += alike
    return {length: np.array(rows) for length, rows in dealt.items()}


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of ``size`` tokens.

    Needs doc_id, piece and ``length`` (1 to ``size``); other columns stay. Sequences
    are numbered from 0 and have no gaps between pieces. Repeated rows are packed each.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    lengths = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("alike"))  # at most ``size`` rows
    dealt = _deal(compose(dict(lengths.collect()), size))

    # Ranks among equal lengths, by groups that stay small however many pieces are alike.
    mixed = F.xxhash64("doc_id", "piece", *[c for c in ("start", "ids", "ids_crc32") if c in pieces.columns])
    spread = pieces.select(F.struct("*").alias("row"), "length", mixed.alias("mixed")).join(F.broadcast(lengths), "length").select(
        "row", "length", F.pmod("mixed", 1 + F.floor(F.col("alike") / RANKED)).alias("part"))
    before = spread.groupBy("length", "part").count().withColumn("before", F.coalesce(F.sum("count").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = spread.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy(
        "row.doc_id", "row.piece")) - 1).join(before.drop("count"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(stream):
        for batch in stream:
            lengths, ranks = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64)
            out = np.zeros((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                runs = dealt[int(length)]
                first, sequence, offset, times = runs[np.searchsorted(runs[:, 0], ranks[at], "right") - 1].T
                out[0, at] = sequence + (ranks[at] - first) // times
                out[1, at] = offset + (ranks[at] - first) % times * length
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(out[0]), pa.array(out[1])],
                                             names=["row", "sequence_id", "offset"])

    schema = ranked.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return ranked.select("length", "rank", "row").mapInArrow(place, schema.schema).select(
        "row.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their places, and a checksum of their token ids."""
    docs = read_table(spark, base_dir, "documents")
    pieces = token_pieces(docs, tokenizer or default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
