"""Substring deduplication by content-defined chunks.

A rolling gear hash cuts a text wherever its last bytes hash to a certain pattern. So the same
passage is cut in the same places in every document, whatever stands before it; its
chunks are found again by digest. The chunks at both ends of a passage differ with the text around it, so
runs of repeated chunks are extended byte by byte. The passages go everywhere but where they occur first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.common import batches, row_key, text_bytes
from regflow.operators.joins import salted_join
from regflow.session import stored
from regflow.sources.tables import read_table

#: Bits of the gear hash that are zero at a cut: one byte in 16 on average, after LEAST bytes.
MASK = 0xF0000000
LEAST = 16
MOST = 1024
#: Bytes that a repeated passage has at least, to go: some 25 words.
RUN = 160

#: The gear: a fixed random number for each byte.
GEAR = np.random.RandomState(7).randint(0, 1 << 32, 256, np.uint64).astype(np.uint32)


def cuts(text: bytes, least: int = LEAST, most: int = MOST, mask: int = MASK) -> list[int]:
    """Ends of a text's chunks, the last being its length.

    The hash of a place covers the 32 bytes up to it. Chunks have ``least`` to ``most`` bytes (up to 3
    more, as no character is split), but for the last.
    """
    data = np.frombuffer(text, np.uint8)
    gear = GEAR[data]
    for shift in (1, 2, 4, 8, 16):  # sums of the last 2, 4, ... 32 bytes, each shifted by its age
        gear[shift:] += gear[:-shift] << np.uint32(shift)
    starts = (data & 0xC0) != 0x80
    found = np.flatnonzero(((gear[:-1] & np.uint32(mask)) == 0) & starts[1:]) + 1
    out, last = [], 0
    for end in [*found.tolist(), len(text)]:
        while end - last > most:
            last += most
            while not starts[last]:
                last += 1
            out.append(last)
        if end - last >= least:
            out.append(end)
            last = end
    if last < len(text):
        out.append(len(text))
    return out


def text_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of every whole text: doc_id, key (of id and text), digest, and ``spot``, a number with their place.

    A spot has the start in its upper half, then 16 bits for the length, and in 8 bits each the bytes from the start of the
    fourth chunk before and to the end of the next one, in eights.
    """
    import pyarrow as pa

    def work(stream):
        import xxhash
        for batch in batches(stream, 256):
            owner, spots, digests = [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                if not text:
                    continue
                ends = cuts(text)
                starts = [0, *ends[:-1]]
                end = np.array(ends)
                start = np.array(starts)
                back = start - np.concatenate([np.zeros(4, np.int64), start])[:len(start)]
                after = np.append(end[1:], end[-1]) - end
                spots.append(start << 32 | (end - start) << 16 | np.minimum(-(-back // 8), 255) << 8 | -(-after // 8))
                owner.append(np.full(len(ends), i, np.int32))
                digests += [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, ends)]
            own = pa.array(np.concatenate([np.zeros(0, np.int32), *owner]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own), batch.column(1).take(own), pa.array(np.array(digests, np.uint64).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *spots]))], names=["doc_id", "key", "digest", "spot"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key().alias("key"), text_bytes()).mapInArrow(
        work, f"doc_id {kind}, key long, digest long, spot long")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """(key, found): per document the chunks that occur earlier, [(spot, first)].

    Occurrences are ordered by doc_id (NULL first), then text hash, then position; ``first`` is the first one's (doc_id, key, spot).
    All chunks are shuffled once, and a frequent one's occurrences pass through a sort, not through memory.
    """
    place = ["doc_id", "key", "spot"]
    first = F.first(F.struct(*place)).over(Window.partitionBy("digest").orderBy(*place))
    later = text_chunks(docs).withColumn("first", first).filter("key != first.key or spot != first.spot")
    return later.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("spot", "first"))).alias("found"))


def _place(spot: int) -> tuple[int, int, int, int]:
    """Start and end of a chunk, and how far a passage may go on before and after it."""
    start = spot >> 32
    return start, start + (spot >> 16 & 0xFFFF), min(start, 8 * (spot >> 8 & 0xFF)), 8 * (spot & 0xFF)


def _asked(found: list[dict], run: int) -> list[tuple[int, bool, int, int, int]]:
    """Ends of runs of chunks that follow each other here and where they occur first: (at, before, first_key, first_at, n).

    The texts may agree for up to ``n`` more bytes: from the first common cut on, both texts are cut alike, so the passage ends
    within the next chunk, and few chunks lie between its start and that cut. Runs that can't reach ``run`` bytes are left out.
    """
    runs: list[list] = []  # start, end, bytes before and after, first key, first start and end
    for c in found:
        (start, end, back, after), first = _place(c["spot"]), _place(c["first"]["spot"])
        key = c["first"]["key"]
        if runs and runs[-1][1] == start and runs[-1][4] == key and runs[-1][6] == first[0]:
            runs[-1][1], runs[-1][3], runs[-1][6] = end, after, first[1]
        else:
            runs.append([start, end, back, after, key, first[0], first[1]])
    out = []
    for start, end, back, after, key, first_start, first_end in runs:
        back = min(back, first_start)
        if back + end - start + after >= run:
            out += [(start, True, key, first_start, back)] if back else []
            out += [(end, False, key, first_end, after)] if after else []
    return out


def surroundings(docs: DataFrame, found: DataFrame, run: int) -> DataFrame:
    """(key, more): what stands beyond the ends of repeated chunks where they occur first, [(at, before, part)]."""
    import pyarrow as pa

    def ask(stream):
        for batch in batches(stream):
            rows = [(key, *end) for key, chunks in zip(*(c.to_pylist() for c in batch.columns)) for end in _asked(chunks, run)]
            types = (pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             names=["key", "at", "before", "first_key", "first_at", "n"])

    place = ["first_key", "first_at", "before"]
    asked = stored(found.select("key", "found").mapInArrow(
        ask, "key long, at int, before boolean, first_key long, first_at int, n int"), "passage-ends")
    start = F.when(F.col("before"), F.col("first_at") - F.col("n")).otherwise(F.col("first_at"))
    texts = docs.select(row_key().alias("first_key"), text_bytes().alias("text"))
    parts = texts.join(asked.groupBy(place).agg(F.max("n").alias("n")), "first_key").select(
        *place, F.substr("text", start + 1, F.col("n")).alias("part")).dropDuplicates(place)
    return salted_join(asked, parts, place, F.struct("key", "at")).groupBy("key").agg(
        F.collect_list(F.struct("at", "before", "part")).alias("more"))


def _common(a: bytes, b: bytes, before: bool) -> int:
    """Number of equal bytes from the start, or from the end if ``before``."""
    n = min(len(a), len(b))
    if before:
        a, b = a[:-n - 1:-1], b[:-n - 1:-1]
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def _passages(text: bytes, found: list[dict], more: list[dict], run: int) -> list[tuple[int, int, list]]:
    """Touching repeated chunks, extended as far as the text agrees with ``more``, in whole characters: (start, end, ids of first places).

    Those under ``run`` bytes are left out; the others are merged where they overlap.
    """
    beyond = {}
    for at, before, part in ((m["at"], m["before"], m["part"]) for m in more):
        own = text[max(0, at - len(part)):at] if before else text[at:at + len(part)]
        beyond[at, before] = _common(own, part, before)
    runs: list[list] = []  # end of the chunks, start and end of the passage, ids
    for c in found:
        start, end, _, _ = _place(c["spot"])
        low, high = start - beyond.get((start, True), 0), end + beyond.get((end, False), 0)
        if runs and start <= runs[-1][0]:
            last = runs[-1]
            last[:3] = end, min(last[1], low), max(last[2], high)
            last[3].append(c["first"]["doc_id"])
        else:
            runs.append([end, low, high, [c["first"]["doc_id"]]])
    merged: list[tuple[int, int, list]] = []
    for _, low, high, ids in runs:
        while text[low] & 0xC0 == 0x80:
            low += 1
        while high < len(text) and text[high] & 0xC0 == 0x80:
            high -= 1
        if high - low < run:
            continue
        while merged and low <= merged[-1][1]:
            a, b, before = merged.pop()
            low, high, ids = min(a, low), max(b, high), [*before, *ids]
        merged.append((low, high, ids))
    return merged


def dedup_substrings(docs: DataFrame, run: int = RUN) -> DataFrame:
    """doc_id, ``text`` without its repeated passages, and what was cut in ``removed``.

    ``removed`` lists (start, length, first_ids): bytes of the original text, and the documents
    where the passage's chunks occur first. Passages under ``run`` bytes stay. A NULL text stays NULL, an empty one
    empty; rows with the same id and text count as one document and fare alike.
    """
    import pyarrow as pa

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(repeated_chunks(docs), "repeats")
    found = found.join(surroundings(docs, found, run), "key", "left")
    whole = docs.select("doc_id", F.col("text").cast("binary").alias("text"), row_key().alias("key"))
    joined = whole.join(found.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "found", "more")
    schema = f"doc_id {kind}, text string, removed array<struct<start:int,length:int,first_ids:array<{kind}>>>"

    def cut(stream):
        for batch in batches(stream):
            texts, removed = [], []
            for text, chunks, more in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                gone = _passages(text, chunks or [], more or [], run)
                at, left = 0, []
                for start, end, _ in gone:
                    left.append(text[at:start])
                    at = end
                texts.append(text if not gone else b"".join([*left, text[at:]]))
                removed.append([{"start": s, "length": e - s, "first_ids": list(dict.fromkeys(ids))}
                                for s, e, ids in gone])
            ids = batch.schema.field(0).type
            spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("first_ids", pa.list_(ids))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts], pa.string()),
                 pa.array(removed, spans)], names=["doc_id", "text", "removed"])

    return joined.mapInArrow(cut, schema)


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without passages that earlier documents (or places) hold."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.length)
    return dedup_substrings(docs).select("doc_id", cut.alias("removed_bytes"), "removed", "text")
