"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

Pairs are found by a generalised pigeonhole. The 64 bits are dealt into parts, each with
a threshold of its own; when the thresholds plus one add up to the distance plus one, two
fingerprints within the distance agree within the threshold on some part. Bits that tend
to agree go into one part, and a small dynamic program gives each part its threshold by
the probes and candidates it is expected to cost. Texts are hashed in Spark's tasks, and
only distinct fingerprints are probed, so a group of exact copies costs one row.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.common import map_arrow, row_key, text_bytes
from regflow.operators.components import connected_components
from regflow.operators.joins import salted_join
from regflow.session import stored
from regflow.sources.tables import read_table

BITS = 64
SHINGLE = 3
MAX_DISTANCE = 2
SEED = 42
#: Fingerprints that may share a part's bits and still be compared pair by pair.
BUCKET = 64
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text as a signed number: per bit, what over half its shingles' hashes have."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(x) for x in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(shingles), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in shingles[start:start + BLOCK]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the fingerprint (long) of the whole text in ``fp``.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer words
    than a shingle is one shingle, and one without words (or NULL) has fingerprint 0.
    """
    kept = [c for c in docs.columns if c not in (text, "fp")]
    schema = docs.select(kept).withColumn("fp", F.lit(0).cast("long")).schema.toDDL()

    def work(batch):
        return [*batch.columns[:-1], [simhash(t, shingle) for t in batch.column(-1).to_pylist()]]

    return map_arrow(docs.select(*kept, text_bytes(text)), work, schema)


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together (64 x 64)."""
    import pyarrow as pa

    def count(stream):
        total, both = 0, np.zeros((BITS, BITS))
        for batch in stream:
            values = batch.column(0).to_numpy().astype(">i8")
            for start in range(0, len(values), BLOCK):
                bits = np.unpackbits(values[start:start + BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
                bits = bits[:, ::-1].astype(np.float32)
                both += bits.T @ bits
            total += len(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(both.ravel(), total))], names=["cell", "n"])

    cells = prints.select("fp").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():  # always 4,097 rows
        found[cell] = n
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def group_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits dealt into equal parts, each grown by the bit most correlated with it."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [free.pop(int(np.argmax(related[np.ix_(free, free)].sum(1))))]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(1)))))
        groups.append(sorted(group))
    return groups


def expected_cost(total: int, p: np.ndarray, threshold: int) -> float:
    """Probes and candidate pairs of a part whose bits are set with chances ``p``."""
    if threshold < 0:
        return 0.0
    near = np.zeros(threshold + 1)  # chance that two fingerprints differ in so many bits
    near[0] = 1
    for q in 2 * p * (1 - p):
        near = near * (1 - q) + np.append(0, near[:-1]) * q
    return total * (1 + len(p) * (threshold > 0)) + total * (total - 1) / 2 * near.sum()


def allocate(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts with their thresholds: the cheapest of all numbers of parts and allocations.

    For each number of parts, a dynamic program over the parts spends ``distance + 1``
    on thresholds plus one; a part may stay out with -1.
    """
    p = np.diag(both) / max(total, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for parts in range(1, distance + 2):
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in group_bits(total, both, parts):
            step: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for spent, (cost, chosen) in table.items():
                for threshold in range(-1, distance - spent + 1):
                    new = cost + expected_cost(total, p[bits], threshold)
                    key = spent + threshold + 1
                    if key not in step or new < step[key][0]:
                        step[key] = (new, [*chosen, (bits, threshold)])
            table = step
        if distance + 1 in table and table[distance + 1][0] < best[0]:
            best = table[distance + 1]
    return [(bits, threshold) for bits, threshold in best[1] if threshold >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _probes(bits: list[int], flips: bool) -> Column:
    """Keys of a fingerprint on some bits: those bits, and with ``flips`` each one flipped."""
    own = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
    flipped = [own.bitwiseXOR(F.lit(_signed(1 << b))) for b in bits] if flips else []
    return F.array(own, *flipped)


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) whose connected components are those of all pairs within ``distance`` bits.

    ``prints`` holds distinct fingerprints in ``fp``; ``distance`` is 0, 1 or 2.
    Fingerprints that share a probe are compared in pairs as long as at most ``bucket``
    share it. Those in larger groups are linked without pairs: each is listed under
    itself and its 64 one-bit neighbours, and all that are listed under one value are
    within two bits of each other, so linking each to the smallest loses nothing.
    """
    if distance not in (0, 1, 2):
        raise ValueError("distance must be 0, 1 or 2")
    total, both = bit_counts(prints)
    keys = None
    for i, (bits, threshold) in enumerate(allocate(total, both, distance)):
        part = prints.select("fp", F.lit(i).alias("part"), F.explode(_probes(bits, threshold > 0)).alias("key"))
        keys = part if keys is None else keys.unionByName(part)
    shared = keys.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = stored(salted_join(keys, shared, ["part", "key"], F.col("fp")), "simhash-probes")

    few = met.filter(F.col("n") <= bucket)
    a, b = few.alias("a"), few.alias("b")
    differ = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.fp") < F.col("b.fp")) & (differ <= distance)).select(
                       F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))

    many = met.filter(F.col("n") > bucket).select("fp").distinct()
    around = many.select("fp", F.explode(_probes(list(range(BITS)), distance > 0)).alias("key"))
    centre = F.min("fp") if distance == 2 else F.min(F.when(F.col("fp") == F.col("key"), F.col("fp")))
    centres = around.groupBy("key").agg(centre.alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    stars = salted_join(around, centres, ["key"], F.col("fp")).select("a", F.col("fp").alias("b"))
    return pairs.unionByName(stars).filter("a != b").distinct()


def _grouped(docs: DataFrame, distance: int, shingle: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row (doc_id, key, fp), and the component of every fingerprint (fp, low, component)."""
    found = stored(fingerprints(docs.select("doc_id", row_key().alias("key"), "text"), shingle), "simhash")
    groups = found.groupBy("fp").agg(F.min("doc_id").alias("low"))
    linked = connected_components(near_links(groups.select("fp"), distance), "simhash-groups")
    return found, groups.join(linked, groups.fp == linked.node, "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component"))


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE, shingle: int = SHINGLE) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach, the document's own included.
    A NULL id takes part but names no component; one of NULL ids alone is NULL. Repeated
    rows give repeated results, and an empty table an empty one.
    """
    found, labelled = _grouped(docs, distance, shingle)
    smallest = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    labels = salted_join(labelled, smallest, ["component"], F.col("fp")).select("fp", "component_id")
    return salted_join(found, labels, ["fp"], F.col("key")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each component: that of the smallest id, NULL last. All columns stay.

    Of rows that repeat its id and text, one is kept as well.
    """
    found, labelled = _grouped(docs, distance, shingle)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")
    own = found.groupBy("fp").agg(F.min(place).alias("place"))
    chosen = own.join(labelled, "fp").groupBy("component").agg(F.min("place").alias("place")).select("place.doc_id", "place.key")
    whole = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    kept = whole.join(chosen.hint("shuffle_hash"), (whole.key == chosen.key)
                      & F.col("doc.doc_id").eqNullSafe(chosen.doc_id), "left_semi")
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return kept.withColumn("nth", first).filter("nth = 1").select("doc.*")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate component."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
