"""Document fingerprints by Order MinHash, whose likeness follows the edit distance.

A text's k-mers are numbered by occurrence, so that repeats count. Each of many hash functions
picks the smallest few, which are put back in text order and hashed as a tuple. Two
texts agree on a tuple only if they share the k-mers and their order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.common import map_arrow, text_bytes

#: Bytes of a k-mer: those of one 64-bit number.
K = 8
#: Tuples of a fingerprint; each takes two bytes, or four hex digits.
TUPLES = 64
#: Hashes that are held at once for one text, unless one function alone needs more.
HELD = 1 << 20

_random = np.random.RandomState(11)
FACTORS = _random.randint(0, 1 << 31, TUPLES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = _random.randint(0, 1 << 31, TUPLES).astype(np.uint32) * np.uint32(2)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def order_minhash(text: bytes) -> str:
    """Fingerprint of a text: for each hash function, four hex digits of the ordered pair of its
    two smallest k-mers. Texts under K bytes are filled up; the empty text has zeros only."""
    n = len(text)
    if not n:
        return "0000" * TUPLES
    padded = np.frombuffer(text + bytes(K - 1), np.uint8)
    kmers = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, K)).view("<u8").ravel()
    bits = np.uint64(n.bit_length())
    # Equal k-mers come together, in text order: high bits of the hash, then the position.
    both = np.sort((_mixed(kmers) >> bits << bits) | np.arange(n, dtype=np.uint64))
    place, kmer = both & ((np.uint64(1) << bits) - np.uint64(1)), both >> bits
    index = np.arange(n)
    new = np.ones(n, bool)
    new[1:] = kmer[1:] != kmer[:-1]
    occurrence = index - np.maximum.accumulate(np.where(new, index, 0))
    numbered = (_mixed(kmer + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    out = np.empty(TUPLES, ">u2")
    step = max(1, HELD // n)
    for start in range(0, TUPLES, step):
        hashes = (numbered ^ MASKS[start:start + step, None]) * FACTORS[start:start + step, None]
        rows = np.arange(len(hashes))
        one = hashes.argmin(1)
        hashes[rows, one] = 0xFFFFFFFF
        two = hashes.argmin(1)
        swap = place[one] > place[two]
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        pair = numbered[one].astype(np.uint64) << np.uint64(32) | numbered[two]
        out[start:start + step] = _mixed(pair) >> np.uint64(48)
    return out.tobytes().hex()


def fingerprint(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint of each text column: ``texts`` maps them to new names.

    The text columns go; others stay, but for those that a new name replaces. NULL is the
    empty text. Equal texts have equal fingerprints.
    """
    kept = [c for c in docs.columns if c not in texts and c not in texts.values()]
    schema = docs.select(*kept, *[F.lit("").alias(c) for c in texts.values()]).schema.toDDL()

    def work(batch):
        return [*batch.columns[:len(kept)], *[[order_minhash(t) for t in column.to_pylist()] for column in batch.columns[len(kept):]]]

    return map_arrow(docs.select(*kept, *[text_bytes(c) for c in texts]), work, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of tuples that two fingerprints have in common, 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    digits = lambda x, i: F.substring(x, 4 * i + 1, 4)
    return sum((F.when(digits(a, i) == digits(b, i), 1).otherwise(0) for i in range(TUPLES)), F.lit(0)) / F.lit(float(TUPLES))
