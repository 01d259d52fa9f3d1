"""What the vector searches share: whole-number vectors, exact products, and shares that meet queries.

Candidates are dealt into shares that a task can hold. A share's candidates reach their task
first and stay there; the queries sent to that share then stream past them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components of all vectors in a share: 64 MB as doubles.
SHARE = 1 << 23
#: Fewest vectors in a share of a small table.
FEW = 4096
#: Queries that are compared at a time.
TOGETHER = 128


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: float = 256.0) -> DataFrame:
    """``rows`` with ``vector`` replaced by ``numbers``: each component times ``scale``, rounded down.

    Rows with a NULL vec_id or vector, or with a component that is NULL or not finite, are left out.
    """
    sound = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return rows.filter(F.col("vec_id").isNotNull() & sound).withColumn("numbers", numbers).drop(vector)


def even_width(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """``rows`` with shorter ``numbers`` filled up by zeros, the number of shares to deal them into, and the width."""
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("numbers"))).first()
    width = max(1, width or 0)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shares = max(-(-n * width // SHARE), min(cores, -(-n // FEW)), 1)
    short = F.concat("numbers", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("numbers")))
    return rows.withColumn("numbers", F.when(F.size("numbers") == width, F.col("numbers")).otherwise(short)), shares, width


def matrix(numbers) -> np.ndarray:
    """An Arrow column of equally long arrays as rows of doubles."""
    flat = numbers.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(numbers), -1)


def row_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``, pair by pair.

    Products that don't fit 64 bits count as the nearest number that does.
    """
    sums = np.einsum("ij,ij->i", a, b)
    out = np.clip(sums, -2.0 ** 62, 2.0 ** 62).astype(np.int64)
    for i in np.flatnonzero(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1) >= 2.0 ** 53):  # doubles would round
        exact = sum(int(x) * int(y) for x, y in zip(a[i], b[i]))
        out[i] = min(max(exact, -(1 << 63)), (1 << 63) - 1)
    return out


def all_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``a`` with every row of ``b``."""
    out = np.clip(a @ b.T, -2.0 ** 62, 2.0 ** 62).astype(np.int64)
    long_a, long_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    if len(a) and len(b) and long_a.max() * long_b.max() >= 2.0 ** 53:
        i, j = np.nonzero(np.outer(long_a, long_b) >= 2.0 ** 53)
        out[i, j] = row_products(a[i], b[j])
    return out


class Best:
    """The ``k`` best (score, id) of each slot: higher scores first, then smaller ids."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least  # what a score must reach to matter, by slot
        self.slot, self.score, self.id = np.zeros((3, 0), np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = rank == self.k - 1
        self.least[slot[full]] = np.maximum(self.least[slot[full]], score[full])
        keep = rank < self.k
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]


def meet(candidates: DataFrame, queries: DataFrame, shares: int, order: str, load: Callable, ask: Callable,
         schema: str) -> DataFrame:
    """``ask(load(candidates), queries)`` for every share, with ``queries`` in small batches.

    Both frames have a column ``share`` below ``shares``; candidates come sorted by ``order``. ``load`` gets a list
    of Arrow batches, ``ask`` returns an Arrow batch of ``schema``.
    """
    both = candidates.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    def run(stream) -> Iterator:
        share, held, index = None, [], None
        for batch in stream:
            own, asks = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("share", "asks"))
            turns = np.flatnonzero(np.diff(2 * own + asks)) + 1
            for start, stop in zip([0, *turns], [*turns, len(own)]):
                if own[start] != share:
                    share, held, index = own[start], [], None
                if not asks[start]:
                    held.append(batch.slice(start, stop - start))
                    continue
                if held:
                    index, held = load(held), []
                for at in range(start, stop if index is not None else start, TOGETHER):
                    yield ask(index, batch.slice(at, min(TOGETHER, stop - at)))

    return both.repartitionById(shares, "share").sortWithinPartitions("share", "asks", order).mapInArrow(run, schema)
