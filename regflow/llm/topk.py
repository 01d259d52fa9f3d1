"""Exact search for the highest inner products.

Vectors are processed by descending length, so that a query is done once its length times the next one's
can't reach its results. Before that, products are summed in the order of a rotation (by singular value
decomposition) that puts most of every vector into the first components; the Cauchy-Schwarz
inequality bounds what the others can still add.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.common import batches
from regflow.llm.vectors import TOGETHER, Best, even_width, matrix, meet, row_products, whole_vectors
from regflow.session import stored
from regflow.sources.tables import read_table

#: Components of the vectors that fix the rotation, and of the longest ones, which give each query its first bound.
SAMPLE = 1 << 17
#: Candidates whose partial sums are formed together, and the steps in which components are added.
TILE = 2048
STEPS = 4


def _tails(rotated: np.ndarray, ends: list[int]) -> np.ndarray:
    """Lengths of what is left of each vector after its first components, one row per end."""
    return np.array([np.linalg.norm(rotated[:, end:], axis=1) for end in ends])


class Lengthwise:
    """Candidates by descending length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, basis: np.ndarray):
        self.ids, self.vectors, self.basis = ids, vectors, basis
        self.rotated = vectors @ basis
        self.ends = sorted({-(-len(basis) * i // STEPS) for i in range(1, STEPS + 1)})
        self.tails, self.lengths = _tails(self.rotated, self.ends), np.linalg.norm(vectors, axis=1)

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Best:
        """The ``k`` best candidates of each query with another id and a score of at least ``least``."""
        best, rotated = Best(least, k), queries @ self.basis
        tails, lengths = _tails(rotated, self.ends), np.linalg.norm(queries, axis=1)
        for start in range(0, len(self.ids), TILE):
            tile = slice(start, start + TILE)
            slack = 1e-9 * lengths * self.lengths[start] + 1e-6  # for rounding
            open_ = np.flatnonzero(lengths * self.lengths[start] + slack >= best.least)
            if not len(open_):
                break  # no later candidate is longer
            sums, low = 0.0, (best.least - slack)[open_, None]
            for a, z, own, other in zip([0, *self.ends], self.ends, tails, self.tails):
                sums = sums + rotated[open_, a:z] @ self.rotated[tile, a:z].T
                left = sums + own[open_, None] * other[tile] >= low
                if 32 * np.count_nonzero(left) < left.size:
                    break
            i, j = np.nonzero(left)
            i, j = open_[i], j + start
            score = row_products(queries[i], self.vectors[j])
            good = (score >= best.least[i]) & (ids[i] != self.ids[j])
            best.add(i[good], score[good], self.ids[j[good]])
        return best


def top_products(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Both frames have a whole-number ``vec_id`` and an array ``numbers``; shorter arrays count as ending in zeros.
    Ties go to the smaller vec_id. Rows with the query's own id are left out; rows that repeat another's id count each,
    and queries that repeat id and numbers are one. Fewer rows than ``k`` give fewer results.
    """
    import pyarrow as pa

    rows, shares, width = even_width(rows.select("vec_id", "numbers"))
    length = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    dealt = rows.withColumn("length", length).repartitionByRange(shares, F.desc("length"), F.xxhash64("vec_id", "numbers"))
    dealt = stored(dealt.withColumn("share", F.spark_partition_id()), "vectors-by-length")
    tops = dict(dealt.groupBy("share").agg(F.max("length")).collect())  # one number a share
    shares = 1 + max(tops, default=0)
    tops = np.maximum.accumulate([tops.get(s, 0.0) for s in range(shares - 1, -1, -1)])[::-1]

    few = max(k + 1, SAMPLE // width)
    first = dealt.orderBy(F.desc("length"), "vec_id").limit(few).select("vec_id", "numbers").toArrow()
    sample = dealt.orderBy(F.xxhash64("vec_id")).limit(few).select("numbers").toArrow().column(0).combine_chunks()
    basis = np.linalg.svd(np.pad(matrix(sample), ((0, width), (0, 0))) if len(sample) else np.eye(width), full_matrices=False)[2].T
    longest = matrix(first.column(1).combine_chunks()) if len(first) else np.zeros((0, width))
    long_ids = first.column(0).to_numpy()

    def bound(stream):
        index = Lengthwise(long_ids, longest, basis)
        for batch in batches(stream, TOGETHER):
            vectors = matrix(batch.column(2))
            best = index.search(batch.column(1).to_numpy(), vectors, np.full(len(vectors), -np.inf), k)
            reach = np.linalg.norm(vectors, axis=1)[:, None] * tops * (1 + 1e-9) + 1e-6 >= best.least[:, None]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.least), pa.array(reach.sum(1), pa.int32())],
                                             names=[*batch.schema.names, "least", "reach"])

    short = F.concat("numbers", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("numbers")))
    asked = queries.select("vec_id", F.slice(short, 1, width).alias("numbers")).distinct().select(
        F.xxhash64("vec_id", "numbers").alias("query"), F.col("vec_id").cast("long").alias("vec_id"), "numbers")
    asked = asked.mapInArrow(bound, "query long, vec_id long, numbers array<long>, least double, reach int")
    asked = asked.filter("reach > 0").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))).drop("reach")

    def load(held):
        return Lengthwise(np.concatenate([b.column("vec_id").to_numpy() for b in held]),
                          np.concatenate([matrix(b.column("numbers")) for b in held]), basis)

    def ask(index, batch):
        ids = batch.column("vec_id").to_numpy()
        best = index.search(ids, matrix(batch.column("numbers")), batch.column("least").to_numpy().copy(), k)
        return pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(best.slot)), pa.array(ids[best.slot]),
                                           pa.array(best.id), pa.array(best.score)], names=["query", "query_id", "vec_id", "score"])

    found = meet(dealt.withColumn("vec_id", F.col("vec_id").cast("long")).withColumn("order", -F.col("length")).drop("length"),
                 asked, shares, "order", load, ask, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """For every vector whose id ``every`` divides, the ``k`` others with the highest inner product."""
    rows = whole_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    return top_products(rows, rows.filter(F.col("vec_id") % every == 0), k)
