"""Hard negatives: rows of other labels whose score lies in a window below that of a positive.

Every share of the candidates gets a cover tree. Each vector is given one more component that makes all of
them equally long; then close vectors have close inner products with any anchor, and a node's covering
radius bounds the scores of everything below it. Anchors descend the tree best node first, pass over nodes that
no window of theirs reaches, and get exact scores of the vectors they meet.
"""

from __future__ import annotations

import heapq
from collections import deque

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.vectors import Best, all_products, even_width, matrix, meet, whole_vectors
from regflow.session import stored
from regflow.sources.tables import read_table

#: Nodes tried as centres below a node. Vectors that none of their balls covers hang directly below the node.
TRIED = 64
#: How much smaller than their parent's radius the balls of a level are.
SHRINK = 1.3
#: Nodes that are scored together.
TILE = 512
WINDOW = (0.3, 0.9)


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A tree over the rows of ``vectors``, one node each: (row, first child, number of children, radius).

    Children are neighbours in the node order; ``radius`` is the distance to the farthest node below, after the
    component that makes lengths equal is added.
    """
    n = len(vectors)
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    lifted = np.column_stack([vectors, np.sqrt(lengths.max() - lengths)])
    row, first, count, radius = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    used, waiting = 1, deque([(0, np.arange(1, n))])
    while waiting:
        node, below = waiting.popleft()
        if not len(below):
            continue
        radius[node] = np.linalg.norm(lifted[below] - lifted[row[node]], axis=1).max()
        ball, groups = radius[node] / SHRINK, []
        if len(below) > TRIED and ball > 0:
            tried = lifted[below[:TRIED]]
            near = np.linalg.norm(tried[:, None] - tried, axis=2) <= ball
            centres: list[int] = []
            for i in range(TRIED):
                if not near[i, centres].any():
                    centres.append(i)
            away = np.stack([np.linalg.norm(lifted[below] - tried[i], axis=1) for i in centres])
            own = np.where(away.min(0) <= ball, away.argmin(0), -1)
            own[centres] = -2
            groups = [(below[i], below[own == k]) for k, i in enumerate(centres)]
            below = below[own == -1]
        first[node], count[node] = used, len(groups) + len(below)
        row[used:used + count[node]] = [*(centre for centre, _ in groups), *below]
        waiting.extend((used + k, members) for k, (_, members) in enumerate(groups))
        used += int(count[node])
    return row, first, count, radius


class Tree:
    """A cover tree as stored, with ids and labels of its nodes."""

    def __init__(self, batches: list):
        def column(name):
            return np.concatenate([b.column(name).to_numpy() for b in batches])
        self.ids, self.labels = column("vec_id"), column("label")
        self.first, self.count, self.radius = column("first"), column("children"), column("radius")
        self.vectors = np.concatenate([matrix(b.column("numbers")) for b in batches])

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
               same: bool, k: int) -> Best:
        """The ``k`` best rows with scores from ``low`` to ``high`` for each anchor and window (slots in that order).

        They have the anchor's label if ``same``, else another, and never its id.
        """
        windows = low.shape[1]
        best = Best(low.astype(np.float64).ravel(), k)
        least = best.least.reshape(low.shape)  # the same memory
        lengths = np.linalg.norm(anchors, axis=1) * (1 + 1e-9)
        everyone = np.arange(len(ids))
        heap = [(-np.inf, 0, 0, 1, everyone, np.full(len(ids), np.inf))]
        while heap:
            _, _, start, stop, asks, up = heapq.heappop(heap)
            asks = asks[up >= least[asks].min(1)]
            for at in range(start, stop if len(asks) else start, TILE):
                nodes = slice(at, min(at + TILE, stop))
                score = all_products(anchors[asks], self.vectors[nodes])
                fits = ((labels[asks, None] == self.labels[nodes]) == same) & (ids[asks, None] != self.ids[nodes])
                for w in range(windows):
                    i, j = np.nonzero(fits & (score >= least[asks, w, None]) & (score <= high[asks, w, None]))
                    best.add(asks[i] * windows + w, score[i, j], self.ids[at + j])
                inner = np.flatnonzero(self.count[nodes])
                if not len(inner):
                    continue
                spread = lengths[asks, None] * self.radius[at + inner] + 1e-6
                top, bottom = score[:, inner] + spread, score[:, inner] - spread
                reached = ((top[..., None] >= least[asks, None]) & (bottom[..., None] <= high[asks, None])).any(2)
                for x in np.flatnonzero(reached.any(0)):
                    node, who = at + inner[x], reached[:, x]
                    heapq.heappush(heap, (-top[who, x].max(), int(node), int(self.first[node]),
                                          int(self.first[node] + self.count[node]), asks[who], top[who, x]))
        return best


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, k: int = 10,
                   window: tuple[float, float] = WINDOW) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` has whole numbers ``vec_id`` and ``label`` and an array ``numbers``; shorter arrays count as ending in
    zeros, rows without a label take no part. An anchor's positives are the ``positives`` rows of its label with the
    highest inner product; its negatives for each are the ``k`` highest of other labels from ``window[0]`` to
    ``window[1]`` times the positive's score (in hundredths, compared exactly). Ties go to the smaller vec_id. Rows with the
    anchor's own id are left out; rows that repeat another's id count each, and anchors that repeat a whole row are one.
    """
    import pyarrow as pa

    lowest, highest = (round(100 * w) for w in window)
    least, most = -(1 << 63), (1 << 63) - 1
    rows, shares, _ = even_width(rows.filter(F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "numbers", is_anchor.alias("is_anchor")))

    def grow(stream):
        held = pa.Table.from_batches(stream) if (stream := list(stream)) else None
        if held is None or not len(held):
            return
        held = held.combine_chunks()
        row, first, count, radius = cover_tree(matrix(held.column("numbers").combine_chunks()))
        grown = held.take(pa.array(row))
        for name, values in (("node", np.arange(len(row))), ("first", first), ("children", count), ("radius", radius)):
            grown = grown.append_column(name, pa.array(values))
        yield from grown.to_batches(max_chunksize=4096)

    trees = stored(rows.repartition(shares).withColumn("share", F.spark_partition_id()).mapInArrow(
        grow, "vec_id long, label long, numbers array<long>, is_anchor boolean, share int, node long, first long, "
              "children long, radius double"), "cover-trees")
    shares = 1 + (trees.agg(F.max("share")).first()[0] or 0)
    anchors = trees.filter("is_anchor").select(F.xxhash64("vec_id", "label", "numbers").alias("anchor"), "vec_id", "label",
                                               "numbers").dropDuplicates(["anchor", "vec_id"])
    trees, every = trees.drop("is_anchor"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))

    def look(same: bool, found: int):
        def ask(tree, batch):
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            if same:
                low, high = np.full((len(ids), 1), least), np.full((len(ids), 1), most)
            else:
                scores = batch.column("scores").to_pylist()
                low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
                for i, own in enumerate(scores):
                    for w, s in enumerate(own):
                        low[i, w], high[i, w] = -(-lowest * s // 100), highest * s // 100
            best = tree.search(ids, labels, matrix(batch.column("numbers")), low, high, same, found)
            at, place = np.divmod(best.slot, low.shape[1])
            return pa.RecordBatch.from_arrays(
                [batch.column("anchor").take(pa.array(at)), pa.array(ids[at]), pa.array(place.astype(np.int32)), pa.array(best.id),
                 pa.array(best.score)], names=["anchor", "anchor_id", "place", "vec_id", "score"])
        return ask

    def best_of(asked: DataFrame, same: bool, found: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("anchor_id", "anchor", "place").orderBy(F.desc("score"), "vec_id"))
        return meet(trees, asked.withColumn("share", every), shares, "node", Tree, look(same, found),
                    "anchor long, anchor_id long, place int, vec_id long, score long").withColumn("rank", rank).filter(F.col("rank") <= found)

    near = stored(best_of(anchors, True, positives).select("anchor", "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias(
        "positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy("anchor", F.col("anchor_id").alias("vec_id")).agg(F.transform(F.sort_array(F.collect_list(
        F.struct("place", "positive_score"))), lambda x: x.positive_score).alias("scores"))
    found = best_of(anchors.join(scores, ["anchor", "vec_id"]), False, k)
    return found.join(near, ["anchor", "anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, base_dir: str, every: int = 100, wrong: int = 7, labels: int = 10) -> DataFrame:
    """Hard negatives of every vector whose id ``every`` divides.

    Where ``wrong`` divides the id, the row counts under the label after its own: mining has to cope with wrong labels.
    """
    rows = whole_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding"))
    label = F.when(F.col("vec_id") % wrong == 0, (F.col("label") + 1) % labels).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % every == 0)
