"""Connected components of a graph given as pairs of integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.operators.joins import salted_join
from regflow.session import stored


def _star(links: DataFrame, keep_larger: bool, name: str) -> DataFrame:
    """Hang neighbours of every node on the smallest node around it.

    With ``keep_larger`` a node ``u`` moves its larger neighbours, else itself and its
    smaller ones. ``links`` has rows (u, v), u > v; so has the result, without repeats.
    """
    around = (links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
              if keep_larger else links)
    # Most nodes have one neighbour, which the aggregation itself tells; only the others' links need the join.
    seen = stored(around.groupBy("u").agg(F.min("v").alias("v"), (F.count(F.lit(1)) == 1).alias("single")).select(
        "u", "v", F.least("u", "v").alias("m"), "single"), name)
    joined = salted_join(around, seen.filter("not single").select("u", "m"), ["u"], F.col("v")).select("u", "v", "m").unionByName(
        seen.filter("single").select("u", "v", "m"))
    if keep_larger:
        moved = joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.u", "e.v")
    return moved.filter("u > v").distinct()


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` that isn't the smallest of its component.

    ``links`` has two integer columns, one row per link in either direction; loops,
    repeats and NULL ends are allowed and change nothing. ``component`` is the smallest
    node that can be reached.

    Two contractions alternate until nothing moves: first every node hangs its larger
    neighbours on the smallest node it sees, then its smaller ones. Each pass about
    halves the distances, so a chain of n nodes takes about log2(n) of them, and no pass
    makes more rows than twice the links. Minimums combine before the shuffle, a busy node's
    links spread over several tasks, and each contraction is a written table, so a lost executor
    costs one at most.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct()
    links, before = stored(links, name), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        links = stored(_star(stored(_star(links, True, name), name), False, name), name)
