"""Cheap estimates over large groups: distinct partners, capital quantiles and the keys
that dominate a table. Every estimate combines map-side, so a company holding a large
share of the rows costs one small buffer or a few compact rows per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, key: str, columns: list[str], method: str = "fingerprint",
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct combinations of ``columns`` per ``key``; NULL counts as a value.

    ``fingerprint`` (the default) counts distinct 64-bit hashes of the combination in
    two grouped steps: (key, hash) pairs are deduplicated map-side and shuffled by the
    pair, so a key with a huge membership spreads over all tasks, and only 16-byte rows
    move. It is exact unless two combinations of one key share a hash. ``hll`` keeps a
    HyperLogLog++ sketch per key instead, one shuffle but a register array per key and
    task, and at small counts two values may share a register.
    """
    if method == "hll":
        return df.groupBy(key).agg(
            F.approx_count_distinct(F.struct(*columns), rsd).cast("double").alias("approx_partners"))
    hashed = df.select(key, F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns],
                                       *[F.col(c).isNull() for c in columns]).alias("_h"))
    pairs = hashed.distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("approx_partners"))


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and estimated quantiles of ``value`` per ``key``; each estimate is an
    input value."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    agg = df.filter(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.001) -> DataFrame:
    """Keys holding at least ``phi`` of the non-NULL-key rows, with their row count and
    share. Counts are exact: a grouped count combined map-side, so even a key with a
    third of the rows costs one partial row per task; only the total is fetched."""
    keyed = df.filter(F.col(key).isNotNull())
    total = keyed.count()
    if total == 0:
        return keyed.select(key, F.lit(0.0).alias("approx_rows"), F.lit(0.0).alias("share")).limit(0)
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return counts.filter(F.col("approx_rows") >= F.lit(phi * total)).select(
        key, "approx_rows", (F.col("approx_rows") / F.lit(float(total))).alias("share"))


def hot_keys(df: DataFrame, key: str, phi: float = 0.001) -> list[str]:
    """Keys holding at least ``phi`` of the rows. At most ``1/phi`` keys can, so the
    fetched list has a proven size bound whatever the data size."""
    return [r[0] for r in heavy_hitters(df, key, phi).select(key).collect()]
