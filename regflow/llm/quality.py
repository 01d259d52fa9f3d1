"""Quality rules: documents whose statistics are unlike those of their language and source.

Every document gets a few shares (symbols, capitals, repeated lines and words, ...),
transformed so that ordinary documents spread evenly. Per language and source, a
minimum-covariance-determinant estimate describes the ordinary ones: it repeatedly takes the
mean and covariance of the three quarters of documents that are nearest by the last
estimate, so junk cannot stretch it. Documents at a large Mahalanobis distance go. Small sources
are held against their whole language, and small languages against all documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.common import map_arrow, row_key, text_bytes
from regflow.operators.joins import salted_join
from regflow.session import stored
from regflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED = 50
#: Share of a group's documents that an estimate rests on.
CORE = 0.75
#: Least number of documents for an estimate of their own; smaller sources use that of their language, or of all.
MIN_GROUP = 200
STEPS = 5
#: An ordinary document exceeds the distance allowed once in so many times.
ONCE_IN = 1_000_000
#: Least spread of each statistic: differences below it mean nothing in a short text.
LEAST_SPREAD = {"word_length": 0.12, "symbols": 0.05, "capitals": 0.08, "marks": 0.06, "dup_lines": 0.12,
                "repeats": 0.15}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
LETTERS = np.frombuffer(bytes([*range(65, 91), *range(97, 123)]), np.uint8)


def text_counts(text: bytes) -> list[int]:
    """The COUNTS of a UTF-8 text, in order. Words are runs without ASCII white space."""
    words = text.split()
    n = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = len(text) - n[0x80:0xC0].sum() - n[SPACES].sum()
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        found, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    marks = n[33:127].sum() - n[LETTERS].sum() - n[48:58].sum()
    return [len(words), chars, n[SYMBOLS].sum(), len(lines) - len(set(lines)), repeated, len(lines),
            n[65:91].sum(), marks]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, ``key`` (of id and text) and the counts of every whole text."""
    kind = docs.select("doc_id", "lang", "source", row_key().alias("key"))
    schema = kind.select("*", *[F.lit(0).cast("long").alias(c) for c in COUNTS]).schema.toDDL()

    def work(batch):
        counts = np.array([text_counts(t) for t in batch.column(4).to_pylist()], np.int64)
        return [*batch.columns[:4], *counts.T]

    return map_arrow(docs.select("doc_id", "lang", "source", row_key().alias("key"), text_bytes()), work, schema)


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _vector() -> Column:
    """The transformed statistics: a logarithm of the word length, square roots of shares."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return F.array(F.log(chars / words), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_capitals") / chars),
                   F.sqrt(F.col("n_marks") / chars), F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
                   F.sqrt(F.col("n_repeat_words") / words))


def chi_square(p: int, upper: float) -> float:
    """Value that a chi-square of ``p`` degrees exceeds with chance ``upper`` (Wilson-Hilferty)."""
    from statistics import NormalDist
    return p * (1 - 2 / (9 * p) + NormalDist().inv_cdf(1 - upper) * (2 / (9 * p)) ** 0.5) ** 3


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``center`` with the root of the inverse covariance."""
    away = [F.get("x", F.lit(i)) - F.get("center", F.lit(i)) for i in range(p)]
    turned = [sum((away[i] * F.get("root", F.lit(k * p + i)) for i in range(k + 1)), F.lit(0.0)) for k in range(p)]
    return sum((t * t for t in turned), F.lit(0.0))


def _estimate(center: np.ndarray, cov: np.ndarray, floor: np.ndarray) -> tuple[list[float], list[float]]:
    """Centre, and the rows of L with L'L = the inverse of the covariance, no spread below ``floor``."""
    root = np.linalg.inv(np.linalg.cholesky(cov + np.diag(floor ** 2)))
    return center.tolist(), root.ravel().tolist()


def covariance_estimates(points: DataFrame, floor: list[float], core: float = CORE, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``part`` of ``points`` (part, x array<double>, key).

    Returns part, center, root and ``scale``, by which squared distances are divided so that their
    median is that of a chi-square. Each step sums the points by distance, in narrow
    bins, before the shuffle; a part then takes its nearest bins up to the share
    ``core``. So every point counts and no task holds a part.
    """
    import pandas as pd

    p, floor = len(floor), np.array(floor)
    upper = [(i, j) for i in range(p) for j in range(i + 1)]
    schema = "part string, center array<double>, root array<double>, scale double"

    def start(key, rows):
        low, middle, high = np.array(rows["q"].iloc[0].tolist() if p == 1 else [list(q) for q in rows["q"].iloc[0]]).T
        return pd.DataFrame([(key[0], *_estimate(middle, np.diag(((high - low) / 1.349) ** 2), floor), 1.0)],
                            columns=["part", "center", "root", "scale"])

    def refine(key, rows):
        rows = rows.sort_values("bin")
        n = rows["n"].to_numpy()
        reached = np.cumsum(n) / n.sum()
        median = 2 ** (rows["bin"].iloc[int(np.searchsorted(reached, 0.5))] / 16 + 1 / 32)
        taken = rows.iloc[:int(np.searchsorted(reached, core)) + 1]
        total = taken["n"].sum()
        sums = np.array(taken["sums"].tolist()).sum(0) / total
        center, cov = sums[:p], np.zeros((p, p))
        for (i, j), v in zip(upper, sums[p:]):
            cov[i, j] = cov[j, i] = v - center[i] * center[j]
        cov = (cov + cov.T) / 2 + 1e-12 * np.eye(p)
        return pd.DataFrame([(key[0], *_estimate(center, np.clip(cov, -1e6, 1e6), floor), median / chi_square(p, 0.5))],
                            columns=["part", "center", "root", "scale"])

    quartiles = F.array(*[F.percentile_approx(F.get("x", F.lit(i)), [0.25, 0.5, 0.75], 1000) for i in range(p)])
    now = stored(points.groupBy("part").agg(quartiles.alias("q")).groupBy("part").applyInPandas(start, schema), "mcd")
    sums = [F.get("x", F.lit(i)) for i in range(p)] + [F.get("x", F.lit(i)) * F.get("x", F.lit(j)) for i, j in upper]
    for step in range(steps + 1):
        near = salted_join(points, now, ["part"], F.col("key"))
        bins = near.withColumn("bin", F.floor(16 * F.log2(_distance(p) + 1e-6)).cast("int")).groupBy("part", "bin").agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(s) for s in sums]).alias("sums"))
        found = stored(bins.groupBy("part").applyInPandas(refine, schema), "mcd")
        if step == steps:  # only the scale of the last estimate was open
            return stored(now.drop("scale").join(found.select("part", "scale"), "part"), "mcd")
        now = found


def judge_documents(docs: DataFrame, once_in: int = ONCE_IN, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per document: doc_id, key, the counts, ``base_failed``, ``distance`` and ``kept``.

    Needs doc_id, text, lang and source. Texts under 50 words (NULL and empty ones
    among them) or mostly of repeated phrases fail at once. The others are held against the
    estimate of their language and source, NULL being a value of its own. A source with
    fewer than ``min_group`` of them is held against the estimate from all documents of its language, and
    where that has too few as well, from all documents. Repeated rows fare alike.
    """
    counted = stored(text_statistics(docs), "text-statistics").withColumn("base_failed", base_failed())
    nulls = {"ignoreNullFields": "false"}
    counted = counted.withColumn("own", F.to_json(F.struct("lang", "source"), nulls)).withColumn(
        "shared", F.to_json(F.struct("lang"), nulls))
    fair = counted.filter("not base_failed")
    sizes = fair.groupBy("own", "shared").agg(F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes.join(sizes.groupBy("shared").agg(F.sum("n").alias("n_shared")), "shared"), "quality-sizes")
    part = F.when(F.col("n") >= min_group, F.col("own")).when(F.col("n_shared") >= min_group, F.col("shared")).otherwise("all")
    parts = sizes.select("own", part.alias("part"))
    # A source's documents count in every estimate that some source is held against.
    counts_in = sizes.select("own", F.explode(F.array("own", "shared", F.lit("all"))).alias("part")).join(
        parts.select("part").distinct(), "part").groupBy("own").agg(F.collect_list("part").alias("parts"))
    points = salted_join(fair, counts_in, ["own"], F.col("key")).select(F.explode("parts").alias("part"), "key", _vector().alias("x"))
    floor = list(LEAST_SPREAD.values())
    estimates = covariance_estimates(stored(points, "quality-points"), floor)
    known = parts.join(estimates, "part").drop("part")
    judged = salted_join(counted.withColumn("x", _vector()), known, ["own"], F.col("key"), "left")
    distance = F.sqrt(_distance(len(floor)) / F.greatest("scale", F.lit(1.0)))
    far = chi_square(len(floor), 1 / once_in) ** 0.5
    return judged.withColumn("distance", distance).select(
        "doc_id", "key", *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= far)).alias("kept"))


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`judge_documents` rejects; all columns stay."""
    gone = judge_documents(docs).filter("not kept").select("doc_id", "key").distinct()
    whole = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return whole.join(gone.hint("shuffle_hash"), (whole.key == gone.key) & F.col("doc.doc_id").eqNullSafe(gone.doc_id),
                      "left_anti").select("doc.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the plain rules, and whether it is kept."""
    return judge_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
