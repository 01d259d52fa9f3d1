"""Mixing a corpus to target weights of its domains, where documents belong to domains softly.

A classifier learnt from a labelled table gives every document its chances of belonging to each
domain. Then every document gets a rate, how often it should appear on average, such that
the expected tokens of each domain meet their targets. The rates solve a least-squares
problem with no negative ones, by projected gradient: each step needs only the domains'
totals from the corpus, and every document updates its own rate.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.common import row_key
from regflow.session import stored
from regflow.sources.tables import read_table

#: Shares of the tokens by domain. The first keeps its tokens; they set the total.
TARGETS = {"clean": 0.97, "low_quality": 0.02, "toxic": 0.01}
#: Most labelled documents that the classifier is fitted on; they are drawn by a hash of their id.
SAMPLE = 20_000
FEATURES = 1 << 16
STEPS = 40
#: Steps end when no domain is off its target by more than this share of all tokens.
TOLERANCE = 1e-4


def words(text: Column) -> Column:
    """Lower-case words of a text, and its runs of other marks; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], sample: int = SAMPLE):
    """A classifier of texts into ``domains`` from ``labels`` (doc_id, domain).

    It is fitted on at most ``sample`` labelled documents. Unknown domains and NULLs are left out.
    """
    number = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1
    drawn = labels.filter(F.col("doc_id").isNotNull()).select("doc_id", number.cast("double").alias("label")).filter(
        "label >= 0").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    drawn = stored(drawn, "labelled")
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most ``sample`` small rows
    terms = _terms(texts.select("label", words(F.col("text")).alias("words")))
    seen = stored(terms.select("label", "terms"), "labelled-terms").repartition(texts.sparkSession.sparkContext.defaultParallelism).cache()
    try:
        found = {int(r[0]) for r in seen.select("label").distinct().collect()}
        if len(found) < 2:
            return sorted(found)
        model = LogisticRegression(featuresCol="terms", labelCol="label", family="multinomial", maxIter=25,
                                   regParam=3e-4, standardization=False)
        return model.fit(seen)
    finally:
        seen.unpersist()


def _terms(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``words``) and which hashed words a text holds."""
    return HashingTF(inputCol="words", outputCol="terms", numFeatures=FEATURES, binary=True).transform(docs)


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str], sample: int = SAMPLE) -> DataFrame:
    """doc_id, key (of id and text), n_tokens and ``chances`` of each domain for every document.

    Where labels know one domain only, all documents belong to it; where they know none,
    all domains are as likely.
    """
    model = fit_domains(docs, labels, domains, sample)
    counted = docs.select("doc_id", row_key().alias("key"), words(F.col("text")).alias("words"))
    tokens = F.size("words").cast("long").alias("n_tokens")
    if isinstance(model, list):
        chances = [1.0 if i in model else 0.0 for i in range(len(domains))] if model else [1 / len(domains)] * len(domains)
        return counted.select("doc_id", "key", tokens, F.array(*map(F.lit, chances)).alias("chances"))
    model.setFeaturesCol("terms").setProbabilityCol("chance").setPredictionCol("").setRawPredictionCol("")
    known = vector_to_array("chance")
    chances = F.array(*[F.coalesce(F.get(known, F.lit(i)), F.lit(0.0)) for i in range(len(domains))])
    return model.transform(_terms(counted)).select("doc_id", "key", tokens, chances.alias("chances"))


def _rates(chances: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Documents' rates after the given steps from 1.

    Each step moves a rate by the document's chances, never below 0, from a point a little further along the last move.
    """
    rate = ahead = np.ones(len(chances))
    for t, step in enumerate(steps):
        moved = np.maximum(0, ahead - chances @ step)
        rate, ahead = moved, moved + _momentum(t) * (moved - rate)
    return rate


def _momentum(t: int) -> float:
    return t / (t + 3)


def _matrix(column) -> np.ndarray:
    """Lists of equal length from Arrow as rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def document_rates(soft: DataFrame, targets: Mapping[str, float] = TARGETS, steps: int = STEPS,
                   most: float = 1.0) -> DataFrame:
    """``soft`` (n_tokens, chances by domain) with each document's ``rate``, 0 or more.

    Minimises, over the domains, the squared gaps between expected and target tokens, in the measure
    of how the domains overlap: there a step of size 1 closes every gap at once, unless rates would fall
    below 0. The first domain's present tokens set the total, so its documents stay near
    rate 1. A domain with fewer tokens than its target gets ``most`` times those it has: a scarce
    domain isn't repeated over and over. A warning names the domains that are off their targets after ``steps`` steps.
    """
    import pyarrow as pa

    weights = np.array(list(targets.values())) / sum(targets.values())
    k = len(weights)

    def total(work, cells: int) -> np.ndarray:
        """Sums of ``work(tokens, chances)`` over all documents, added up in every task first."""
        def add(stream):
            out = np.zeros(cells)
            for batch in stream:
                if batch.num_rows:
                    out += np.ravel(work(batch.column(0).to_numpy(), _matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([pa.array([out.tolist()], pa.list_(pa.float64()))], names=["sums"])

        sums = soft.select("n_tokens", "chances").mapInArrow(add, "sums array<double>")
        found = sums.agg(*[F.sum(F.get("sums", F.lit(i))) for i in range(cells)]).first()
        return np.array([float(x or 0) for x in found])

    now = before = size = total(lambda n, p: n @ p, k)
    closing = np.linalg.pinv(total(lambda n, p: p.T @ (n[:, None] * p), k * k).reshape(k, k), rcond=1e-9)
    goal = np.minimum(size[0] / weights[0] * weights, most * size) if size[0] else size
    taken: list[np.ndarray] = []
    while len(taken) < steps and np.abs(now - goal).max() > TOLERANCE * size.sum():
        ahead = now + (_momentum(len(taken) - 1) if taken else 0) * (now - before)
        taken.append(closing @ (ahead - goal))
        before, now = now, total(lambda n, p: (n * _rates(p, taken)) @ p, k)
    gap = np.abs(now - goal) / max(size.sum(), 1)
    if gap.max() > TOLERANCE:
        missed = ", ".join(f"{d} by {g:.2%}" for d, g in zip(targets, gap) if g > TOLERANCE)
        warnings.warn(f"After {steps} steps these domains are off their targets, in shares of all tokens: {missed}", stacklevel=2)

    def rate(stream):
        for batch in stream:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_matrix(batch.column("chances")), taken))],
                                             names=[*batch.schema.names, "rate"])

    soft = soft.drop("rate")
    return soft.mapInArrow(rate, soft.withColumn("rate", F.lit(0.0)).schema)


def label_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain of the labels table: toxic, low_quality or clean."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality")
                         .when(F.col("quality") == 1, "clean").alias("domain"))


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """doc_id, key, n_tokens, chances and rate of every document; ``labels`` has (doc_id, domain).

    NULL and empty texts have no tokens; their rate follows their chances like any other.
    """
    soft = stored(domain_posteriors(docs, labels, list(targets)), "domains")
    return document_rates(soft, targets)


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with each document as often as its rate says, on average; all columns stay.

    A rate of 1.3 is one copy, and a second one with a chance of 0.3. A hash of the document draws, so runs agree.
    """
    draw = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    copies = rates.select("doc_id", "key", F.floor(F.col("rate") + draw).cast("int").alias("copies")).distinct()
    whole = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    joined = whole.join(copies.filter("copies != 1").hint("shuffle_hash"), (whole.key == copies.key)
                        & F.col("doc.doc_id").eqNullSafe(copies.doc_id), "left")
    times = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))
    return joined.select("doc", F.explode(times)).select("doc.*")


def mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's domain chances and the rate at which it enters the mix."""
    docs = read_table(spark, base_dir, "documents")
    rates = mix(docs, label_domains(read_table(spark, base_dir, "labels")))
    return rates.select("doc_id", "n_tokens", *[F.get("chances", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(TARGETS)],
                        "rate")
