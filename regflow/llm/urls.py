"""URL filters: host and path rules, and boosted trees for the URLs that no rule decides.

The trees see only the spelling of a URL: its length, depth, digits, entropy, parameters, and
how often its host's suffix occurs and is blocked. They learn from labelled URLs; those that a
rule decides can serve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.operators.joins import salted_join
from regflow.session import stored
from regflow.sources.tables import read_table

#: (host, start of the path, verdict); a rule holds for the host and all below it.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Most labelled URLs that the trees are fitted on; they are drawn by a hash of the URL.
SAMPLE = 20_000
TREES = 20
#: Labelled URLs that a suffix needs to count half for its own share of blocked ones.
PRIOR = 20
#: Parts that the labelled URLs are dealt into for that.
FOLDS = 10
FEATURES = ["length", "host_length", "labels", "depth", "digit_ratio", "mark_ratio", "entropy", "parameters",
            "suffix_share", "suffix_blocked"]


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def apply_rules(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``urls`` (with host and path) with the longest ``rule`` that fits and its ``decided`` verdict, or NULLs."""
    fitting = F.lit(None).cast("struct<rule:string,decided:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        fitting = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("decided"))).otherwise(fitting)
    return urls.withColumn("_fit", fitting).select("*", "_fit.rule", "_fit.decided").drop("_fit")


def spelling(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with their lexical features and ``suffix``, the host's last two labels."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    left = lambda pattern: F.length(F.regexp_replace(url, pattern, ""))
    chars = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0.0), lambda h, c: h - share(c) * F.log2(share(c)))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    return urls.select(
        "*", F.length(url).cast("double").alias("length"), F.length("host").cast("double").alias("host_length"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double").alias("depth"),
        (1 - left("[0-9]") / n).alias("digit_ratio"), (left("[A-Za-z0-9]") / n).alias("mark_ratio"), entropy.alias("entropy"),
        F.size(F.filter(F.split(query, "&"), lambda p: p != "")).cast("double").alias("parameters"),
        F.substring_index("host", ".", -2).alias("suffix"))


def judge_urls(urls: DataFrame, labelled: Column, sample: int = SAMPLE) -> DataFrame:
    """``urls`` (url, host, path and any others) with the trees' ``blocked`` (boolean).

    ``labelled`` is 1 for URLs known as bad, 0 for good and NULL for unknown ones. The trees are
    fitted on at most ``sample`` labelled URLs; suffixes are counted over all. If the labels are all alike, so is
    the verdict, and without any nothing is blocked. NULL URLs are judged as empty ones.
    """
    known = stored(spelling(urls.select("url", "host", "path", F.struct("*").alias("row"), labelled.cast("double").alias("label"))), "urls")
    own = [F.col("row").getField(c).alias(c) for c in urls.columns if c != "blocked"]
    total, bad, good = known.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not bad or not good:
        return known.select(*own, F.lit(bool(bad)).alias("blocked"))
    # A suffix is rated by the labels of other folds, so that the trees can't read a URL's own label from it.
    known = known.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)))
    counts = known.groupBy("suffix", "fold").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("bad"),
                                                 F.count("label").alias("labelled"))
    alike = Window.partitionBy("suffix")
    others = {c: F.sum(c).over(alike) - F.col(c) for c in ("bad", "labelled")}
    suffixes = counts.select("suffix", "fold", (F.sum("n").over(alike) / total).alias("suffix_share"), (
        (others["bad"] + PRIOR * bad / (bad + good)) / (others["labelled"] + PRIOR)).alias("suffix_blocked"))
    rated = salted_join(known, stored(suffixes, "suffixes"), ["suffix", "fold"], F.col("url"))
    weight = F.when(F.col("label") == 1, (bad + good) / (2 * bad)).otherwise((bad + good) / (2 * good))  # both verdicts weigh the same
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated).select("row", "url", "label", "features", weight.alias("weight"))
    drawn = ready.filter("label is not null").orderBy(F.xxhash64("url"), "url").limit(sample).select("label", "features", "weight")
    model = GBTClassifier(maxIter=TREES, maxDepth=4, seed=1, weightCol="weight").fit(stored(drawn, "labelled-urls"))
    model.setPredictionCol("bad").setProbabilityCol("").setRawPredictionCol("")
    return model.transform(ready).select(*own, (F.col("bad") == 1).alias("blocked"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict; the trees decide where no rule does."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    ruled = apply_rules(pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")))
    label = F.when(F.col("decided") == "block", 1).when(F.col("decided") == "allow", 0)
    verdict = F.coalesce("decided", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judge_urls(ruled, label).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
