"""Corporate ownership: the nearest company at the top of every chain of owners, and foreign partners further up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions.columns import has_valid_key, is_foreign_document
from regflow.operators.joins import salted_join
from regflow.session import stored


def corporate_owners(partners: DataFrame) -> DataFrame:
    """(company_id, owner): distinct links from raw partner rows to corporate partners.

    A delivered document of 14 ASCII digits, not all nines, names a company by its first eight. Links from a company to
    itself don't count.
    """
    document = F.col("document")
    corporate = document.rlike(r"\A[0-9]{14}\z") & (document != "9" * 14)
    return partners.filter(has_valid_key("company_id") & corporate).select(
        "company_id", F.substring(document, 1, 8).alias("owner")).filter("company_id != owner").distinct()


def nearest_tops(links: DataFrame, tops: DataFrame | None = None) -> DataFrame:
    """(node, steps, top) for every node that some way up leads to a top: the fewest links to one, and the smallest such top.

    ``links`` has distinct pairs (node, up). ``tops`` has distinct nodes without a link up; by default all of those count. Every round passes the best answers one link down and, at
    the same time, lets links skip nodes with a single way up. So a plain chain of n nodes takes about log2(n) rounds; only
    branching ones take a round for each branching level. Rounds end when no answer improves: nodes that only
    run in circles never get one. Each round is a written table, and a node's links spread over several tasks.
    """
    links = stored(links.toDF("node", "up").withColumn("steps", F.lit(1)), "ways-up")
    if tops is None:
        tops = links.select(F.col("up").alias("node")).distinct().join(links.select("node"), "node", "left_anti")
    best = stored(tops.toDF("node").select("node", F.struct(F.lit(0).alias("steps"), F.col("node").alias("top")).alias("best")), "tops")
    before = None
    while True:
        state = best.agg(F.count(F.lit(1)), F.sum("best.steps"), F.bit_xor(F.xxhash64("node", "best"))).first()
        if state == before:
            return best.select("node", "best.steps", "best.top")
        before = state
        known = best.withColumnRenamed("node", "up")
        further = salted_join(links, known, ["up"], F.col("node")).select("node", F.struct(
            (F.col("steps") + F.col("best.steps")).alias("steps"), F.col("best.top").alias("top")).alias("best"))
        best = stored(best.unionByName(further).groupBy("node").agg(F.min("best").alias("best")), "tops")
        single = links.groupBy(F.col("node").alias("up")).agg(
            F.min("up").alias("next"), F.min("steps").alias("more"), F.count(F.lit(1)).alias("ways")).filter("ways = 1").drop("ways")
        skipped = salted_join(links, single, ["up"], F.col("node"), "left")
        links = stored(skipped.select("node", F.coalesce("next", "up").alias("up"), (
            F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")).filter("node != up").groupBy("node", "up").agg(
            F.min("steps").alias("steps")), "ways-up")


def ownership_levels(partners: DataFrame) -> DataFrame:
    """Per company with corporate owners: how many, and its nearest ultimate owner with the steps up to it.

    ``steps`` and ``top_company`` are NULL when every way up only runs in circles.
    """
    links = stored(corporate_owners(partners), "owners")
    counts = links.groupBy("company_id").agg(F.count(F.lit(1)).alias("owners"))
    tops = nearest_tops(links).withColumnRenamed("node", "company_id")
    return counts.join(tops, "company_id", "left").select("company_id", "owners", "steps", F.col("top").alias("top_company"))


def foreign_reach(partners: DataFrame) -> DataFrame:
    """Per company without a foreign partner that has one further up its owners: the fewest steps to a foreign-held company, and the smallest such company.

    Ways up end at the first foreign-held company, as anything beyond it is further away.
    """
    held = stored(partners.filter(has_valid_key("company_id") & is_foreign_document("document")).select("company_id").distinct(), "foreign-held")
    links = salted_join(corporate_owners(partners), held.withColumn("_held", F.lit(True)), ["company_id"], F.col("owner"), "left")
    links = stored(links.filter("_held is null").select("company_id", "owner"), "owners")
    tops = held.join(links.select(F.col("owner").alias("company_id")).distinct(), "company_id", "left_semi")
    return nearest_tops(links, tops).filter("steps > 0").select(
        F.col("node").alias("company_id"), "steps", F.col("top").alias("foreign_company"))
