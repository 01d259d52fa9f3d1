"""Partner networks: positions held across companies, churn between releases, and
groups of companies connected through shared partners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.operators.components import connected_components
from regflow.operators.joins import salted_join
from regflow.session import stored

IDENTITY = ["partner_name", "document"]


def positions(partners: DataFrame, min_companies: int = 2) -> DataFrame:
    """Partner identities (name and masked document, document present) found in at
    least ``min_companies`` companies, with whether any of their rows is foreign."""
    held = partners.filter(F.col("document").isNotNull()).groupBy(*IDENTITY, "company_id").agg(
        F.bool_or("is_foreign").alias("_foreign"))
    return held.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("companies"), F.bool_or("_foreign").alias("is_foreign")
    ).filter(F.col("companies") >= min_companies)


def churn(old: DataFrame, new: DataFrame, identity: Sequence[str] = ("partner_type", "partner_name", "document")) -> DataFrame:
    """Per company with any change: identities added, removed and kept between two
    clean releases (NULLs equal). One grouped pass, no join."""
    ident = ["company_id", *identity]
    both = (old.select(*ident, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
            .unionByName(new.select(*ident, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    per = both.groupBy(*ident).agg(F.max("_old").alias("o"), F.max("_new").alias("n"))
    out = per.groupBy("company_id").agg(
        F.count_if((F.col("n") == 1) & (F.col("o") == 0)).alias("added"),
        F.count_if((F.col("o") == 1) & (F.col("n") == 0)).alias("removed"),
        F.count_if((F.col("o") == 1) & (F.col("n") == 1)).alias("kept"))
    return out.filter((F.col("added") + F.col("removed")) > 0)


def connected_groups(partners: DataFrame) -> DataFrame:
    """Companies grouped by the connected components of "shares a partner identity".

    Every company is linked to one company of each identity that it has, so links grow with the
    partner rows, however many companies share a partner. Companies are compared as
    64-bit hashes until the end. Returns company_id, group_id (smallest company of the
    component), group_size.
    """
    partners = stored(partners.select(*IDENTITY, "company_id"), "groups")
    node = F.xxhash64("company_id")
    companies = partners.select("company_id").distinct().withColumn("node", node)
    held = partners.filter(F.col("document").isNotNull()).select(*IDENTITY, node.alias("node"))
    # Identities found in one company link nothing.
    lowest = held.groupBy(*IDENTITY).agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").drop("high")
    links = salted_join(held, lowest, IDENTITY, F.col("node")).select("node", "low")
    labels = stored(companies.join(connected_components(links, "groups"), "node", "left").select(
        "company_id", F.coalesce("component", "node").alias("component")), "groups")
    groups = stored(labels.groupBy("component").agg(
        F.min("company_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    alone = groups.filter("group_size = 1").select(F.col("group_id").alias("company_id"), "group_id", "group_size")
    return salted_join(labels, groups.filter("group_size > 1"), ["component"], F.col("company_id")).select(
        "company_id", "group_id", "group_size").unionByName(alone)
