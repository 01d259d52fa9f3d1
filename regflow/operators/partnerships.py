"""Who was a partner of which company, from which release to which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.columns import has_valid_key
from regflow.operators.cleaning import PARTNER_KEY, clean_partners

HELD = [*PARTNER_KEY, "role_code", "is_foreign"]


def partner_history(raw: DataFrame, masking: bool = True) -> DataFrame:
    """One row per partnership and unbroken run of releases that hold it with the same role and foreign flag.

    ``raw`` has the raw partner rows of all releases, which follow each other by ``period``; one without clean partners doesn't count.
    A partner missing from a release has left, and gets a new row on coming back. So the rows whose run includes a
    release are exactly its clean partners.
    """
    periods = sorted(r[0] for r in raw.filter(has_valid_key("company_id")).select("period").distinct().collect())
    place = F.array_position(F.array(*map(F.lit, periods)).cast("array<string>"), F.col("period"))
    # A partnership has one row per release, so places less row numbers stay equal along an unbroken run.
    run = F.col("_place") - F.row_number().over(Window.partitionBy(*HELD).orderBy("_place"))
    held = clean_partners(raw, masking, by=["period"]).withColumn("_place", place).withColumn("_run", run)
    return held.groupBy(*HELD, "_run").agg(F.min("period").alias("first_period"), F.max("period").alias("last_period")).drop("_run").withColumn(
        "is_current", F.col("last_period") == F.lit(periods[-1] if periods else None))
