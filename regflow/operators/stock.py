"""How many companies the registry held at the start of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.columns import utc_date

KEY = "company_id"


def _month(t: Column) -> Column:
    """Months since year 0 of a timestamp's UTC month."""
    day = utc_date(t)
    return 12 * F.year(day) + F.month(day) - 1


def _next_start(t: Column) -> Column:
    """The first month that starts at ``t`` or later."""
    start = F.unix_date(F.trunc(utc_date(t), "month")).cast("long") * 86_400_000_000
    return _month(t) + (F.unix_micros(t) > start).cast("int")


def monthly_stock(history: DataFrame) -> DataFrame:
    """month, size_code, companies, total_capital: companies with a valid version at 00:00 UTC on the first of each month.

    Runs from the month after the earliest start to the month after the latest start or end. Of several versions of a company that are valid
    at once, the one that started last counts. Every version opens in one month and closes in another; the stock is the
    running sum of those events, so no version is matched with the months it lasts. Only companies with
    overlapping versions are looked at month by month.
    """
    first, last = history.agg(_month(F.min("valid_from")), _month(F.greatest(F.max("valid_from"), F.max("valid_to")))).first()
    if first is None:
        first, last = 0, -2
    held = history.select(
        KEY, "valid_from", "size_code", "share_capital", _next_start(F.col("valid_from")).alias("opens"),
        F.coalesce(_next_start(F.col("valid_to")), F.lit(last + 2)).alias("closes")).filter("opens < closes")
    # One version per company and span is enough; then a company has few, however often it changed.
    latest = F.max_by(F.struct("size_code", "share_capital"), "valid_from").alias("held")
    spans = held.groupBy(KEY, "opens", "closes").agg(F.max("valid_from").alias("valid_from"), latest)
    earlier = Window.partitionBy(KEY).orderBy("opens", "closes").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("meets", F.max("closes").over(earlier)).withColumn(
        "overlaps", F.bool_or(F.coalesce(F.col("opens") < F.col("meets"), F.lit(False))).over(Window.partitionBy(KEY)))
    monthly = spans.filter("overlaps").withColumn("opens", F.explode(F.sequence("opens", F.col("closes") - 1))).groupBy(
        KEY, "opens").agg(F.max_by("held", "valid_from").alias("held")).withColumn("closes", F.col("opens") + 1)
    columns = ["opens", "closes", "held.size_code", "held.share_capital"]
    spans = spans.filter("not overlaps").select(columns).unionByName(monthly.select(columns))

    events = spans.select("size_code", "share_capital", F.inline(F.array(
        F.struct(F.col("opens").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("closes").alias("month"), F.lit(-1).alias("sign")))))
    changes = events.groupBy("size_code", "month").agg(
        F.sum("sign").alias("companies"), F.sum(F.when(F.col("share_capital").isNotNull(), F.col("sign"))).alias("amounts"),
        F.sum(F.col("share_capital") * F.col("sign")).alias("capital"))
    by_code = Window.partitionBy("size_code").orderBy("month")
    running = changes.select("size_code", "month", F.coalesce(F.lead("month").over(by_code), F.lit(last + 2)).alias("next"),
                             *[F.sum(c).over(by_code).alias(c) for c in ("companies", "amounts", "capital")])
    months = running.filter("companies > 0 and month < next").withColumn("month", F.explode(F.sequence("month", F.col("next") - 1)))
    return months.filter(F.col("month").between(first + 1, last + 1)).select(
        F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), "size_code",
        F.col("companies").cast("long").alias("companies"), F.when(F.col("amounts") > 0, F.col("capital")).cast("decimal(28,2)").alias("total_capital"))
