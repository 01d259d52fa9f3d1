"""Clean partner counts per company and release, maintained while raw partner rows
stream in.

Rows are typed, masked and flagged as they arrive. Two checkpointed streaming queries
keep the counts in state: one deduplicates clean partner identities and counts them per
(period, company); the other does the same for identities seen with a foreign row. Both
run without a watermark, so late rows of an old release are never dropped, and in
update mode, so each micro-batch emits the new totals of the companies it touched,
stored under its batch id (a replayed batch overwrites its own output). Reading takes
each company's latest totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regflow.operators import cleaning
from regflow.sinks import files as S

KEY = ["period", *cleaning.PARTNER_KEY]
GROUP = ["period", "company_id"]


def counted(stream: DataFrame, foreign_only: bool) -> DataFrame:
    """Distinct clean identities per (period, company) of a stream of raw partner rows,
    counting only identities with a foreign row when ``foreign_only``."""
    typed = cleaning.type_partners(stream, by=["period"])
    if foreign_only:
        typed = typed.filter(F.col("is_foreign"))
    return typed.select(*KEY).dropDuplicates(KEY).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))


def start(stream_factory, out_dir: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start both counting queries; ``stream_factory()`` returns a new stream of raw rows."""
    queries = []
    for name, foreign_only in (("partners", False), ("foreign_partners", True)):
        target = os.path.join(out_dir, name)

        def store(batch: DataFrame, batch_id: int, target=target) -> None:
            batch.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))

        writer = (counted(stream_factory(), foreign_only).writeStream.outputMode("update")
                  .option("checkpointLocation", os.path.join(checkpoint, name)).foreachBatch(store))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def _latest(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """Latest total per key; the batch id is the partition value of each batch folder."""
    stored = S.read_stored(spark, path)
    if stored is None:
        return None
    return stored.groupBy(*GROUP).agg(F.max_by("n", "batch").alias(name))


def counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean partners and foreign partners per (period, company): the latest totals."""
    partners = _latest(spark, os.path.join(out_dir, "partners"), "partners")
    if partners is None:
        return spark.createDataFrame([], "period string, company_id string, partners bigint, foreign_partners bigint")
    foreign = _latest(spark, os.path.join(out_dir, "foreign_partners"), "foreign_partners")
    if foreign is None:
        return partners.withColumn("foreign_partners", F.lit(0).cast("bigint"))
    return partners.join(foreign, GROUP, "left").select(
        *GROUP, "partners", F.coalesce("foreign_partners", F.lit(0)).cast("bigint").alias("foreign_partners"))
