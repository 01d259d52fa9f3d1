"""Continuous ingestion of landed archives.

Each micro-batch of newly landed archives is expanded, parsed and stamped, and its
records are written to per-entity raw tables partitioned by period and by archive.
Every write replaces exactly the partitions of the archives in the batch, so a batch
replayed after a restart, or an archive offered again, overwrites its own output and
never doubles a count. Progress lives in the stream's checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regflow.schemas import ARCHIVE_SCHEMA
from regflow.sinks import files as S
from regflow.sources import archives as A
from regflow.sources import delimited as D


def _archive_id(path_col):
    return F.sha2(path_col, 256).substr(1, 16)


def load_batch(batch: DataFrame, batch_id: int, out_dir: str, loaded_at: dt.datetime | None) -> None:
    """Expand, parse, stamp and store one micro-batch of archives; of a path offered more
    than once, the newest file."""
    spark = batch.sparkSession
    newest = Window.partitionBy("path").orderBy(F.desc("modification_time"), F.desc("length"))
    archives = A.normalize_archives(batch).withColumn("_offer", F.row_number().over(newest)).filter(
        F.col("_offer") == 1).drop("_offer")
    exp_path = os.path.join(out_dir, "_expanded", f"batch={batch_id}")
    A.expand(archives).write.mode("overwrite").parquet(exp_path)
    exp = spark.read.parquet(exp_path)
    at = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    for entity in ("company", "partner"):
        stamped = D.stamped_records(exp, entity, at, _archive_id(F.col("path")).alias("archive_id"))
        (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period", "archive_id").parquet(os.path.join(out_dir, f"{entity}_rows")))
    per_member = A.loaded_members(exp).select(
        A.period_of_path("path").alias("period"), _archive_id(F.col("path")).alias("archive_id"),
        "entity", F.col("member").alias("source_file"), "rows")
    (per_member.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("archive_id").parquet(os.path.join(out_dir, "member_counts")))
    errors = exp.filter(F.col("error").isNotNull()).select(
        "path", _archive_id(F.col("path")).alias("archive_id"), "member", "error")
    (errors.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("archive_id").parquet(os.path.join(out_dir, "errors")))


def start(stream: DataFrame, out_dir: str, checkpoint: str, loaded_at: dt.datetime | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of archive files (columns of ``binaryFile``)."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, i: load_batch(df, i, out_dir, loaded_at)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def member_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records per loaded data member: entity, source_file, period, rows."""
    stored = S.read_stored(spark, os.path.join(out_dir, "member_counts"))
    if stored is None:
        return spark.createDataFrame([], "entity string, source_file string, period string, rows bigint")
    return stored.groupBy("entity", "source_file", "period").agg(F.sum("rows").cast("bigint").alias("rows"))


def archive_stream(spark: SparkSession, source: str, fmt: str = "parquet", files_per_batch: int = 1000) -> DataFrame:
    """Stream of archive files: a landing folder read with ``binaryFile``, or stored
    archive rows read as Parquet."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "binaryFile":
        return reader.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    return reader.schema(ARCHIVE_SCHEMA).format(fmt).load(source)
