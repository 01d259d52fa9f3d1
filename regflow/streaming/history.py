"""Keeping the company history current while raw company rows stream in.

Every micro-batch is first stored under its batch id (so a replayed batch overwrites
itself). Releases are applied as per-release deltas; when a batch brings rows of
release P, every release from P on is re-applied, in period order, starting from the
history stored before P. Late correction rows therefore land in
their own release, and the final history equals one built with all rows present from
the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regflow.plans.history import replay, replayed_history
from regflow.schemas import COMPANY_ROW_SCHEMA
from regflow.sinks import files as sinks
from regflow.sources import tables


def apply_batch(batch: DataFrame, batch_id: int, base_history: str, out_dir: str) -> None:
    """Store one micro-batch of raw rows and re-apply every release from the earliest it
    touches, as per-release deltas (see :func:`regflow.plans.history.replay`)."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(os.path.join(out_dir, "raw", f"batch={batch_id}"))
    touched = [p for p, _ in tables.release_starts(batch)]
    if not touched:
        return
    raw = spark.read.schema(COMPANY_ROW_SCHEMA).parquet(os.path.join(out_dir, "raw"))
    earlier = [p for p, _ in tables.release_starts(raw) if p < touched[0]]
    state = os.path.join(out_dir, "history")
    sinks.write_progress(spark, state, earlier[-1] if earlier else None)
    replay(spark, spark.read.parquet(base_history), raw, state)


def start(stream: DataFrame, base_history: str, out_dir: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start applying a stream of raw company rows to the history kept under ``out_dir``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, i: apply_batch(df, i, base_history, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_history(spark: SparkSession, out_dir: str, base_history: str) -> DataFrame:
    """The history after the latest release applied so far."""
    state = os.path.join(out_dir, "history")
    return replayed_history(spark, spark.read.parquet(base_history), state, sinks.read_progress(spark, state))


def row_stream(spark: SparkSession, source: str, schema=COMPANY_ROW_SCHEMA, files_per_batch: int = 1000) -> DataFrame:
    """Raw rows stored as Parquet files, read as a stream of new files."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
