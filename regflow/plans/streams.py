"""Streaming jobs run to completion: each reads a stored table as a stream of new
files, processes every available micro-batch with checkpointed progress, and returns
the resulting table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from regflow.schemas import COMPANY_ROW_SCHEMA, PARTNER_ROW_SCHEMA
from regflow.session import work_dir
from regflow.sources import tables
from regflow.streaming import archives as SA
from regflow.streaming import history as SH
from regflow.streaming import partners as SP

LOADED_AT = dt.datetime(2025, 10, 12, tzinfo=dt.timezone.utc)


def archive_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the landed archives as a stream; records per loaded data member."""
    out_dir = out_dir or work_dir(spark, "archive-stream")
    stream = SA.archive_stream(spark, tables.stream_path(base_dir, "landing_archives"))
    SA.start(stream, out_dir, os.path.join(out_dir, "_checkpoint"), LOADED_AT).awaitTermination()
    return SA.member_counts(spark, out_dir)


def history_stream_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply raw company rows, arriving as a stream, to the stored history."""
    out_dir = out_dir or work_dir(spark, "history-stream")
    stream = SH.row_stream(spark, tables.stream_path(base_dir, "company_rows"), COMPANY_ROW_SCHEMA)
    base = tables.table_path(base_dir, "company_history")
    SH.start(stream, base, out_dir, os.path.join(out_dir, "_checkpoint")).awaitTermination()
    return SH.latest_history(spark, out_dir, base)


def partner_count_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean partner counts per company and release over a stream of raw partner rows."""
    out_dir = out_dir or work_dir(spark, "partner-stream")
    source = tables.stream_path(base_dir, "partner_rows")
    for query in SP.start(lambda: SH.row_stream(spark, source, PARTNER_ROW_SCHEMA), out_dir,
                          os.path.join(out_dir, "_checkpoint")):
        query.awaitTermination()
    return SP.counts(spark, out_dir)
