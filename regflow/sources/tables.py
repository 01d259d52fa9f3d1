"""Reading the registry's stored tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("company_history", "company_rows", "partner_rows", "landing_archives")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder each)."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` as a file-stream source: a glob that matches the
    table's file or folder, since a stream source lists a directory for new files."""
    return os.path.join(base_dir, f"[{name[0]}]{name[1:]}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A stored table by name; the format is a parameter, Parquet by default."""
    return spark.read.format(fmt).load(table_path(base_dir, name))


def company_rows(spark: SparkSession, base_dir: str, period: str | None = None) -> DataFrame:
    """Raw company rows, of one release when ``period`` is given."""
    df = read_table(spark, base_dir, "company_rows")
    return df if period is None else df.filter(F.col("period") == period)


def partner_rows(spark: SparkSession, base_dir: str, period: str | None = None) -> DataFrame:
    """Raw partner rows, of one release when ``period`` is given."""
    df = read_table(spark, base_dir, "partner_rows")
    return df if period is None else df.filter(F.col("period") == period)


def company_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored type-2 company history."""
    return read_table(spark, base_dir, "company_history")


def landing_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed archive files: path, file time, length and bytes."""
    return read_table(spark, base_dir, "landing_archives")


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _instant(micros):
    """A timezone-aware UTC datetime of epoch microseconds (None stays None)."""
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)


def earliest_ingest(rows: DataFrame):
    """Earliest ``ingested_at`` of a set of raw rows as an aware UTC datetime: a single
    value, fetched as epoch microseconds so no local time zone is involved."""
    return _instant(rows.agg(F.unix_micros(F.min("ingested_at"))).first()[0])


def periods(rows: DataFrame) -> list[str]:
    """Distinct release periods of raw rows, ascending (a handful per table)."""
    return sorted(r[0] for r in rows.select("period").distinct().collect())


def release_starts(rows: DataFrame) -> list[tuple[str, object]]:
    """(period, earliest ingested_at) of every release in raw rows, ascending by period:
    one small grouped job, a handful of rows."""
    out = rows.groupBy("period").agg(F.unix_micros(F.min("ingested_at")).alias("t")).collect()
    return sorted((r[0], _instant(r[1])) for r in out)
