"""Stored tables whose single rows can be inserted, updated and deleted by key.

Plain Parquet files can't change, so a table is a folder of numbered batches: the first holds the table as published, each
later one the changes of one run. A reader takes every key's row from its newest batch. Each batch is written
beside the table and appears by one rename, so a stop leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.sinks.files import check_not_reading, located

DELETE = "delete"


def batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the stored batches, ascending."""
    fs, folder = located(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n[len("batch="):]) for n in names if re.fullmatch(r"batch=[0-9]+", n))


def _add(df: DataFrame, path: str, number: int) -> None:
    spark = df.sparkSession
    fs, folder = located(spark, path)
    child = spark._jvm.org.apache.hadoop.fs.Path
    new, target = child(folder, f"_new-{uuid.uuid4().hex[:12]}"), child(folder, f"batch={number}")
    try:
        df.write.parquet(new.toString())
    except Exception:
        fs.delete(new, True)
        raise
    if fs.exists(target) or not fs.rename(new, target):
        fs.delete(new, True)
        raise OSError(f"another run has changed {path}; nothing was applied")


def publish(df: DataFrame, path: str) -> None:
    """Store ``df`` as a new table; ``path`` must not hold one yet."""
    if batches(df.sparkSession, path):
        raise ValueError(f"{path} already holds a table; apply changes to it")
    _add(df.withColumn("op", F.lit("insert")), path, 0)


def apply_changes(changes: DataFrame, path: str) -> None:
    """Apply rows with ``op`` (insert, update or delete) to the stored table.

    They need the table's columns and types, and one row per key. Only the changes are written. Applying them again
    leaves the same table.
    """
    spark = changes.sparkSession
    stored = batches(spark, path)
    if not stored:
        raise ValueError(f"no table is stored at {path}")
    want = dict(spark.read.parquet(f"{path}/batch={stored[0]}").dtypes)
    if dict(changes.dtypes) != want:
        raise ValueError(f"columns {dict(changes.dtypes)} differ from the stored {want}")
    check_not_reading(changes, f"{path}/batch={stored[-1] + 1}")
    _add(changes.select(*want), path, stored[-1] + 1)


def read_keyed(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The table as it stands. Only the changes are grouped by key; the first batch just leaves out the keys they touch."""
    base, *later = batches(spark, path)
    table = spark.read.parquet(f"{path}/batch={base}").drop("op")
    if not later:
        return table
    parts = [spark.read.parquet(f"{path}/batch={n}").withColumn("_batch", F.lit(n)) for n in later]
    changed = parts[0]
    for part in parts[1:]:
        changed = changed.unionByName(part)
    rest = [c for c in changed.columns if c not in key]
    newest = changed.groupBy(*key).agg(F.max_by(F.struct(*rest), "_batch").alias("_row")).select(*key, "_row.*")
    return table.join(newest.select(*key), list(key), "left_anti").select(*table.columns).unionByName(
        newest.filter(F.col("op") != DELETE).select(*table.columns))
