"""Streaming jobs over inputs split into several files, arriving in load order, with a
restart in the middle and a file offered twice: the drained result equals the batch
result over all rows."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from regflow.operators import cleaning
from regflow.plans import history as HP
from regflow.schemas import COMPANY_ROW_SCHEMA, PARTNER_ROW_SCHEMA
from regflow.sources import tables
from regflow.streaming import history as SH
from regflow.streaming import partners as SP


def _split_by_file(df, folder):
    """One Parquet file per source file, written in load order (file names sort that way)."""
    files = [r[0] for r in df.groupBy("source_file").agg(F.min("ingested_at").alias("t"))
             .orderBy("t", "source_file").collect()]
    paths = []
    for i, name in enumerate(files):
        path = os.path.join(folder, f"part-{i:03d}")
        df.filter(F.col("source_file") == name).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _offer(src_path, landing, name):
    """Move one written file into the folder the stream watches."""
    part = [f for f in os.listdir(src_path) if f.endswith(".parquet")][0]
    os.link(os.path.join(src_path, part), os.path.join(landing, f"{name}.parquet"))


def test_history_stream_with_restart_and_late_rows(spark, sf_dir, scratch):
    rows = tables.company_rows(spark, sf_dir)
    staged = _split_by_file(rows, os.path.join(scratch, "staged"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    base = tables.table_path(sf_dir, "company_history")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    # First run sees the first files only; the late correction file arrives after a restart.
    for i, path in enumerate(staged[:-1]):
        _offer(path, landing, f"f{i}")
    SH.start(SH.row_stream(spark, landing, COMPANY_ROW_SCHEMA), base, out, ckpt).awaitTermination()
    _offer(staged[-1], landing, "late")
    SH.start(SH.row_stream(spark, landing, COMPANY_ROW_SCHEMA), base, out, ckpt).awaitTermination()
    got = Counter(tuple(r) for r in SH.latest_history(spark, out, base).collect())
    want = Counter(tuple(r) for r in HP.pending_release_replay(spark, sf_dir, os.path.join(scratch, "batch")).collect())
    assert got == want


def test_partner_count_stream(spark, sf_dir, scratch):
    rows = tables.partner_rows(spark, sf_dir)
    staged = _split_by_file(rows, os.path.join(scratch, "staged"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _offer(staged[0], landing, "a")
    for q in SP.start(lambda: SH.row_stream(spark, landing, PARTNER_ROW_SCHEMA), out, ckpt):
        q.awaitTermination()
    for i, path in enumerate(staged[1:]):
        _offer(path, landing, f"b{i}")
    for q in SP.start(lambda: SH.row_stream(spark, landing, PARTNER_ROW_SCHEMA), out, ckpt):
        q.awaitTermination()
    got = Counter(tuple(r) for r in SP.counts(spark, out).collect())
    clean = cleaning.clean_partners(rows, by=["period"])
    want = Counter(tuple(r) for r in clean.groupBy("period", "company_id").agg(
        F.count(F.lit(1)).alias("partners"), F.count_if("is_foreign").alias("foreign_partners")).collect())
    assert got == want
