"""Tables changed by key, tables that appear together, replacements that stopped half-way, and the release log."""

from __future__ import annotations

import io
import os
import subprocess
import sys
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from regflow.sources import tables

SUMMARY = "company_id string, partner_count bigint, has_foreign_partner boolean, is_target boolean"


def rows(df):
    return sorted(map(tuple, df.collect()))


def archive(*members, cut=0):
    """A ZIP file made up for the test; ``cut`` spoils bytes of its last member."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    out = bytearray(data.getvalue())
    if cut:
        at = out.rfind(members[-1][1].encode())
        out[at:at + cut] = bytes(cut)
    return out


def landed(spark, scratch, *archives):
    rows = [(f"landing/{path}.zip", time, len(content), content) for path, time, content in archives]
    df = spark.createDataFrame(rows, "path string, time string, length long, content binary")
    df.select("path", F.col("time").cast("timestamp").alias("modification_time"), "length", "content").write.parquet(
        os.path.join(scratch, "landing_archives.parquet"))
    return scratch


COMPANY = '"{:08d}";"NAME";"1";"2";"3.00";"01"\n'
PARTNER = '"{:08d}";"2";"X";"12345678901";"22"\n'


def test_stock_of_overlapping_and_nested_versions(spark):
    from regflow.operators.stock import monthly_stock
    at = "2025-{:02d}-{:02d} 00:00:00".format
    made = [("a", "01", 1, at(1, 15), at(9, 2)), ("a", "02", 2, at(3, 1), at(5, 1)), ("a", "03", None, at(3, 20), at(3, 25)),
            ("b", "01", None, at(2, 1), None), ("c", "01", 5, at(4, 2), at(4, 30)), ("d", "01", 7, at(6, 1), at(8, 1)), ("d", "01", 9, at(8, 1), None)]
    df = spark.createDataFrame(made, "company_id string, size_code string, share_capital int, f string, t string").select(
        "company_id", "size_code", F.col("share_capital").cast("decimal(18,2)").alias("share_capital"),
        F.to_timestamp("f").alias("valid_from"), F.to_timestamp("t").alias("valid_to"))
    want = {}
    for month in range(2, 11):
        held = {}
        for company, code, capital, start, end in sorted(made, key=lambda r: r[3]):
            if start <= at(month, 1) and (end is None or at(month, 1) < end):
                held[company] = code, capital
        for code, capital in held.values():
            n, total = want.get((month, code), (0, None))
            want[month, code] = n + 1, total if capital is None else (total or 0) + capital
    assert {(r.month.month, r.size_code): (r.companies, r.total_capital) for r in monthly_stock(df).collect()} == want
    assert monthly_stock(df.limit(0)).count() == 0


def test_a_plain_local_session_needs_no_settings(data_root):
    """In a process without any Spark defaults."""
    code = ("from regflow.session import build_session; from regflow.plans.analytics import company_groups; import sys; "
            "print(company_groups(build_session('local[2]'), sys.argv[1]).count())")
    env = {**os.environ, "SPARK_CONF_DIR": tempfile.mkdtemp(prefix="regflow-case-"), "PYTHONPATH": os.path.dirname(os.path.dirname(__file__))}
    done = subprocess.run([sys.executable, "-c", code, os.path.join(data_root, "sf0.001")], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert int(done.stdout.split()[-1]) > 0
