"""Type-2 history on hand-written snapshots: opening, closing, replays, absent keys,
null-safe change detection, point-in-time reads and integrity checks."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regflow.operators import history as H
from regflow.schemas import HISTORY_SCHEMA

UTC = dt.timezone.utc
T1, T2, T3 = (dt.datetime(2025, m, 1, tzinfo=UTC) for m in (1, 2, 3))
SNAP = "company_id string, legal_name string, legal_nature int, officer_role int, share_capital decimal(18,2), size_code string"


def snap(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def row(key, name, nature=2062, role=49, capital="10.00", size="03"):
    return (key, name, nature, role, Decimal(capital) if capital is not None else None, size)


def versions(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["company_id"], []).append(
            (r["legal_name"], r["legal_nature"], r["officer_role"], r["valid_from"], r["valid_to"], r["is_current"]))
    return {k: sorted(v, key=lambda x: x[3]) for k, v in out.items()}


def test_three_snapshots(spark):
    s1 = snap(spark, [row("00000001", "A"), row("00000002", "A"), row("00000003", "A"), row("00000004", "A"),
                      row("00000006", "N", None, 5)])
    s2 = snap(spark, [row("00000001", "A"), row("00000002", "B"), row("00000003", "B"), row("00000005", "A"),
                      row("00000006", "N", 5, None)])
    s3 = snap(spark, [row("00000001", "A"), row("00000002", "B"), row("00000003", "A"), row("00000005", "A"),
                      row("00000006", "N", 5, None)])
    h = H.initial_history(s1, T1)
    h = spark.createDataFrame(H.apply_snapshot(h, s2, T2).collect(), HISTORY_SCHEMA)
    h = spark.createDataFrame(H.apply_snapshot(h, s3, T3).collect(), HISTORY_SCHEMA)
    v = versions(h)
    assert [(x[0], x[5]) for x in v["00000001"]] == [("A", True)]
    assert [(x[0], x[5]) for x in v["00000002"]] == [("A", False), ("B", True)]
    assert [x[0] for x in v["00000003"]] == ["A", "B", "A"]
    assert [x[5] for x in v["00000003"]] == [False, False, True]
    assert [(x[0], x[5]) for x in v["00000004"]] == [("A", True)]
    assert [(x[0], x[5]) for x in v["00000005"]] == [("A", True)]
    assert len(v["00000006"]) == 2
    # Intervals are half-open and contiguous: a closed version ends where its successor starts.
    b = v["00000003"]
    assert b[0][4] == b[1][3] and b[1][4] == b[2][3] and b[2][4] is None
    # Exactly one current version per key.
    assert h.groupBy("company_id").agg(F.sum(F.col("is_current").cast("int")).alias("n")).filter("n != 1").count() == 0


def test_replay_is_a_noop(spark):
    s1 = snap(spark, [row("00000001", "A"), row("00000002", "B", None)])
    h = spark.createDataFrame(H.initial_history(s1, T1).collect(), HISTORY_SCHEMA)
    again = H.apply_snapshot(h, s1, T2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, h.collect()))


def test_effective_time_must_follow_the_version(spark):
    s1 = snap(spark, [row("00000001", "A")])
    h = spark.createDataFrame(H.initial_history(s1, T2).collect(), HISTORY_SCHEMA)
    with pytest.raises(Exception, match="effective_at is not after"):
        H.apply_snapshot(h, snap(spark, [row("00000001", "B")]), T1).collect()


def test_fingerprint_is_null_safe(spark):
    s = snap(spark, [row("00000001", "N", None, 5), row("00000002", "N", 5, None)])
    hashes = {r["company_id"]: r["row_hash"] for r in H.with_fingerprint(s).collect()}
    assert hashes["00000001"] != hashes["00000002"]
    assert all(len(h) == 64 for h in hashes.values())


def test_classify(spark):
    hist = spark.createDataFrame([
        ("00000001", "A", 1, 1, Decimal("1.00"), "03", "x", T1, None, True),
        ("00000002", "A", 1, 1, Decimal("1.00"), "03", "x", T1, None, True),
        ("00000003", "A", 1, 1, Decimal("1.00"), "03", "x", T1, T2, False),
        ("00000004", "A", 1, 1, Decimal("1.00"), "03", "x", T1, None, True),
    ], HISTORY_SCHEMA)
    s = snap(spark, [("00000001", "A", 1, 1, Decimal("1.00"), "03"), ("00000002", "B", 1, 1, Decimal("1.00"), "03"),
                     ("00000003", "A", 1, 1, Decimal("1.00"), "03"), ("00000005", "A", 1, 1, Decimal("1.00"), "03")])
    got = {r["company_id"]: r["status"] for r in H.classify(hist, s).collect()}
    assert got == {"00000001": "unchanged", "00000002": "changed", "00000003": "reopened",
                   "00000004": "absent", "00000005": "new"}


def test_as_of_boundaries(spark):
    hist = spark.createDataFrame([
        ("00000001", "A", 1, 1, Decimal("1.00"), "03", "x", T1, T2, False),
        ("00000001", "B", 1, 1, Decimal("1.00"), "03", "y", T2, None, True),
        ("00000002", "A", 1, 1, Decimal("1.00"), "03", "x", T1, T2, False),
        ("00000002", "B", 1, 1, Decimal("1.00"), "03", "y", T3, None, True),
    ], HISTORY_SCHEMA)
    at_close = {(r["company_id"], r["legal_name"]) for r in H.as_of(hist, T2).collect()}
    assert at_close == {("00000001", "B")}
    in_gap = H.as_of(hist, T2 + dt.timedelta(days=3)).filter("company_id = '00000002'").count()
    assert in_gap == 0


def test_integrity_violations(spark):
    hist = spark.createDataFrame([
        ("00000001", "A", 1, 1, Decimal("1.00"), "03", "x", T1, T2, False),
        ("00000001", "B", 1, 1, Decimal("1.00"), "03", "y", T3, None, True),
        ("00000002", "A", 1, 1, Decimal("1.00"), "03", "x", T1, T2, False),
        ("00000003", "A", 1, 1, Decimal("1.00"), "03", "x", T1, None, True),
        ("00000003", "B", 1, 1, Decimal("1.00"), "03", "y", T2, None, True),
        ("00000004", "A", 1, 1, Decimal("1.00"), "03", "x", T2, T1, False),
    ], HISTORY_SCHEMA)
    got = {(r["company_id"], r["rule"]) for r in H.integrity_violations(hist, 60).collect()}
    assert ("00000001", "gap") in got
    assert ("00000002", "no_current") in got
    assert ("00000003", "many_current") in got and ("00000003", "overlap") in got
    assert ("00000004", "bad_interval") in got and ("00000004", "no_current") in got
    assert not any(k == "00000001" and r != "gap" for k, r in got)


_VALUES = st.sampled_from([("A", 1), ("B", 1), ("A", None), ("A", 2)])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["00000001", "00000002", "00000003"]), _VALUES, max_size=3),
                min_size=1, max_size=4))
def test_history_laws(spark, snapshots):
    times = [dt.datetime(2025, 1 + i, 1, tzinfo=UTC) for i in range(len(snapshots))]
    hist = None
    last_seen = {}
    for snapshot, t in zip(snapshots, times):
        s = snap(spark, [row(k, name, nature) for k, (name, nature) in sorted(snapshot.items())])
        nxt = H.initial_history(s, t) if hist is None else H.apply_snapshot(hist, s, t)
        hist = spark.createDataFrame(nxt.collect(), HISTORY_SCHEMA)
        last_seen.update(snapshot)
    rows = hist.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["company_id"], []).append(r)
    for key, versions in by_key.items():
        versions.sort(key=lambda r: r["valid_from"])
        assert sum(r["is_current"] for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] is not None and a["valid_to"] <= b["valid_from"]
        cur = versions[-1]
        assert cur["is_current"] and cur["valid_to"] is None
        assert (cur["legal_name"], cur["legal_nature"]) == last_seen[key]
    assert set(by_key) == set(last_seen)
    again = H.apply_snapshot(hist, snap(spark, [row(k, n, v) for k, (n, v) in sorted(snapshots[-1].items())]),
                             times[-1] + dt.timedelta(days=1))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_release_diff_partitions_the_keys(spark, sf_dir):
    from regflow.operators import cleaning
    from regflow.sources import tables
    hist = tables.company_history(spark, sf_dir)
    snap_df = cleaning.clean_companies(tables.company_rows(spark, sf_dir, "2025-08"))
    counts = Counter(r[0] for r in H.classify(hist, snap_df).select("status").collect())
    current = H.current_versions(hist).select("company_id").distinct().count()
    assert counts["unchanged"] + counts["changed"] + counts["absent"] == current
    assert counts["unchanged"] + counts["changed"] + counts["new"] + counts["reopened"] == snap_df.count()
    opened = H.opened_versions(hist, snap_df, T3).count()
    assert opened == counts["changed"] + counts["new"] + counts["reopened"]
