"""Jobs that compare, mask, follow and take back whole releases."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regflow.operators import cleaning
from regflow.operators import history as H
from regflow.operators.partnerships import partner_history
from regflow.operators.profiling import column_drift
from regflow.plans import analytics, history
from regflow.plans import cleaning as cleaning_jobs
from regflow.sources import tables

PARTNERS = "period string, company_id string, partner_type string, partner_name string, document string, role_code string"


def same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(a.columns).collect()))


def test_partner_runs_break_where_a_release_or_a_role_differs(spark):
    made = [("1", "22"), ("2", "22"), ("2", "22"), ("4", "22"), ("5", "10"), ("6", None), ("7", None)]
    rows = [(p, "00000001", "2", " a", "12345678901", role) for p, role in made]
    rows += [("3", "00000002", None, None, None, "1"), ("4", "00000002", "x", None, None, "1"), ("8", "short", "2", "b", "1", "1")]
    got = partner_history(spark.createDataFrame(rows, PARTNERS)).collect()
    assert {(r.company_id, r.role_code, r.first_period, r.last_period, r.is_current) for r in got} == {
        ("00000001", "22", "1", "2", False), ("00000001", "22", "4", "4", False), ("00000001", "10", "5", "5", False),
        ("00000001", None, "6", "7", True), ("00000002", "1", "3", "4", False)}
    assert len(got) == 5
    assert partner_history(spark.createDataFrame([], PARTNERS)).count() == 0


def test_drift_equals_plain_counting(spark):
    old = [("a", None), ("a", "x"), ("b", "x"), (None, "y")]
    new = [("a", "z"), ("c", "z"), ("c", None), (None, "y"), ("a", "z"), ("b", "w")]
    frames = [spark.createDataFrame(rows, "k string, v string") for rows in (old, new)]
    got = {r.column_name: r for r in column_drift(*frames, "company", ["k", "v"]).collect()}
    for i, name in enumerate("kv"):
        o, n = Counter(r[i] for r in old), Counter(r[i] for r in new)
        assert got[name][2:7] == (4, 6, o[None], n[None], sum(c for v, c in n.items() if v is not None and v not in o))
        assert got[name].distance == pytest.approx(sum(abs(o[v] / 4 - n[v] / 6) for v in o | n) / 2)
    twice = frames[0].unionByName(frames[0])
    assert [r.distance for r in column_drift(frames[0], twice, "company", ["k", "v"]).collect()] == [0.0, 0.0]
    apart = frames[0].select(F.lit("p").alias("k"), F.lit("q").alias("v"))
    assert [r.distance for r in column_drift(frames[0], apart, "company", ["k", "v"]).collect()] == [1.0, 1.0]
    none = column_drift(frames[0], frames[0].limit(0), "company", ["k", "v"]).collect()
    assert [tuple(r)[2:4] + (r.distance,) for r in none] == [(4, 0, None)] * 2


def test_every_delivered_column_is_compared(spark, sf_dir):
    drift = analytics.release_drift(spark, sf_dir).collect()
    assert Counter(r.entity for r in drift) == {"company": 6, "partner": 5}
    assert all(r.old_rows and r.new_rows and 0 <= r.distance <= 1 for r in drift)


def test_masking_old_releases_changes_no_clean_partner(spark, sf_dir, scratch):
    path = os.path.join(scratch, "partner_rows.parquet")
    masked = cleaning_jobs.mask_superseded_releases(spark, sf_dir, path)
    raw = tables.partner_rows(spark, sf_dir)
    assert same(cleaning.clean_partners(masked, by=["period"]), cleaning.clean_partners(raw, by=["period"]))
    assert same(cleaning.mask_person_documents(masked.filter("period < '2025-09'")), masked.filter("period < '2025-09'"))
    assert os.listdir(path) and not [f for f in os.listdir(path) if f.endswith("period=2025-09")]
    assert spark.read.parquet(path).filter("length(document) = 11 and document not rlike '^([*]|9+$)'").count() == 0


def test_a_release_taken_back_leaves_the_history_before_it(spark, sf_dir, scratch):
    stored = tables.company_history(spark, sf_dir).filter("not (is_current and valid_to is not null)")
    at = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    snapshot = cleaning.clean_companies(tables.company_rows(spark, sf_dir, "2025-08"))
    assert same(H.roll_back(H.apply_snapshot(stored, snapshot, at), at), stored)
    once = history.release_rollback(spark, sf_dir, out_dir=scratch)
    assert same(H.roll_back(once, dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)), once)


def test_a_replay_applies_releases_taken_back_again(spark, sf_dir, scratch):
    rows = tables.company_rows(spark, sf_dir)
    for since, applied in ((dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc), []), (dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc), ["2025-08"])):
        state = os.path.join(scratch, str(since.month))
        before = history.release_rollback(spark, sf_dir, since, state)
        again = []
        after = history.replay(spark, before, rows, state, on_period=lambda period, *_: again.append(period))
        assert again == [p for p in ("2025-08", "2025-09") if p not in applied]
        want = history.replay(spark, before, rows.filter(~F.col("period").isin(applied)), os.path.join(state, "fresh"))
        assert same(after, want)
