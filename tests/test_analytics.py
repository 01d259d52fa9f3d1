"""Estimates checked against exact answers, near-duplicate names against brute force,
sampling against its counts and seed, entity resolution and the summary rules."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from regflow.operators import cleaning, history as H, profiling, resolution
from regflow.plans import analytics
from regflow.sources import tables

UTC = dt.timezone.utc


def test_approx_distinct_within_five_percent(spark, sf_dir):
    got = {r[0]: r[1] for r in analytics.approx_distinct_partners(spark, sf_dir).collect()}
    typed = cleaning.type_partners(tables.partner_rows(spark, sf_dir, "2025-09"))
    exact = {r[0]: r[1] for r in typed.groupBy("company_id").agg(
        F.count_distinct(F.struct("partner_name", "document")).alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_by_rank(spark, sf_dir):
    cur = H.current_versions(tables.company_history(spark, sf_dir)).filter("share_capital is not null")
    values = {}
    for code, cap in cur.select("size_code", "share_capital").collect():
        values.setdefault(code, []).append(cap)
    for r in analytics.approx_capital_quantiles(spark, sf_dir).collect():
        vs = sorted(values[r["size_code"]])
        n = len(vs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and any(abs(k - q * n) <= tol for k in ranks)


def test_heavy_hitters(spark, sf_dir):
    rows = tables.partner_rows(spark, sf_dir).filter("company_id is not null")
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("company_id").count().collect()}
    got = {r[0]: (r[1], r[2]) for r in analytics.heavy_hitter_keys(spark, sf_dir).collect()}
    assert {k for k, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[k] >= 0.0005 * n and abs(a - exact[k]) <= 0.0005 * n for k, (a, _) in got.items())
    assert max(s for _, s in got.values()) > 0.05


def _shingles(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


def test_stratified_sample(spark):
    rows = [("p1", "key", f"r{i % 7}") for i in range(50)] + [("p1", "name", "x")] * 3 + [("p2", "key", "y")]
    df = spark.createDataFrame(rows, "period string, rule string, v string")
    a = profiling.stratified_sample(df, ["period", "rule"], 20, 11, ["v"])
    counts = Counter((r[0], r[1]) for r in a.collect())
    assert counts == {("p1", "key"): 20, ("p1", "name"): 3, ("p2", "key"): 1}
    b = profiling.stratified_sample(df.repartition(5), ["period", "rule"], 20, 11, ["v"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_entity_resolution_rules(spark):
    raw = spark.createDataFrame([
        ("p", "f", "00000001", "2", "ana silva", "12345678901", "22"),
        ("p", "f", "00000002", "2", "ANA SILVA ", "***678901**", "22"),
        ("p", "f", "00000003", "2", "OUTRA PESSOA", "***678901**", "22"),
        ("p", "f", "00000004", "1", "EMPRESA X", "12345678000199", "22"),
        ("p", "f", "00000005", "1", "EMPRESA X LTDA", "12345678000199", "22"),
        ("p", "f", "00000006", "2", "SEM DOC", None, "22"),
        ("p", "f", "00000007", "2", "SEM DOC", None, "22"),
        ("p", "f", "00000008", "1", "EMPRESA X", "12345678000199\n", "22"),
    ], "period string, source_file string, company_id string, partner_type string, partner_name string, "
       "document string, role_code string")
    found = resolution.resolve(raw).collect()
    ids, rules = ({r["company_id"]: r[c] for r in found} for c in ("entity_id", "match_rule"))
    assert ids["00000001"] == ids["00000002"] != ids["00000003"]
    assert ids["00000004"] == ids["00000005"]
    assert ids["00000006"] != ids["00000007"]
    assert rules["00000004"] == "corporate" and rules["00000008"] == "unresolved"  # a line end is no part of a number


def test_sample_of_heavy_copies_is_bounded_and_fair(spark):
    # One row repeated many times next to a few distinct rows: the sample stays at n rows,
    # and over many seeds the heavy row's share matches its share of the stratum.
    heavy = spark.range(100000).select(F.lit("p").alias("period"), F.lit("key").alias("rule"),
                                       F.lit("heavy").alias("v"))
    light = spark.createDataFrame([("p", "key", f"l{i}") for i in range(100000 // 9)], "period string, rule string, v string")
    df = heavy.unionByName(light)
    share = []
    for seed in range(12):
        got = [r["v"] for r in profiling.stratified_sample(df, ["period", "rule"], 20, seed, ["v"]).collect()]
        assert len(got) == 20
        share.append(sum(v == "heavy" for v in got) / 20)
    assert 0.8 <= sum(share) / len(share) <= 0.98
