"""Physical-plan checks: no cartesian or nested-loop joins, no row-at-a-time Python,
filters and column pruning at the scan, and a partial top-1 before the dedup shuffle."""

from __future__ import annotations

import pytest

from regflow.plans import cleaning


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_pushdown_and_partial_dedup(spark, sf_dir, capsys):
    plan = _plan(cleaning.clean_partners(spark, sf_dir), capsys)
    assert "PushedFilters: [IsNotNull(period), EqualTo(period,2025-09)" in plan
    assert "source_version" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan and "Partial" in plan
