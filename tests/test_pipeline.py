"""The full run: its rows on a small registry, and that a rerun on the same output, and a
resume after a stop between releases, give the same summary as a fresh run. The export to a
database is left out here."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pytest

from regflow.plans import cleaning, history
from regflow.schemas import COMPANY_ROW_SCHEMA, PARTNER_ROW_SCHEMA

UTC = dt.timezone.utc


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_history_replay_applies_each_release_once(spark, sf_dir, scratch):
    state = os.path.join(scratch, "state")
    once = _rows(history.pending_release_replay(spark, sf_dir, state))
    twice = _rows(history.pending_release_replay(spark, sf_dir, state))
    assert once == twice
    current = Counter(r[0] for r in history.pending_release_replay(spark, sf_dir, state)
                      .filter("is_current").select("company_id").collect())
    assert max(current.values()) == 1


def _zip(name: str, lines: list[str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr(name, "\n".join(lines).encode("latin-1"))
    return out.getvalue()


def _company_row(period: str, key: str, name: str | None, size: str):
    at = dt.datetime(int(period[:4]), int(period[5:]), 12, tzinfo=UTC)
    return (period, f"{period}.EMPRECSV", key, name, "2062", "49", "10.00", size, at.date(), at)


def test_rerun_replaces_quarantined_rows(spark, scratch):
    # Made-up rows: the company without a name in 2025-08 is corrected before the second run.
    bases = []
    for name in (None, "B"):
        bases.append(os.path.join(scratch, f"base{len(bases)}"))
        spark.createDataFrame([_company_row("2025-08", "00000001", name, "03"), _company_row("2025-09", "1", "A", "03")],
                              COMPANY_ROW_SCHEMA).write.parquet(os.path.join(bases[-1], "company_rows.parquet"))
    out = os.path.join(scratch, "out")
    assert sorted(r["period"] for r in cleaning.quarantine(spark, bases[0], out).collect()) == ["2025-08", "2025-09"]
    assert [r["period"] for r in cleaning.quarantine(spark, bases[1], out).collect()] == ["2025-09"]


def test_load_counts_needs_every_release_of_both_entities(spark, scratch):
    spark.createDataFrame([_company_row("2025-08", "00000001", "A", "03"), _company_row("2025-09", "00000001", "A", "03")],
                          COMPANY_ROW_SCHEMA).write.parquet(os.path.join(scratch, "company_rows.parquet"))
    at = dt.datetime(2025, 8, 12, tzinfo=UTC)
    spark.createDataFrame([("2025-08", "f", "00000001", "2", "ANA", "1", "22", at.date(), at)],
                          PARTNER_ROW_SCHEMA).write.parquet(os.path.join(scratch, "partner_rows.parquet"))
    with pytest.raises(ValueError, match="partner.*2025-09"):
        cleaning.load_counts(spark, scratch)


def test_change_counts_survive_a_restart(spark, sf_dir, scratch):
    first = _rows(history.changes_per_release(spark, sf_dir, scratch))
    assert len(first) == 2 and _rows(history.changes_per_release(spark, sf_dir, scratch)) == first
