"""Jobs over the type-2 company history: reads, change detection, snapshot
application, replay of pending releases and audits."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.operators import cleaning, stock
from regflow.operators import history as H
from regflow.plans.cleaning import clean_companies_sql
from regflow.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from regflow.sinks import files as sinks
from regflow.session import work_dir
from regflow.sources import tables

PENDING_PERIOD = "2025-08"
UTC = dt.timezone.utc


def _snapshot(spark: SparkSession, base_dir: str, period: str):
    """Clean snapshot of a raw release and its default effective time (earliest load)."""
    raw = tables.company_rows(spark, base_dir, period)
    return cleaning.clean_companies(raw), tables.earliest_ingest(raw)


def scd2_initial(spark: SparkSession, base_dir: str, period: str = PENDING_PERIOD,
                 effective_at: dt.datetime | None = None) -> DataFrame:
    """A history started from one clean release when none is stored."""
    snap, first = _snapshot(spark, base_dir, period)
    return H.initial_history(snap, effective_at or first)


def scd2_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of each company in the stored history."""
    return H.current_versions(tables.company_history(spark, base_dir))


def scd2_as_of(spark: SparkSession, base_dir: str,
               at: dt.datetime = dt.datetime(2025, 5, 20, tzinfo=UTC)) -> DataFrame:
    """The versions of the stored history valid at instant ``at``."""
    return H.as_of(tables.company_history(spark, base_dir), at)


def keys_without_current(spark: SparkSession, base_dir: str, period: str = PENDING_PERIOD) -> DataFrame:
    """Clean companies of a release that have no current stored version."""
    snap = cleaning.clean_companies(tables.company_rows(spark, base_dir, period))
    return H.keys_without_current(tables.company_history(spark, base_dir), snap)


def changed_keys(spark: SparkSession, base_dir: str, period: str = PENDING_PERIOD) -> DataFrame:
    """Current versions that differ from a release's clean rows, with the differing attributes."""
    snap = cleaning.clean_companies(tables.company_rows(spark, base_dir, period))
    return H.changed_keys(tables.company_history(spark, base_dir), snap)


def scd2_closed(spark: SparkSession, base_dir: str, period: str = PENDING_PERIOD,
                effective_at: dt.datetime | None = None) -> DataFrame:
    """Current versions of changed companies, closed at the release's effective time."""
    snap, first = _snapshot(spark, base_dir, period)
    return H.closed_versions(tables.company_history(spark, base_dir), snap, effective_at or first)


def scd2_opened(spark: SparkSession, base_dir: str, period: str = PENDING_PERIOD,
                effective_at: dt.datetime | None = None) -> DataFrame:
    """New current versions for a release's new, changed and version-less companies."""
    snap, first = _snapshot(spark, base_dir, period)
    return H.opened_versions(tables.company_history(spark, base_dir), snap, effective_at or first)


def scd2_apply(spark: SparkSession, base_dir: str, period: str = PENDING_PERIOD,
               effective_at: dt.datetime | None = None) -> DataFrame:
    """The whole stored history after applying one clean release."""
    snap, first = _snapshot(spark, base_dir, period)
    return H.apply_snapshot(tables.company_history(spark, base_dir), snap, effective_at or first)


def release_diff(spark: SparkSession, base_dir: str, period: str = PENDING_PERIOD) -> DataFrame:
    """What a release does to every company key: unchanged, changed, absent, reopened or new."""
    snap = cleaning.clean_companies(tables.company_rows(spark, base_dir, period))
    return H.classify(tables.company_history(spark, base_dir), snap)


DELTA_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("period", T.StringType())])


def _closed(history: DataFrame | None, spark: SparkSession) -> DataFrame:
    return (H.closed_part(history).select(*HISTORY_COLUMNS) if history is not None
            else spark.createDataFrame([], HISTORY_SCHEMA))


def replayed_history(spark: SparkSession, history: DataFrame | None, state_dir: str,
                     period: str | None) -> DataFrame:
    """The whole history after ``period`` as stored by :func:`replay` under ``state_dir``:
    the starting history's closed versions, every version closed by a release up to
    ``period``, and the current versions after ``period``."""
    if period is None:
        return history if history is not None else spark.createDataFrame([], HISTORY_SCHEMA)
    stored = sinks.read_partitions(spark, os.path.join(state_dir, "deltas"), DELTA_SCHEMA)
    closed = stored.filter((F.col("period") <= period) & ~F.col("is_current"))
    current = stored.filter((F.col("period") == period) & F.col("is_current"))
    return _closed(history, spark).unionByName(closed.unionByName(current).select(*HISTORY_COLUMNS))


def replay(spark: SparkSession, history: DataFrame | None, rows: DataFrame, state_dir: str,
           on_period=None) -> DataFrame:
    """Apply every release of raw company rows in period order, each at its earliest
    load time; with no ``history`` the first release starts one.

    Each release writes only what it changes: the current versions after it and the
    versions it closes, as its own partition of a delta table under ``state_dir``. Closed
    versions are never rewritten, so a release costs the size of the current history,
    not of the whole history. The name of the last applied period is recorded after its
    partition is written, so a restarted job resumes after it and applies each release
    once; the writes also cut the lineage between releases.
    ``on_period(period, history_before, snapshot)`` is called before each release.
    Returns the whole history after the last release.
    """
    deltas = os.path.join(state_dir, "deltas")
    done = sinks.read_progress(spark, state_dir)
    last = done
    for period, at in tables.release_starts(rows):
        if done is not None and period <= done:
            continue
        snap = cleaning.clean_companies(rows.filter(F.col("period") == period))
        if on_period is not None:
            on_period(period, replayed_history(spark, history, state_dir, last), snap)
        if last is None:
            current = (H.current_versions(history).select(*HISTORY_COLUMNS) if history is not None
                       else spark.createDataFrame([], HISTORY_SCHEMA))
        else:
            # Read the previous release's partition folder itself, so the write below can
            # tell it is not replacing what it reads.
            current = (spark.read.schema(HISTORY_SCHEMA).parquet(os.path.join(deltas, f"period={last}"))
                       .filter(F.col("is_current")).select(*HISTORY_COLUMNS))
        delta = H.advance(current, snap, at).withColumn("period", F.lit(period))
        sinks.write_partitions(delta, deltas, partitions=[period])
        sinks.write_progress(spark, state_dir, period)
        last = period
    return replayed_history(spark, history, state_dir, last)


def pending_release_replay(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored history brought up to date with every pending raw release."""
    state_dir = state_dir or work_dir(spark, "replay")
    return replay(spark, tables.company_history(spark, base_dir),
                  tables.company_rows(spark, base_dir), state_dir)


def history_rebuild(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """A history built from the raw releases alone."""
    state_dir = state_dir or work_dir(spark, "rebuild")
    return replay(spark, None, tables.company_rows(spark, base_dir), state_dir)


def changes_per_release(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per pending release, applied in order, the number of companies in each status. Counts
    are stored before their release is applied, so a restarted job still returns them all."""
    state_dir = state_dir or work_dir(spark, "changes")
    path = os.path.join(state_dir, "changes")
    statuses = ("unchanged", "changed", "new", "reopened", "absent")

    def count(period, before, snap):
        counts = H.classify(before, snap).groupBy().agg(
            F.lit(period).alias("period"), *[F.count_if(F.col("status") == s).alias(s) for s in statuses])
        sinks.write_partitions(counts, path)

    replay(spark, tables.company_history(spark, base_dir), tables.company_rows(spark, base_dir),
           state_dir, on_period=count)
    schema = T.StructType([T.StructField("period", T.StringType()),
                           *[T.StructField(s, T.LongType()) for s in statuses]])
    if sinks.read_stored(spark, path) is None:
        return spark.createDataFrame([], schema)
    return sinks.read_partitions(spark, path, schema)


def attribute_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attribute change between consecutive versions of each company."""
    return H.attribute_changes(tables.company_history(spark, base_dir))


def history_integrity_check(spark: SparkSession, base_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Violations of the history rules, one row each."""
    return H.integrity_violations(tables.company_history(spark, base_dir), gap_seconds)


def history_repair(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The stored history with versions that follow each other, each company's last one current: written to a new location,
    clustered by key, and read back. The stored history stays as it is."""
    path = path or os.path.join(work_dir(spark, "repair"), "company_history")
    sinks.cluster_by(H.repair(tables.company_history(spark, base_dir)), path, "company_id")
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def release_rollback(spark: SparkSession, base_dir: str, since: dt.datetime = dt.datetime(2025, 5, 1, tzinfo=UTC),
                     out_dir: str | None = None) -> DataFrame:
    """Take back every run from ``since`` on: the history as it stood before is written to a new location, and read back.

    The stored history stays as it is. ``out_dir`` also becomes the state folder of a replay that goes on from here: given the
    returned history, :func:`replay` skips the raw releases loaded before ``since`` and applies the others again.
    """
    out_dir = out_dir or work_dir(spark, "rollback")
    path = os.path.join(out_dir, "company_history")
    sinks.cluster_by(H.roll_back(tables.company_history(spark, base_dir), since), path, "company_id")
    history = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    starts = tables.release_starts(tables.company_rows(spark, base_dir))
    kept = [period for period, _ in itertools.takewhile(lambda r: r[1] < since, starts)]
    if kept:
        current = H.current_versions(history).withColumn("period", F.lit(kept[-1]))
        sinks.write_partitions(current, os.path.join(out_dir, "deltas"))
    sinks.write_progress(spark, out_dir, kept[-1] if kept else None)
    return history


def monthly_registry_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies and share capital per size code at the start of every month."""
    return stock.monthly_stock(tables.company_history(spark, base_dir))


def company_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company of the stored history: first seen, last change, versions, whether a
    version is open and when the last closed one ended."""
    return H.lifecycle(tables.company_history(spark, base_dir))


def size_code_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of moves between size codes across consecutive versions."""
    return H.size_code_transitions(tables.company_history(spark, base_dir))


# Reference SQL (DuckDB dialect) of the jobs above, over views named after the tables.
# New versions carry the null-safe fingerprint of their five attributes.

_ATTRS = ["legal_name", "legal_nature", "officer_role", "share_capital", "size_code"]
_HISTORY_COLS = ("company_id, legal_name, legal_nature, officer_role, share_capital, size_code, "
                 "row_hash, valid_from, valid_to, is_current")


def _differs_sql(a: str, b: str) -> str:
    return " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in _ATTRS)


def _fingerprint_sql(t: str) -> str:
    parts = ", ".join(
        f"coalesce(CAST(length(CAST({t}.{c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({t}.{c} AS VARCHAR), '~')"
        for c in _ATTRS)
    return f"sha256(concat_ws('|', {parts}))"


def effective_sql(period: str) -> str:
    """Reference SQL of a release's effective time: its earliest load."""
    return f"(SELECT min(ingested_at) FROM company_rows WHERE period = '{period}')"


def opened_sql(history: str, snapshot: str, at: str) -> str:
    """Reference SQL of the versions a release opens."""
    return f"""
SELECT s.company_id, s.legal_name, s.legal_nature, s.officer_role, s.share_capital, s.size_code,
       {_fingerprint_sql('s')} AS row_hash, {at} AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to,
       true AS is_current
FROM ({snapshot}) s LEFT JOIN (SELECT * FROM ({history}) h0 WHERE is_current) h USING (company_id)
WHERE h.company_id IS NULL OR {_differs_sql('h', 's')}"""


def closed_sql(history: str, snapshot: str, at: str) -> str:
    """Reference SQL of the versions a release closes."""
    return f"""
SELECT h.company_id, h.legal_name, h.legal_nature, h.officer_role, h.share_capital, h.size_code,
       h.row_hash, h.valid_from, {at} AS valid_to, false AS is_current
FROM (SELECT * FROM ({history}) h0 WHERE is_current) h JOIN ({snapshot}) s USING (company_id)
WHERE {_differs_sql('h', 's')}"""


def apply_sql(history: str, snapshot: str, at: str) -> str:
    """Reference SQL of a history after a release is applied."""
    return f"""
SELECT {_HISTORY_COLS} FROM ({history}) h0 WHERE NOT is_current
UNION ALL
SELECT h.* FROM (SELECT {_HISTORY_COLS} FROM ({history}) h1 WHERE is_current) h
  LEFT JOIN ({snapshot}) s USING (company_id)
WHERE s.company_id IS NULL OR NOT ({_differs_sql('h', 's')})
UNION ALL {closed_sql(history, snapshot, at)}
UNION ALL {opened_sql(history, snapshot, at)}"""


def initial_sql(snapshot: str, at: str) -> str:
    """Reference SQL of a history started from one release."""
    return opened_sql(f"SELECT {_HISTORY_COLS} FROM company_history WHERE false", snapshot, at)


_SNAP_08 = clean_companies_sql(PENDING_PERIOD)
_SNAP_09 = clean_companies_sql("2025-09")
_AT_08 = effective_sql(PENDING_PERIOD)
_AT_09 = effective_sql("2025-09")

SCD2_INITIAL_SQL = initial_sql(_SNAP_08, _AT_08)
SCD2_CURRENT_SQL = "SELECT * FROM company_history WHERE is_current"
SCD2_AS_OF_SQL = """
SELECT * FROM company_history WHERE valid_from <= TIMESTAMPTZ '2025-05-20 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-05-20 00:00:00+00' < valid_to)"""
KEYS_WITHOUT_CURRENT_SQL = f"""
SELECT * FROM ({_SNAP_08}) s WHERE company_id NOT IN (SELECT company_id FROM company_history WHERE is_current)"""
CHANGED_KEYS_SQL = f"""
SELECT company_id, valid_from, changed FROM (
  SELECT h.company_id, h.valid_from,
         list_filter([{", ".join(f"CASE WHEN h.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _ATTRS)}],
                     lambda x: x IS NOT NULL) AS changed
  FROM (SELECT * FROM company_history WHERE is_current) h JOIN ({_SNAP_08}) s USING (company_id)) d
WHERE len(changed) > 0"""
SCD2_CLOSED_SQL = closed_sql("SELECT * FROM company_history", _SNAP_08, _AT_08)
SCD2_OPENED_SQL = opened_sql("SELECT * FROM company_history", _SNAP_08, _AT_08)
SCD2_APPLY_SQL = apply_sql(f"SELECT {_HISTORY_COLS} FROM company_history", _SNAP_08, _AT_08)
PENDING_RELEASE_REPLAY_SQL = apply_sql(SCD2_APPLY_SQL, _SNAP_09, _AT_09)
HISTORY_REBUILD_SQL = apply_sql(SCD2_INITIAL_SQL, _SNAP_09, _AT_09)


def release_diff_sql(history: str, snapshot: str) -> str:
    """Reference SQL of the status of every key under a release."""
    return f"""
SELECT coalesce(k.company_id, s.company_id) AS company_id,
  CASE WHEN s.company_id IS NULL THEN 'absent'
       WHEN k.company_id IS NULL THEN 'new'
       WHEN NOT k.has_current THEN 'reopened'
       WHEN {_differs_sql('c', 's')} THEN 'changed' ELSE 'unchanged' END AS status
FROM (SELECT company_id, bool_or(is_current) AS has_current FROM ({history}) h GROUP BY company_id) k
FULL OUTER JOIN ({snapshot}) s ON k.company_id = s.company_id
LEFT JOIN (SELECT * FROM ({history}) h2 WHERE is_current) c ON c.company_id = k.company_id
WHERE s.company_id IS NOT NULL OR k.has_current"""


RELEASE_DIFF_SQL = release_diff_sql("SELECT * FROM company_history", _SNAP_08)

CHANGES_PER_RELEASE_SQL = " UNION ALL ".join(
    f"""SELECT '{p}' AS period, count(*) FILTER (WHERE status = 'unchanged') AS unchanged,
  count(*) FILTER (WHERE status = 'changed') AS changed, count(*) FILTER (WHERE status = 'new') AS new,
  count(*) FILTER (WHERE status = 'reopened') AS reopened, count(*) FILTER (WHERE status = 'absent') AS absent
FROM ({release_diff_sql(h, s)}) d"""
    for p, h, s in ((PENDING_PERIOD, "SELECT * FROM company_history", _SNAP_08),
                    ("2025-09", SCD2_APPLY_SQL, _SNAP_09)))


def _text_sql(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


ATTRIBUTE_CHANGE_LOG_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT company_id, valid_from AS changed_at, '{c}' AS attribute, {_text_sql('prev_' + c)} AS old_value,
       {_text_sql(c)} AS new_value FROM (
  SELECT *, lag({c}) OVER w AS prev_{c}, row_number() OVER w AS n FROM company_history
  WINDOW w AS (PARTITION BY company_id ORDER BY valid_from)) x
WHERE n > 1 AND prev_{c} IS DISTINCT FROM {c}""" for c in _ATTRS) + ") a"

HISTORY_INTEGRITY_CHECK_SQL = """
WITH v AS (
  SELECT *, lag(valid_to) OVER w AS prev_to, row_number() OVER w AS n,
         sum(CAST(is_current AS INTEGER)) OVER (PARTITION BY company_id) AS currents,
         max(valid_from) OVER (PARTITION BY company_id) AS latest
  FROM company_history WINDOW w AS (PARTITION BY company_id ORDER BY valid_from))
SELECT company_id, 'no_current' AS rule, valid_from FROM v WHERE currents = 0 AND valid_from = latest
UNION ALL SELECT company_id, 'many_current', valid_from FROM v WHERE currents > 1 AND valid_from = latest
UNION ALL SELECT company_id, 'flag', valid_from FROM v
  WHERE (is_current AND valid_to IS NOT NULL) OR (NOT is_current AND valid_to IS NULL)
UNION ALL SELECT company_id, 'bad_interval', valid_from FROM v WHERE valid_to IS NOT NULL AND valid_to <= valid_from
UNION ALL SELECT company_id, 'overlap', valid_from FROM v WHERE n > 1 AND (prev_to IS NULL OR valid_from < prev_to)
UNION ALL SELECT company_id, 'gap', valid_from FROM v
  WHERE n > 1 AND prev_to IS NOT NULL AND epoch_us(valid_from) - epoch_us(prev_to) > 60000000"""

SIZE_CODE_TRANSITIONS_SQL = """
SELECT from_code, to_code, count(*) AS transitions, count(DISTINCT company_id) AS companies FROM (
  SELECT company_id, lag(size_code) OVER w AS from_code, size_code AS to_code, row_number() OVER w AS n
  FROM company_history WINDOW w AS (PARTITION BY company_id ORDER BY valid_from)) t
WHERE n > 1 AND from_code IS DISTINCT FROM to_code GROUP BY from_code, to_code"""

COMPANY_LIFECYCLE_SQL = """
SELECT company_id, min(valid_from) AS first_seen, max(valid_from) AS last_change, count(*) AS versions,
       bool_or(coalesce(is_current, false)) AS is_open, max(valid_to) AS last_closed
FROM company_history GROUP BY company_id"""

HISTORY_REPAIR_SQL = """
SELECT * EXCLUDE (valid_to, is_current), lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM company_history WINDOW w AS (PARTITION BY company_id ORDER BY valid_from)"""

RELEASE_ROLLBACK_SQL = """
SELECT * REPLACE (CASE WHEN valid_to < TIMESTAMPTZ '2025-05-01 00:00:00+00' THEN valid_to END AS valid_to,
                  is_current OR coalesce(valid_to >= TIMESTAMPTZ '2025-05-01 00:00:00+00', false) AS is_current)
FROM company_history WHERE valid_from < TIMESTAMPTZ '2025-05-01 00:00:00+00'"""

MONTHLY_REGISTRY_STOCK_SQL = """
WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', lo) + INTERVAL 1 MONTH, date_trunc('month', hi) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS instant
  FROM (SELECT min(valid_from) AS lo, greatest(max(valid_from), max(valid_to)) AS hi FROM company_history) r),
held AS (
  SELECT instant, company_id, max_by({'size_code': size_code, 'share_capital': share_capital}, valid_from) AS v
  FROM company_history JOIN months ON valid_from <= instant AND (valid_to IS NULL OR instant < valid_to) GROUP BY instant, company_id)
SELECT CAST(instant AS DATE) AS month, v.size_code AS size_code, count(*) AS companies,
       CAST(sum(v.share_capital) AS DECIMAL(28, 2)) AS total_capital
FROM held GROUP BY instant, v.size_code"""
