"""Analytical jobs: data-quality reports, sketches, partner networks, near-duplicate
names and partner entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators import cleaning, graph, ownership, partnerships, profiling, quality, resolution, similarity, sketches
from regflow.operators import history as H
from regflow.plans import landing
from regflow.plans.cleaning import MASK_EXPR_SQL, clean_partners_sql
from regflow.schemas import COMPANY_FIELDS, PARTNER_FIELDS
from regflow.session import work_dir
from regflow.sources import tables

PARTNER_PERIOD = "2025-09"
LANDED_PERIOD = "2025-10"


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw rows per entity, release and validation rule."""
    c = profiling.rejected_counts(tables.company_rows(spark, base_dir), quality.company_rules(), "company")
    p = profiling.rejected_counts(tables.partner_rows(spark, base_dir), quality.partner_rules(), "partner")
    return c.unionByName(p)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, release and delivered column: rows, NULLs, distinct values and lengths."""
    c = profiling.column_profile(tables.company_rows(spark, base_dir), "company_rows", COMPANY_FIELDS)
    p = profiling.column_profile(tables.partner_rows(spark, base_dir), "partner_rows", PARTNER_FIELDS)
    return c.unionByName(p)


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw files loaded after a later release had been loaded, and their overlap with their own release."""
    c = profiling.late_files(tables.company_rows(spark, base_dir), "company")
    p = profiling.late_files(tables.partner_rows(spark, base_dir), "partner")
    return c.unionByName(p)


def duplicate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeats and conflicting keys per raw company release."""
    return profiling.duplicate_profile(tables.company_rows(spark, base_dir), COMPANY_FIELDS)


def rejected_row_sample(spark: SparkSession, base_dir: str, n: int = 20, seed: int = 7) -> DataFrame:
    """Up to ``n`` rejected company rows per (period, rule), drawn at random by seed."""
    rejected = quality.quarantine(tables.company_rows(spark, base_dir), quality.company_rules())
    per_rule = rejected.select("period", F.explode("failed_rules").alias("rule"), "source_file",
                               "company_id", "legal_name", *[c for c in COMPANY_FIELDS[2:]],
                               "source_version", "ingested_at")
    cols = ["source_file", "company_id", "legal_name", *COMPANY_FIELDS[2:], "source_version", "ingested_at"]
    sample = profiling.stratified_sample(per_rule, ["period", "rule"], n, seed, cols)
    return sample.select("period", "rule", "source_file", "company_id", "legal_name")


def approx_distinct_partners(spark: SparkSession, base_dir: str, period: str = PARTNER_PERIOD) -> DataFrame:
    """Distinct clean (name, document) partners per company of a release, counted by fingerprint."""
    typed = cleaning.type_partners(tables.partner_rows(spark, base_dir, period))
    return sketches.approx_distinct(typed, "company_id", ["partner_name", "document"])


def approx_capital_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share-capital count and 50th, 90th and 99th percentiles per size code of current versions."""
    cur = H.current_versions(tables.company_history(spark, base_dir))
    return sketches.approx_quantiles(cur, "size_code", "share_capital")


def heavy_hitter_keys(spark: SparkSession, base_dir: str, phi: float = 0.001) -> DataFrame:
    """Company keys holding at least ``phi`` of the partner rows, to expose skew before joins."""
    return sketches.heavy_hitters(tables.partner_rows(spark, base_dir), "company_id", phi)


def near_duplicate_names(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current companies whose legal names have shingle similarity of at least ``threshold``."""
    cur = H.current_versions(tables.company_history(spark, base_dir))
    return similarity.similar_pairs(cur, "company_id", "legal_name", threshold,
                                    work=work_dir(spark, "names"))


def _clean_partners(spark: SparkSession, base_dir: str, period: str = PARTNER_PERIOD) -> DataFrame:
    return cleaning.clean_partners(tables.partner_rows(spark, base_dir, period))


def partner_positions(spark: SparkSession, base_dir: str, min_companies: int = 2) -> DataFrame:
    """Partner identities holding positions in at least ``min_companies`` companies."""
    return graph.positions(_clean_partners(spark, base_dir), min_companies)


def company_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies grouped by the connected components of shared partner identities."""
    return graph.connected_groups(_clean_partners(spark, base_dir))


def ownership_levels(spark: SparkSession, base_dir: str, period: str = PARTNER_PERIOD) -> DataFrame:
    """Per company with corporate owners: their number, and its nearest ultimate owner with the steps up to it."""
    return ownership.ownership_levels(tables.partner_rows(spark, base_dir, period))


def foreign_reach(spark: SparkSession, base_dir: str, period: str = PARTNER_PERIOD) -> DataFrame:
    """Companies without a foreign partner that belong to a foreign-held one through other companies, and how far up it is."""
    return ownership.foreign_reach(tables.partner_rows(spark, base_dir, period))


def partner_history(spark: SparkSession, base_dir: str, period: str = LANDED_PERIOD, masking: bool = True) -> DataFrame:
    """Who was a partner of which company from when to when, over all stored releases and the landed one."""
    landed = landing.landed_rows(spark, base_dir, period)["partner"]
    return partnerships.partner_history(tables.partner_rows(spark, base_dir).unionByName(landed), masking)


def release_drift(spark: SparkSession, base_dir: str, old: str = "2025-09", new: str = LANDED_PERIOD) -> DataFrame:
    """How each delivered column of the landed release differs from the last loaded one, to notice a broken feed before it is applied."""
    landed = landing.landed_rows(spark, base_dir, new)
    c = profiling.column_drift(tables.company_rows(spark, base_dir, old), landed["company"], "company", COMPANY_FIELDS)
    p = profiling.column_drift(tables.partner_rows(spark, base_dir, old), landed["partner"], "partner", PARTNER_FIELDS)
    return c.unionByName(p)


def partner_churn(spark: SparkSession, base_dir: str, old: str = "2025-08", new: str = "2025-09") -> DataFrame:
    """Per company, partner identities added, removed and kept between two releases."""
    return graph.churn(_clean_partners(spark, base_dir, old), _clean_partners(spark, base_dir, new))


def partner_entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid partner row of every release with the entity it resolves to."""
    return resolution.resolve(tables.partner_rows(spark, base_dir))


def partner_entity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per resolved partner entity: its rows, the companies and the releases it appears in."""
    return resolution.entity_summary(partner_entity_resolution(spark, base_dir))


# Reference SQL (DuckDB dialect) of the jobs above with exact results, over views named
# after the tables.

_P08, _P09 = clean_partners_sql("2025-08"), clean_partners_sql(PARTNER_PERIOD)

QUARANTINE_REPORT_SQL = """
SELECT 'company' AS entity, period, rule, count(*) AS rows FROM (
  SELECT period, 'key' AS rule FROM company_rows WHERE company_id IS NULL OR length(company_id) <> 8
  UNION ALL SELECT period, 'name' FROM company_rows WHERE legal_name IS NULL) c GROUP BY period, rule
UNION ALL
SELECT 'partner', period, 'key', count(*) FROM partner_rows
WHERE company_id IS NULL OR length(company_id) <> 8 GROUP BY period"""


def _profile_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, period, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values,
  CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length
FROM {table} GROUP BY period""" for c in columns)


COLUMN_PROFILE_SQL = _profile_sql("company_rows", COMPANY_FIELDS) + " UNION ALL " + _profile_sql(
    "partner_rows", PARTNER_FIELDS)


def _late_sql(table: str, entity: str) -> str:
    return f"""
SELECT '{entity}' AS entity, f.period, f.source_file, f.ingested_at, f.rows,
  (SELECT count(DISTINCT company_id) FROM {table} r WHERE r.period = f.period AND r.source_file = f.source_file) AS keys,
  (SELECT count(DISTINCT company_id) FROM {table} r WHERE r.period = f.period AND r.source_file = f.source_file
     AND company_id IN (SELECT company_id FROM {table} o WHERE o.period = f.period AND o.source_file <> f.source_file)
  ) AS overlapping_keys
FROM (SELECT period, source_file, min(ingested_at) AS ingested_at, count(*) AS rows FROM {table}
      GROUP BY period, source_file) f
WHERE EXISTS (SELECT 1 FROM (SELECT period, min(ingested_at) AS first FROM {table} GROUP BY period) p
              WHERE p.period > f.period AND f.ingested_at > p.first)"""


LATE_ROWS_REPORT_SQL = _late_sql("company_rows", "company") + " UNION ALL " + _late_sql("partner_rows", "partner")

DUPLICATE_PROFILE_SQL = """
SELECT period, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT company_id, legal_name, legal_nature, officer_role, share_capital, size_code
                         FROM company_rows r WHERE r.period = c.period) d) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT company_id, legal_name, legal_nature, officer_role,
                         share_capital, size_code FROM company_rows r WHERE r.period = c.period) d) AS repeated_rows,
  (SELECT count(*) FROM (SELECT company_id FROM (SELECT DISTINCT company_id, legal_name, legal_nature, officer_role,
                         share_capital, size_code FROM company_rows r WHERE r.period = c.period) d
                         WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1) k) AS conflicting_keys
FROM company_rows c GROUP BY period"""

HEAVY_HITTER_KEYS_SQL = """
SELECT company_id, CAST(count(*) AS DOUBLE) AS approx_rows,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM partner_rows WHERE company_id IS NOT NULL) AS share
FROM partner_rows WHERE company_id IS NOT NULL GROUP BY company_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM partner_rows WHERE company_id IS NOT NULL)"""

PARTNER_POSITIONS_SQL = f"""
SELECT partner_name, document, count(DISTINCT company_id) AS companies, bool_or(is_foreign) AS is_foreign
FROM ({_P09}) p WHERE document IS NOT NULL GROUP BY partner_name, document
HAVING count(DISTINCT company_id) >= 2"""

PARTNER_CHURN_SQL = f"""
SELECT company_id, count(*) FILTER (WHERE n AND NOT o) AS added, count(*) FILTER (WHERE o AND NOT n) AS removed,
       count(*) FILTER (WHERE o AND n) AS kept
FROM (SELECT company_id, partner_type, partner_name, document, bool_or(side = 'old') AS o, bool_or(side = 'new') AS n
      FROM (SELECT *, 'old' AS side FROM ({_P08}) a UNION ALL SELECT *, 'new' FROM ({_P09}) b) u
      GROUP BY company_id, partner_type, partner_name, document) g
GROUP BY company_id HAVING count(*) FILTER (WHERE n AND NOT o) + count(*) FILTER (WHERE o AND NOT n) > 0"""

COMPANY_GROUPS_SQL = f"""
WITH RECURSIVE p AS (SELECT * FROM ({_P09}) x),
edges AS (SELECT DISTINCT a.company_id AS a, b.company_id AS b FROM p a JOIN p b
          ON a.partner_name = b.partner_name AND a.document = b.document AND a.company_id <> b.company_id),
reach(company_id, other) AS (
  SELECT DISTINCT company_id, company_id FROM p
  UNION SELECT r.company_id, e.b FROM reach r JOIN edges e ON r.other = e.a),
g AS (SELECT company_id, min(other) AS group_id FROM reach GROUP BY company_id)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""

_NAME_SQL = "coalesce(upper(trim(partner_name, ' ')), 'NAO INFORMADO')"
_RULE_SQL = """CASE WHEN regexp_matches(document, '^[0-9]{14}$') THEN 'corporate'
     WHEN regexp_matches(document, '^9+$') OR document = '***999999**' THEN 'foreign'
     WHEN regexp_matches(document, '^[0-9]{11}$') OR regexp_matches(document, '^[*][*][*][0-9]{6}[*][*]$')
       THEN 'person'
     ELSE 'unresolved' END"""

PARTNER_ENTITY_RESOLUTION_SQL = f"""
SELECT period, source_file, company_id, partner_type, partner_name, document,
  sha256(CASE match_rule WHEN 'corporate' THEN 'c|' || raw_document WHEN 'foreign' THEN 'f|' || partner_name
         WHEN 'person' THEN 'p|' || partner_name || '|' || document
         ELSE 'u|' || company_id || '|' || partner_name END) AS entity_id,
  match_rule
FROM (SELECT period, source_file, company_id,
        CASE WHEN regexp_matches(partner_type, '^ *([+-]?[0-9]+)(\\.[0-9]+)? *$')
             THEN TRY_CAST(regexp_extract(partner_type, '^ *([+-]?[0-9]+)(\\.[0-9]+)? *$', 1) AS INTEGER) END
          AS partner_type,
        {_NAME_SQL} AS partner_name, {MASK_EXPR_SQL} AS document, document AS raw_document,
        {_RULE_SQL} AS match_rule
      FROM partner_rows WHERE length(company_id) = 8) r"""

PARTNER_ENTITY_SUMMARY_SQL = f"""
SELECT entity_id, match_rule, count(*) AS rows, count(DISTINCT company_id) AS companies,
       count(DISTINCT period) AS periods
FROM ({PARTNER_ENTITY_RESOLUTION_SQL}) e GROUP BY entity_id, match_rule"""
