"""Jobs that validate, type, normalise, mask and deduplicate raw releases.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the registry's stored
tables, plus its own parameters, and returns a DataFrame without running it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.functions import columns as C
from regflow.operators import cleaning, quality
from regflow.schemas import COMPANY_FIELDS, PARTNER_FIELDS, PARTNER_ROW_SCHEMA
from regflow.session import work_dir
from regflow.sinks import files as sinks
from regflow.sources import tables

DEFAULT_PERIOD = "2025-09"


def clean_companies(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One clean, typed row per company of a release."""
    return cleaning.clean_companies(tables.company_rows(spark, base_dir, period))


def clean_partners(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD,
                   masking: bool = True) -> DataFrame:
    """One clean and flagged row per partner identity of a release, its document masked unless
    ``masking`` is off."""
    return cleaning.clean_partners(tables.partner_rows(spark, base_dir, period), masking)


def dedup_by_key(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One deterministic raw row per company key (NULL is one key), with its copy count."""
    raw = tables.company_rows(spark, base_dir, period)
    return quality.first_with_copies(raw, ["company_id"], COMPANY_FIELDS[1:]).select(
        *COMPANY_FIELDS, "copies")


def dedup_composite(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One raw partner row per exact (company, type, name, document), with the smallest
    role code and the copy count."""
    raw = tables.partner_rows(spark, base_dir, period)
    keys = ["company_id", "partner_type", "partner_name", "document"]
    return raw.groupBy(*keys).agg(F.min("role_code").alias("role_code"),
                                  F.count(F.lit(1)).alias("copies"))


def quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw company rows failing the key or name rule, unchanged and unmasked, with the
    failed rules: written to a quarantine table partitioned by period and read back."""
    path = os.path.join(out_dir or work_dir(spark, "quarantine"), "company_quarantine")
    rejected = quality.quarantine(tables.company_rows(spark, base_dir), quality.company_rules())
    store_rejected(rejected, tables.company_rows(spark, base_dir), path)
    return sinks.read_partitions(spark, path, rejected.schema)


def store_rejected(rejected: DataFrame, rows: DataFrame, path: str) -> None:
    """Replace the quarantined rows of every period in ``rows``, also of those that now have
    none; other periods stay as they are."""
    sinks.write_partitions(rejected, path)
    clean = rows.select("period").distinct().subtract(rejected.select("period"))
    sinks.empty_partitions(rejected, path, [r[0] for r in clean.filter("period is not null").collect()])


def split_for_cleaning(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine the rejected company rows under ``out_dir`` and return the passing
    rows, which go on to cleaning."""
    passing, rejected = quality.split_valid(rows, quality.company_rules())
    store_rejected(rejected, rows, os.path.join(out_dir, "company_quarantine"))
    return passing


QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("entity", "period", "rule", "source_file", *COMPANY_FIELDS, *PARTNER_FIELDS[1:])]
    + [T.StructField("source_version", T.DateType()), T.StructField("ingested_at", T.TimestampType())])


def quarantine_store(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Rejected company and partner rows of all releases, unmasked, once per rule they fail: stored in one table partitioned
    by period and rule, and read back. A rerun replaces the whole table, so no row stays that isn't rejected any more."""
    path = path or os.path.join(work_dir(spark, "quarantine"), "rejected_rows")
    rejected = [quality.quarantine(rows, rules).select(
        F.lit(entity).alias("entity"), F.explode("failed_rules").alias("rule"), *rows.columns)
        for entity, rows, rules in (("company", tables.company_rows(spark, base_dir), quality.company_rules()),
                                    ("partner", tables.partner_rows(spark, base_dir), quality.partner_rules()))]
    both = rejected[0].unionByName(rejected[1], allowMissingColumns=True).select(*QUARANTINE_SCHEMA.names)
    sinks.overwrite_snapshot(both, path, partition_by=["period", "rule"])
    return sinks.read_partitions(spark, path, QUARANTINE_SCHEMA)


def quarantine_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows of rejected companies whose key only lost its leading zeros or gained outer spaces, per release."""
    return cleaning.recover_companies(tables.company_rows(spark, base_dir))


def mask_superseded_releases(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The raw partner table with people's documents masked in every release but the latest.

    The superseded releases, and only those, are written masked to a new location. The stored table stays as it is, also when a
    run fails: delete its superseded releases once this table has taken its place, as until then they can be read unmasked.
    """
    path = path or os.path.join(work_dir(spark, "masked"), "partner_rows")
    raw = tables.partner_rows(spark, base_dir)
    latest = F.lit(raw.agg(F.max("period")).first()[0])
    sinks.overwrite_snapshot(cleaning.mask_person_documents(raw.filter(F.col("period") < latest)), path, partition_by=["period"])
    masked = sinks.read_partitions(spark, path, PARTNER_ROW_SCHEMA)
    return masked.unionByName(raw.filter(F.col("period") == latest))


def valid_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw partner rows whose company key is present and exactly eight characters."""
    return quality.valid_keys(tables.partner_rows(spark, base_dir))


def valid_keys_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw company rows whose key is exactly eight ASCII digits."""
    return quality.valid_keys_numeric(tables.company_rows(spark, base_dir))


def required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw company rows that have a legal name (blank names count as present)."""
    return quality.required_fields(tables.company_rows(spark, base_dir), ["legal_name"])


def _distinct_values(df: DataFrame, column: str, keep_null: bool) -> DataFrame:
    out = df.select(F.col(column).alias("raw")).distinct()
    return out if keep_null else out.filter(F.col("raw").isNotNull())


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct name text with its normalised form."""
    names = tables.company_rows(spark, base_dir).select(F.col("legal_name").alias("raw")).unionByName(
        tables.partner_rows(spark, base_dir).select(F.col("partner_name").alias("raw")))
    return _distinct_values(names, "raw", False).select("raw", C.normalize_text("raw").alias("normalized"))


def lenient_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct code text with its lenient integer value."""
    c = tables.company_rows(spark, base_dir)
    p = tables.partner_rows(spark, base_dir)
    codes = (c.select(F.col("legal_nature").alias("raw"))
             .unionByName(c.select(F.col("officer_role").alias("raw")))
             .unionByName(p.select(F.col("partner_type").alias("raw"))))
    return _distinct_values(codes, "raw", False).select("raw", C.lenient_int("raw").alias("value"))


def parse_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct share-capital text, NULL once, with its amount."""
    c = tables.company_rows(spark, base_dir)
    return _distinct_values(c, "share_capital", True).select("raw", C.parse_amount("raw").alias("amount"))


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct size code and partner name, NULL once, with its defaulted value."""
    sizes = _distinct_values(tables.company_rows(spark, base_dir), "size_code", True).select(
        F.lit("size_code").alias("field"), "raw",
        C.fill_default("raw", C.SIZE_CODE_DEFAULT).alias("value"))
    names = _distinct_values(tables.partner_rows(spark, base_dir), "partner_name", True).select(
        F.lit("partner_name").alias("field"), "raw",
        C.fill_default("raw", C.PARTNER_NAME_DEFAULT).alias("value"))
    return sizes.unionByName(names)


def mask_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct partner document, NULL once, with its display mask."""
    docs = _distinct_values(tables.partner_rows(spark, base_dir), "document", True)
    return docs.select("raw", C.mask_document("raw").alias("masked"))


def foreign_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct partner document, NULL once, with whether it marks a foreign partner."""
    docs = _distinct_values(tables.partner_rows(spark, base_dir), "document", True)
    return docs.select("raw", C.is_foreign_document("raw").alias("is_foreign"))


def encode_booleans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current flag of every version as a 0/1 integer."""
    h = tables.company_history(spark, base_dir)
    return h.select("company_id", "valid_from", C.encode_boolean("is_current").alias("is_current"))


def row_fingerprint(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """SHA-256 of each clean company's five attributes joined by '||', NULLs skipped."""
    clean = clean_companies(spark, base_dir, period)
    cols = ["legal_name", "legal_nature", "officer_role", C.amount_text("share_capital"), "size_code"]
    return clean.select("company_id", C.fingerprint(cols, null_safe=False).alias("row_hash"))


def load_counts(spark: SparkSession, base_dir: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Rows per entity and release: raw, valid and clean. Fails when an entity has no rows of
    one of ``periods``, by default every release that any entity has."""
    found = {entity: {r[0] for r in rows.select("period").distinct().collect()}
             for entity, rows in (("company", tables.company_rows(spark, base_dir)),
                                  ("partner", tables.partner_rows(spark, base_dir)))}
    expected = set(periods) if periods else set().union(*found.values())
    for entity, present in found.items():
        if not present or expected - present:
            raise ValueError(f"no {entity} rows to load for {sorted(map(str, expected - present)) or 'any release'}")
    out = []
    for entity, rows, rules, clean in (
            ("company", tables.company_rows(spark, base_dir), quality.company_rules(), cleaning.clean_companies),
            ("partner", tables.partner_rows(spark, base_dir), quality.partner_rules(), cleaning.clean_partners)):
        counts = rows.groupBy("period").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.size(quality.failed_rules(rules)) == 0).alias("valid_rows"))
        cleaned = clean(rows, by=["period"]).groupBy("period").agg(F.count(F.lit(1)).alias("clean_rows"))
        out.append(counts.join(cleaned, "period", "left").select(
            F.lit(entity).alias("entity"), "period", "raw_rows", "valid_rows",
            F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows")))
    return out[0].unionByName(out[1])


# Reference SQL (DuckDB dialect) of the jobs above, over views named after the tables.
# Each states what its job returns; tests compare the job with it.

_INT = r"'^ *([+-]?[0-9]+)(\.[0-9]+)? *$'"


def _lenient_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_INT}) THEN TRY_CAST(regexp_extract({c}, {_INT}, 1) AS INTEGER) END"


_AMOUNT_SQL = ("CASE WHEN regexp_matches(coalesce(share_capital, '0'), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
               "THEN TRY_CAST(coalesce(share_capital, '0') AS DECIMAL(18,2)) END")
MASK_EXPR_SQL = ("CASE WHEN document IS NULL THEN NULL WHEN starts_with(document, '***') THEN document "
             "WHEN length(document) <= 6 THEN '***' || document || '**' "
             "ELSE '***' || right(document, 6) || '**' END")

TYPED_COMPANIES_SQL = f"""
SELECT period, company_id, upper(trim(legal_name, ' ')) AS legal_name,
       {_lenient_sql('legal_nature')} AS legal_nature, {_lenient_sql('officer_role')} AS officer_role,
       {_AMOUNT_SQL} AS share_capital, coalesce(size_code, '99') AS size_code
FROM company_rows WHERE length(company_id) = 8 AND legal_name IS NOT NULL"""

CLEAN_COMPANIES_BY_PERIOD_SQL = f"""
SELECT period, company_id, legal_name, legal_nature, officer_role, share_capital, size_code FROM (
  SELECT *, row_number() OVER (PARTITION BY period, company_id ORDER BY legal_name ASC NULLS LAST,
         legal_nature ASC NULLS LAST, officer_role ASC NULLS LAST, share_capital ASC NULLS LAST,
         size_code ASC NULLS LAST) AS rn
  FROM ({TYPED_COMPANIES_SQL}) t) d WHERE rn = 1"""

TYPED_PARTNERS_SQL = f"""
SELECT period, company_id, {_lenient_sql('partner_type')} AS partner_type,
       coalesce(upper(trim(partner_name, ' ')), 'NAO INFORMADO') AS partner_name,
       {MASK_EXPR_SQL} AS document, role_code,
       coalesce(regexp_matches(document, '^9+$'), false) AS is_foreign
FROM partner_rows WHERE length(company_id) = 8"""

CLEAN_PARTNERS_BY_PERIOD_SQL = f"""
SELECT period, company_id, partner_type, partner_name, document, role_code, is_foreign FROM (
  SELECT *, row_number() OVER (PARTITION BY period, company_id, partner_type, partner_name, document
         ORDER BY is_foreign DESC, role_code ASC NULLS LAST) AS rn
  FROM ({TYPED_PARTNERS_SQL}) t) d WHERE rn = 1"""


def clean_companies_sql(period: str) -> str:
    """Reference SQL of the clean companies of one release."""
    return (f"SELECT company_id, legal_name, legal_nature, officer_role, share_capital, size_code "
            f"FROM ({CLEAN_COMPANIES_BY_PERIOD_SQL}) c WHERE period = '{period}'")


def clean_partners_sql(period: str) -> str:
    """Reference SQL of the clean partners of one release."""
    return (f"SELECT company_id, partner_type, partner_name, document, role_code, is_foreign "
            f"FROM ({CLEAN_PARTNERS_BY_PERIOD_SQL}) p WHERE period = '{period}'")


CLEAN_COMPANIES_SQL = clean_companies_sql(DEFAULT_PERIOD)
CLEAN_PARTNERS_SQL = clean_partners_sql(DEFAULT_PERIOD)

DEDUP_BY_KEY_SQL = """
SELECT company_id, legal_name, legal_nature, officer_role, share_capital, size_code, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY company_id) AS copies,
         row_number() OVER (PARTITION BY company_id ORDER BY legal_name ASC NULLS LAST,
           legal_nature ASC NULLS LAST, officer_role ASC NULLS LAST, share_capital ASC NULLS LAST,
           size_code ASC NULLS LAST) AS rn
  FROM company_rows WHERE period = '2025-09') d WHERE rn = 1"""

DEDUP_COMPOSITE_SQL = """
SELECT company_id, partner_type, partner_name, document, min(role_code) AS role_code, count(*) AS copies
FROM partner_rows WHERE period = '2025-09'
GROUP BY company_id, partner_type, partner_name, document"""

QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, list_filter([CASE WHEN company_id IS NULL OR length(company_id) <> 8 THEN 'key' END,
                         CASE WHEN legal_name IS NULL THEN 'name' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM company_rows) q WHERE len(failed_rules) > 0"""

VALID_KEYS_SQL = "SELECT * FROM partner_rows WHERE length(company_id) = 8"
VALID_KEYS_NUMERIC_SQL = "SELECT * FROM company_rows WHERE regexp_matches(company_id, '^[0-9]{8}$')"
REQUIRED_FIELDS_SQL = "SELECT * FROM company_rows WHERE legal_name IS NOT NULL"

NORMALIZE_TEXT_SQL = """
SELECT raw, upper(trim(raw, ' ')) AS normalized FROM (
  SELECT legal_name AS raw FROM company_rows UNION SELECT partner_name FROM partner_rows) n
WHERE raw IS NOT NULL"""

LENIENT_INT_SQL = f"""
SELECT raw, {_lenient_sql('raw')} AS value FROM (
  SELECT legal_nature AS raw FROM company_rows UNION SELECT officer_role FROM company_rows
  UNION SELECT partner_type FROM partner_rows) c WHERE raw IS NOT NULL"""

PARSE_AMOUNT_SQL = f"""
SELECT share_capital AS raw, {_AMOUNT_SQL} AS amount FROM (SELECT DISTINCT share_capital FROM company_rows) a"""

FILL_DEFAULTS_SQL = """
SELECT 'size_code' AS field, size_code AS raw, coalesce(size_code, '99') AS value
FROM (SELECT DISTINCT size_code FROM company_rows) s
UNION ALL
SELECT 'partner_name', partner_name, coalesce(partner_name, 'NAO INFORMADO')
FROM (SELECT DISTINCT partner_name FROM partner_rows) p"""

MASK_DOCUMENT_SQL = f"SELECT document AS raw, {MASK_EXPR_SQL} AS masked FROM (SELECT DISTINCT document FROM partner_rows) d"

FOREIGN_FLAG_SQL = """
SELECT document AS raw, coalesce(regexp_matches(document, '^9+$'), false) AS is_foreign
FROM (SELECT DISTINCT document FROM partner_rows) d"""

ENCODE_BOOLEANS_SQL = """
SELECT company_id, valid_from, coalesce(CAST(is_current AS INTEGER), 0) AS is_current FROM company_history"""

ROW_FINGERPRINT_SQL = f"""
SELECT company_id, sha256(concat_ws('||', legal_name, CAST(legal_nature AS VARCHAR), CAST(officer_role AS VARCHAR),
                                    CAST(share_capital AS VARCHAR), size_code)) AS row_hash
FROM ({CLEAN_COMPANIES_SQL}) c"""

LOAD_COUNTS_SQL = f"""
SELECT 'company' AS entity, r.period, r.raw_rows, r.valid_rows, coalesce(c.clean_rows, 0) AS clean_rows
FROM (SELECT period, count(*) AS raw_rows,
             count(*) FILTER (WHERE length(company_id) = 8 AND legal_name IS NOT NULL) AS valid_rows
      FROM company_rows GROUP BY period) r
LEFT JOIN (SELECT period, count(*) AS clean_rows FROM ({CLEAN_COMPANIES_BY_PERIOD_SQL}) x GROUP BY period) c
  USING (period)
UNION ALL
SELECT 'partner', r.period, r.raw_rows, r.valid_rows, coalesce(c.clean_rows, 0)
FROM (SELECT period, count(*) AS raw_rows, count(*) FILTER (WHERE length(company_id) = 8) AS valid_rows
      FROM partner_rows GROUP BY period) r
LEFT JOIN (SELECT period, count(*) AS clean_rows FROM ({CLEAN_PARTNERS_BY_PERIOD_SQL}) x GROUP BY period) c
  USING (period)"""


def _rejected_sql(table: str, entity: str, rule: str, fails: str, missing: str) -> str:
    return f"SELECT '{entity}' AS entity, '{rule}' AS rule, *, {missing} FROM {table} WHERE {fails}"


_NO_PARTNER = "NULL AS partner_type, NULL AS partner_name, NULL AS document, NULL AS role_code"
_NO_COMPANY = "NULL AS legal_name, NULL AS legal_nature, NULL AS officer_role, NULL AS share_capital, NULL AS size_code"
_BAD_KEY = "company_id IS NULL OR length(company_id) != 8"
QUARANTINE_STORE_SQL = " UNION ALL BY NAME ".join([
    _rejected_sql("company_rows", "company", "key", _BAD_KEY, _NO_PARTNER),
    _rejected_sql("company_rows", "company", "name", "legal_name IS NULL", _NO_PARTNER),
    _rejected_sql("partner_rows", "partner", "key", _BAD_KEY, _NO_COMPANY)])

_MENDED_SQL = """(
  SELECT * REPLACE (lpad(trim(company_id, ' '), 8, '0') AS company_id) FROM company_rows
  WHERE length(company_id) != 8 AND regexp_full_match(trim(company_id, ' '), '[0-9]{1,8}')) company_rows"""
QUARANTINE_RECOVERY_SQL = f"""
SELECT period, company_id, legal_name, legal_nature, officer_role, share_capital, size_code
FROM ({CLEAN_COMPANIES_BY_PERIOD_SQL.replace("FROM company_rows", "FROM " + _MENDED_SQL)}) m
ANTI JOIN ({CLEAN_COMPANIES_BY_PERIOD_SQL}) c USING (period, company_id)"""


MASK_SUPERSEDED_RELEASES_SQL = f"""
SELECT * REPLACE (CASE WHEN period = (SELECT max(period) FROM partner_rows) OR regexp_full_match(document, '[0-9]{{14}}|9+') THEN document
                  ELSE {MASK_EXPR_SQL} END AS document) FROM partner_rows"""
