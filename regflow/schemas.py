"""Column layouts of the registry's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Delivered fields of a company file, in file order.
COMPANY_FIELDS = ["company_id", "legal_name", "legal_nature", "officer_role", "share_capital", "size_code"]

# Delivered fields of a partner file, in file order.
PARTNER_FIELDS = ["company_id", "partner_type", "partner_name", "document", "role_code"]

# Attributes whose change opens a new company version.
TRACKED = ["legal_name", "legal_nature", "officer_role", "share_capital", "size_code"]

# Lineage columns stamped on every raw row.
LINEAGE = ["period", "source_file", "source_version", "ingested_at"]

COMPANY_ROW_COLUMNS = ["period", "source_file", *COMPANY_FIELDS, "source_version", "ingested_at"]
PARTNER_ROW_COLUMNS = ["period", "source_file", *PARTNER_FIELDS, "source_version", "ingested_at"]

CLEAN_COMPANY_COLUMNS = COMPANY_FIELDS
CLEAN_PARTNER_COLUMNS = [*PARTNER_FIELDS, "is_foreign"]
HISTORY_COLUMNS = [*COMPANY_FIELDS, "row_hash", "valid_from", "valid_to", "is_current"]
SUMMARY_COLUMNS = ["company_id", "partner_count", "has_foreign_partner", "is_target"]


def text_schema(fields: list[str]) -> T.StructType:
    """All-string schema of a delimited file, positional and never inferred."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


COMPANY_ROW_SCHEMA = T.StructType(
    [T.StructField("period", T.StringType()), T.StructField("source_file", T.StringType())]
    + text_schema(COMPANY_FIELDS).fields
    + [T.StructField("source_version", T.DateType()), T.StructField("ingested_at", T.TimestampType())])

PARTNER_ROW_SCHEMA = T.StructType(
    [T.StructField("period", T.StringType()), T.StructField("source_file", T.StringType())]
    + text_schema(PARTNER_FIELDS).fields
    + [T.StructField("source_version", T.DateType()), T.StructField("ingested_at", T.TimestampType())])

HISTORY_SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("legal_name", T.StringType()),
    T.StructField("legal_nature", T.IntegerType()),
    T.StructField("officer_role", T.IntegerType()),
    T.StructField("share_capital", T.DecimalType(18, 2)),
    T.StructField("size_code", T.StringType()),
    T.StructField("row_hash", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
