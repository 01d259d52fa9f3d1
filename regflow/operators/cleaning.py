"""Cleaning of raw company and partner rows into typed, deduplicated snapshots.

``by`` names extra columns (such as ``period``) that are carried through and join the
deduplication key, so several releases clean in one job without mixing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions import columns as C
from regflow.operators.quality import keep_first
from regflow.schemas import CLEAN_COMPANY_COLUMNS, CLEAN_PARTNER_COLUMNS, TRACKED

PARTNER_KEY = ["company_id", "partner_type", "partner_name", "document"]


def type_companies(raw: DataFrame, decimal_mark: str = ".", by: Sequence[str] = ()) -> DataFrame:
    """Validated and typed company rows, one per input row that passes the key and name
    rules (no deduplication)."""
    return raw.filter(C.has_valid_key("company_id") & F.col("legal_name").isNotNull()).select(
        *by,
        F.col("company_id"),
        C.normalize_text("legal_name").alias("legal_name"),
        C.lenient_int("legal_nature").alias("legal_nature"),
        C.lenient_int("officer_role").alias("officer_role"),
        C.parse_amount("share_capital", decimal_mark).alias("share_capital"),
        C.fill_default("size_code", C.SIZE_CODE_DEFAULT).alias("size_code"),
    )


def clean_companies(raw: DataFrame, decimal_mark: str = ".", by: Sequence[str] = ()) -> DataFrame:
    """One clean row per company: the typed row that sorts first by the tracked
    attributes, ascending, NULLs last, text by code point."""
    typed = type_companies(raw, decimal_mark, by)
    return keep_first(typed, [*by, "company_id"], TRACKED).select(*by, *CLEAN_COMPANY_COLUMNS)


def type_partners(raw: DataFrame, masking: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Validated, typed, masked and flagged partner rows (no deduplication). The foreign
    flag reads the delivered document, before masking."""
    doc = C.mask_document("document") if masking else F.col("document")
    return raw.filter(C.has_valid_key("company_id")).select(
        *by,
        F.col("company_id"),
        C.lenient_int("partner_type").alias("partner_type"),
        F.coalesce(C.normalize_text("partner_name"), F.lit(C.PARTNER_NAME_DEFAULT)).alias("partner_name"),
        doc.alias("document"),
        F.col("role_code"),
        C.is_foreign_document("document").alias("is_foreign"),
    )


def clean_partners(raw: DataFrame, masking: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """One row per (company, type, name, masked document), NULLs equal; the survivor is
    a foreign row first, then the smallest role code, NULL last.

    The shuffle is on all four key columns, so a company with a huge membership spreads
    over many tasks instead of landing in one.
    """
    typed = type_partners(raw, masking, by)
    return keep_first(typed, [*by, *PARTNER_KEY], ["is_foreign", "role_code"], [True, False]).select(
        *by, *CLEAN_PARTNER_COLUMNS)


def recover_companies(raw: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Clean rows of companies whose key only lost its leading zeros or gained outer spaces.

    Their keys are mended, then they are cleaned like the others. A key that a row delivered intact gives no row here.
    """
    digits = F.trim("company_id")
    lost = (F.length("company_id") != C.KEY_LENGTH) & digits.rlike(r"\A[0-9]{1,8}\z")
    mended = raw.filter(lost).withColumn("company_id", F.lpad(digits, C.KEY_LENGTH, "0"))
    intact = raw.filter(C.has_valid_key("company_id") & F.col("legal_name").isNotNull()).select(*by, "company_id")
    return clean_companies(mended, by=by).join(intact, [*by, "company_id"], "left_anti")


def mask_person_documents(raw: DataFrame) -> DataFrame:
    """Raw partner rows with people's documents masked for good. Corporate numbers, which link companies, and the foreign marker stay.

    Cleaning gives the same rows before and after, and masking again changes nothing.
    """
    kept = F.col("document").rlike(r"\A([0-9]{14}|9+)\z")
    return raw.withColumn("document", F.when(kept, F.col("document")).otherwise(C.mask_document("document")))
