"""Partner entity resolution: which partner rows, across companies and releases, are
the same real person or company.

Rules, strongest first, decided per row from the delivered document and the
normalised name (no pairwise comparison, so no group is ever expanded into pairs):

* ``corporate``: a 14-digit corporate number identifies a company partner on its own.
* ``person``: an 11-digit person number, or its masked form, together with the
  normalised name. Masking keeps the last six digits, so a full number and its masked
  form under the same name resolve to one person, while two people sharing a masked
  form stay apart when their names differ.
* ``foreign``: a foreign marker (all nines, or its masked form) with the name.
* ``unresolved``: anything else (no usable document); the row is only matched to rows
  of the same company with the same name.

``entity_id`` is a SHA-256 of the rule's key, so it is stable across runs and reveals
no document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions import columns as C


def resolve(raw: DataFrame) -> DataFrame:
    """Raw partner rows with a valid key, each with ``entity_id`` and ``match_rule``."""
    doc = F.col("document")
    name = F.coalesce(C.normalize_text("partner_name"), F.lit(C.PARTNER_NAME_DEFAULT))
    masked = C.mask_document(doc)
    foreign = C.is_foreign_document(doc) | (doc == F.lit("***999999**"))
    person = doc.rlike(r"^[0-9]{11}\z") | doc.rlike(r"^\*\*\*[0-9]{6}\*\*\z")
    rule = (F.when(doc.rlike(r"^[0-9]{14}\z"), F.lit("corporate"))
            .when(foreign, F.lit("foreign"))
            .when(person, F.lit("person"))
            .otherwise(F.lit("unresolved")))
    key = (F.when(rule == "corporate", F.concat(F.lit("c|"), doc))
           .when(rule == "foreign", F.concat(F.lit("f|"), name))
           .when(rule == "person", F.concat(F.lit("p|"), name, F.lit("|"), masked))
           .otherwise(F.concat(F.lit("u|"), F.col("company_id"), F.lit("|"), name)))
    return raw.filter(C.has_valid_key("company_id")).select(
        "period", "source_file", "company_id",
        C.lenient_int("partner_type").alias("partner_type"),
        name.alias("partner_name"), masked.alias("document"),
        F.sha2(key, 256).alias("entity_id"), rule.alias("match_rule"))


def entity_summary(resolved: DataFrame) -> DataFrame:
    """Per resolved entity: rows, companies and releases it appears in."""
    return resolved.groupBy("entity_id", "match_rule").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("company_id").alias("companies"),
        F.count_distinct("period").alias("periods"))
