"""Validation rules, quarantine and deterministic deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regflow.functions.columns import has_numeric_key, has_valid_key


def company_rules(key: str = "company_id", name: str = "legal_name") -> dict[str, Column]:
    """Validation rules of company rows, in report order: each maps a rule name to its
    passing predicate."""
    return {"key": has_valid_key(key), "name": F.col(name).isNotNull()}


def partner_rules(key: str = "company_id") -> dict[str, Column]:
    """Validation rules of partner rows."""
    return {"key": has_valid_key(key)}


def valid_keys(df: DataFrame, key: str = "company_id") -> DataFrame:
    """Rows whose key is present and exactly eight characters long, unchanged."""
    return df.filter(has_valid_key(key))


def valid_keys_numeric(df: DataFrame, key: str = "company_id") -> DataFrame:
    """Rows whose key is exactly eight ASCII digits, unchanged."""
    return df.filter(has_numeric_key(key))


def required_fields(df: DataFrame, columns: Sequence[str] = ("legal_name",)) -> DataFrame:
    """Rows where every named column is present; empty or blank text counts as present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def failed_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of failed rules, in rule order; a NULL predicate fails."""
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules.items()]))


def split_valid(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, rejected rows with ``failed_rules``). Both come from one scan each;
    their counts add up to the input's."""
    tagged = df.withColumn("failed_rules", failed_rules(rules))
    passing = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = tagged.filter(F.size("failed_rules") > 0)
    return passing, rejected


def quarantine(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Rows failing at least one rule, unchanged, with the names of the rules they fail."""
    return split_valid(df, rules or company_rules())[1]


def _sort_key(cols: Sequence[Column | str], descending: Sequence[bool] | None = None) -> list[Column]:
    out = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        desc = bool(descending and descending[i])
        out.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    return out


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               descending: Sequence[bool] | None = None) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (NULLs last).

    NULL keys form one group each. Spark plans this as a per-partition top-1
    (WindowGroupLimit) before the shuffle, so repeats are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*_sort_key(order, descending))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def first_with_copies(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key, the first by ``order`` (ascending, NULLs last), plus ``copies`` =
    input rows of the key.

    Both come from one aggregation, which combines map-side: the minimum of a struct
    that puts each sort column behind its NULL flag.
    """
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = F.min(F.struct(*parts)).alias("_best")
    agg = df.groupBy(*keys).agg(best, F.count(F.lit(1)).alias("copies"))
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order], "copies")
