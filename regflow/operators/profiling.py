"""Data-quality profiles of raw releases: rejected rows, column statistics, late files
and repeats. All are grouped aggregations that combine map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.operators.quality import failed_rules


def rejected_counts(rows: DataFrame, rules: dict[str, Column], entity: str) -> DataFrame:
    """Failing rows per (entity, period, rule); a row failing two rules counts twice."""
    return (rows.select("period", F.explode(failed_rules(rules)).alias("rule"))
            .groupBy("period", "rule").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(entity).alias("entity"), "period", "rule", "rows"))


def column_profile(rows: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per period and text column: rows, NULLs, distinct non-NULL values and the
    shortest and longest value in characters."""
    long = rows.unpivot(["period"], list(columns), "column_name", "value")
    return long.groupBy("period", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    ).select(F.lit(table).alias("table_name"), "period", "column_name", "rows", "nulls",
             "distinct_values", "min_length", "max_length")


def late_files(rows: DataFrame, entity: str) -> DataFrame:
    """Files loaded after a later release had already been loaded, with their rows,
    distinct keys and keys also present in other files of the same release."""
    files = rows.groupBy("period", "source_file").agg(
        F.min("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("rows"))
    # One row per release (a handful), so a window over all of them is tiny: for each
    # release, the earliest first load among the releases after it.
    from pyspark.sql import Window
    firsts = rows.groupBy("period").agg(F.min("ingested_at").alias("_first"))
    after = Window.orderBy(F.col("period").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = firsts.select("period", F.min("_first").over(after).alias("_later_first"))
    late = (files.join(bounds, "period").filter(F.col("ingested_at") > F.col("_later_first"))
            .select("period", "source_file", "ingested_at", "rows"))
    keys = rows.filter(F.col("company_id").isNotNull()).select("period", "source_file", "company_id").distinct()
    spread = keys.groupBy("period", "company_id").agg(F.count(F.lit(1)).alias("_files"))
    per_file = keys.join(spread, ["period", "company_id"]).groupBy("period", "source_file").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("_files") > 1).alias("overlapping_keys"))
    return late.join(per_file, ["period", "source_file"], "left").select(
        F.lit(entity).alias("entity"), "period", "source_file", "ingested_at", "rows",
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce("overlapping_keys", F.lit(0)).cast("bigint").alias("overlapping_keys"))


def duplicate_profile(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per period: rows, distinct rows over ``fields`` (NULLs equal), repeated rows and
    keys with two or more distinct rows."""
    distinct = rows.groupBy("period", *fields).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.filter(F.col(fields[0]).isNotNull()).groupBy("period", fields[0]).agg(
        F.count(F.lit(1)).alias("_variants"))
    conflicts = per_key.groupBy("period").agg(F.count_if(F.col("_variants") > 1).alias("conflicting_keys"))
    totals = distinct.groupBy("period").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return totals.join(conflicts, "period", "left").select(
        "period", F.col("rows").cast("bigint").alias("rows"), "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.coalesce("conflicting_keys", F.lit(0)).cast("bigint").alias("conflicting_keys"))


def _uniform(seed: int, cols: list, j) -> Column:
    """A seeded pseudo-random number in (0, 1) from a hash of the row and ``j``."""
    h = F.xxhash64(F.lit(seed), *cols, j)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def stratified_sample(rows: DataFrame, strata: Sequence[str], n: int, seed: int,
                      columns: Sequence[str]) -> DataFrame:
    """Up to ``n`` rows per stratum, uniformly at random without replacement.

    Every row, exact repeats included, gets an independent seeded random key and each
    stratum keeps its ``n`` smallest keys. Repeats are first counted (map-side), and a
    row repeated ``m`` times gets only the ``min(m, n)`` smallest of its ``m`` keys,
    drawn directly from their order statistics: ``1 - U(k) = prod_{j<k} V_j^(1/(m-j))``.
    So a group of copies holding a large share of the rows costs at most ``n`` rows, and
    each task keeps only its own best ``n`` per stratum before the shuffle (a partial
    top-n). The same seed gives the same sample on any partitioning.
    """
    from pyspark.sql import Window
    keys = [*strata, *[c for c in columns if c not in strata]]
    copies = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    row_cols = [F.col(c) for c in keys]
    take = F.least(F.col("_m"), F.lit(n)).cast("int")
    steps = F.transform(F.sequence(F.lit(0), take - 1),
                        lambda j: F.log(_uniform(seed, row_cols, j)) / (F.col("_m") - j))
    order = F.transform(F.sequence(F.lit(1), take),
                        lambda k: 1 - F.exp(F.aggregate(F.slice(steps, 1, k), F.lit(0.0), lambda a, x: a + x)))
    ranked = copies.select(*keys, F.posexplode(order).alias("_copy", "_order"))
    w = Window.partitionBy(*strata).orderBy("_order", *keys, "_copy")
    return (ranked.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
            .drop("_rank", "_order", "_copy"))


def column_drift(old: DataFrame, new: DataFrame, entity: str, columns: Sequence[str]) -> DataFrame:
    """Per delivered text column, how the values of release ``new`` differ from those of ``old``.

    ``unseen_rows`` are new rows with a value that the column never had. ``distance`` is half the sum, over all values and
    NULL, of the difference between their shares of the rows: 0 for equal shares, 1 for no common value, NULL where
    a release has no rows. Both releases are counted in one pass over (column, value), which combines before the shuffle.
    """
    both = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    none = old.sparkSession.createDataFrame([(0, 0, c, None) for c in columns], "_old int, _new int, column_name string, value string")
    values = both.unpivot(["_old", "_new"], list(columns), "column_name", "value").unionByName(none).groupBy(
        "column_name", "value").agg(F.sum("_old").alias("o"), F.sum("_new").alias("n"))
    # Shares are compared as whole numbers, o * new rows against n * old rows, so that equal ones differ by exactly 0.
    n_old, n_new = (F.lit(df.count()).cast("decimal(15,0)") for df in (old, new))
    apart = F.abs(F.col("o").cast("decimal(15,0)") * n_new - F.col("n").cast("decimal(15,0)") * n_old)
    missing = F.col("value").isNull()
    return values.groupBy("column_name").agg(
        F.sum("o").alias("old_rows"), F.sum("n").alias("new_rows"),
        F.sum(F.when(missing, F.col("o")).otherwise(0)).alias("old_nulls"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("new_nulls"),
        F.sum(F.when(~missing & (F.col("o") == 0), F.col("n")).otherwise(0)).alias("unseen_rows"),
        F.sum(apart).cast("double").alias("_apart")).select(
        F.lit(entity).alias("entity"), "column_name", "old_rows", "new_rows", "old_nulls", "new_nulls", "unseen_rows",
        F.try_divide("_apart", 2 * F.col("old_rows").cast("double") * F.col("new_rows")).alias("distance"))
