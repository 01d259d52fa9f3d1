"""Type-2 company history on plain files: current and point-in-time reads, change
detection and snapshot application.

A history has one row per version with ``valid_from``/``valid_to`` as the half-open
interval ``[valid_from, valid_to)`` and ``is_current`` marking the open version.
Applying a snapshot never rewrites closed versions: they are filtered out before the
only shuffle (a full outer join of current versions with the snapshot) and unioned back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.columns import fingerprint
from regflow.schemas import CLEAN_COMPANY_COLUMNS, HISTORY_COLUMNS, TRACKED

KEY = "company_id"


def _ts(value: dt.datetime | str | Column) -> Column:
    """A timestamp literal. Aware datetimes are exact instants; naive ones follow
    PySpark's convention of the Python process's local time; text is parsed by Spark."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def with_fingerprint(snapshot: DataFrame) -> DataFrame:
    """The snapshot with ``row_hash``: equal exactly when the tracked attributes are."""
    return snapshot.withColumn("row_hash", fingerprint(TRACKED, null_safe=True))


def current_versions(history: DataFrame) -> DataFrame:
    """Only the open version of each company."""
    return history.filter(F.col("is_current") == F.lit(True))


def as_of(history: DataFrame, at: dt.datetime | str | Column) -> DataFrame:
    """Versions valid at instant ``at``: ``valid_from <= at < valid_to`` (open end)."""
    t = _ts(at)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def initial_history(snapshot: DataFrame, effective_at: dt.datetime | str | Column) -> DataFrame:
    """A history started from a first clean snapshot: every company opens at
    ``effective_at``, open-ended and current."""
    return with_fingerprint(snapshot).select(
        *CLEAN_COMPANY_COLUMNS, "row_hash",
        _ts(effective_at).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"))


def _differs(a: str, b: str) -> Column:
    """Null-safe inequality of the tracked attributes of two aliased sides."""
    cond = F.lit(False)
    for c in TRACKED:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def changed_keys(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Companies whose current version differs from their snapshot row in any tracked
    attribute (NULL equal to NULL, amounts by value), with the names of those attributes."""
    cur = current_versions(history).alias("h")
    snap = snapshot.alias("s")
    joined = cur.join(snap, F.col(f"h.{KEY}") == F.col(f"s.{KEY}"), "inner")
    names = F.array_compact(F.array(*[
        F.when(~F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in TRACKED]))
    return joined.select(F.col(f"h.{KEY}").alias(KEY), F.col("h.valid_from"), names.alias("changed")) \
        .filter(F.size("changed") > 0)


def keys_without_current(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot rows whose company has no current version (new, or all closed)."""
    return snapshot.join(current_versions(history).select(KEY), KEY, "left_anti")


def classify(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Status of every company with a current version or a snapshot row: 'unchanged',
    'changed', 'absent', 'reopened' (only closed versions stored) or 'new'.

    The stored side is reduced to one row per key before the join (a map-side combined
    aggregate), so the join never sees more than one row per key on either side.
    """
    stored = history.groupBy(KEY).agg(
        F.max(F.col("is_current").cast("int")).alias("_has_current"),
        F.max_by(F.struct(*TRACKED), F.col("is_current").cast("int")).alias("_cur"))
    s = snapshot.select(KEY, F.struct(*TRACKED).alias("_new"))
    j = stored.join(s, KEY, "full_outer")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(f"_cur.{c}").eqNullSafe(F.col(f"_new.{c}"))
    status = (F.when(F.col("_new").isNull(), F.when(F.col("_has_current") == 1, "absent"))
              .when(F.col("_has_current").isNull(), "new")
              .when(F.col("_has_current") == 0, "reopened")
              .when(same, "unchanged")
              .otherwise("changed"))
    return j.select(KEY, status.alias("status")).filter(F.col("status").isNotNull())


def closed_versions(history: DataFrame, snapshot: DataFrame,
                    effective_at: dt.datetime | str | Column) -> DataFrame:
    """Current versions of changed companies, closed at ``effective_at``."""
    both = current_versions(history).alias("h").join(snapshot.alias("s"), F.col(f"h.{KEY}") == F.col(f"s.{KEY}"))
    return both.filter(_differs("h", "s")).select("h.*").withColumns(
        {"valid_to": _ts(effective_at), "is_current": F.lit(False)}).select(*HISTORY_COLUMNS)


def opened_versions(history: DataFrame, snapshot: DataFrame,
                    effective_at: dt.datetime | str | Column) -> DataFrame:
    """New current versions for snapshot companies that changed or have no current one."""
    cur = current_versions(history).alias("h")
    snap = snapshot.alias("s")
    j = snap.join(cur, F.col(f"s.{KEY}") == F.col(f"h.{KEY}"), "left_outer")
    opens = j.filter(F.col(f"h.{KEY}").isNull() | _differs("h", "s")).select("s.*")
    return initial_history(opens, effective_at)


def advance(current: DataFrame, snapshot: DataFrame, effective_at: dt.datetime | str | Column) -> DataFrame:
    """Current versions after one clean snapshot, plus the versions it closes.

    ``current`` holds only open versions. They are full-outer-joined with the
    fingerprinted snapshot on the company key (the only shuffle); each joined row emits
    the kept version, or the closed version plus the new one, through one ``inline`` of
    an array of structs. The job fails when ``effective_at`` is not after the start of a
    version it closes.
    """
    t = _ts(effective_at)
    cur = current.select(F.col(KEY), F.struct(*HISTORY_COLUMNS).alias("h"))
    snap = with_fingerprint(snapshot).select(F.col(KEY), F.struct(*CLEAN_COMPANY_COLUMNS, "row_hash").alias("s"))
    j = cur.join(snap, KEY, "full_outer")

    has_h, has_s = F.col("h").isNotNull(), F.col("s").isNotNull()
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | ~F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}"))
    change = has_h & has_s & differs

    def version(src: str, valid_from: Column, valid_to: Column, current_flag: Column) -> Column:
        return F.struct(*[F.col(f"{src}.{c}").alias(c) for c in CLEAN_COMPANY_COLUMNS],
                        F.col(f"{src}.row_hash").alias("row_hash"),
                        valid_from.alias("valid_from"), valid_to.cast("timestamp").alias("valid_to"),
                        current_flag.alias("is_current"))

    kept = version("h", F.col("h.valid_from"), F.col("h.valid_to"), F.col("h.is_current"))
    closing = version("h", F.col("h.valid_from"),
                      F.when(t > F.col("h.valid_from"), t).otherwise(
                          F.raise_error(F.concat(F.lit("effective_at is not after valid_from of "),
                                                 F.col(KEY))).cast("timestamp")),
                      F.lit(False))
    opened = version("s", t, F.lit(None), F.lit(True))
    first = F.when(change, closing).when(has_h, kept)
    second = F.when(~has_h | change, opened)
    return j.select(F.inline(F.filter(F.array(first, second), lambda x: x.isNotNull()))).select(*HISTORY_COLUMNS)


def closed_part(history: DataFrame) -> DataFrame:
    """Versions that are not open (a NULL flag counts as closed)."""
    return history.filter(~F.coalesce(F.col("is_current"), F.lit(False)))


def apply_snapshot(history: DataFrame, snapshot: DataFrame,
                   effective_at: dt.datetime | str | Column) -> DataFrame:
    """The whole history after applying one clean snapshot at ``effective_at``.

    Closed versions pass through untouched and never enter the shuffle; current
    versions advance as in :func:`advance`. Replaying a snapshot is a no-op.
    """
    moved = advance(current_versions(history), snapshot, effective_at)
    return moved.unionByName(closed_part(history).select(*HISTORY_COLUMNS))


def repair(history: DataFrame) -> DataFrame:
    """Every version once, ending where the company's next one starts; the last one is open and current.

    Only the order of the starts counts, not the stored ends and flags. So repairing twice equals repairing once.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(KEY).orderBy("valid_from")
    once = history.withColumn("_before", F.lag("valid_from").over(w)).filter(
        ~F.col("_before").eqNullSafe(F.col("valid_from"))).drop("_before")
    ends = once.withColumn("valid_to", F.lead("valid_from").over(w))
    return ends.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def roll_back(history: DataFrame, since: dt.datetime | str | Column) -> DataFrame:
    """The history as it stood before ``since``: later versions are gone, and those that ended since then are open again.

    Gaps and ends from before stay as stored. Rolling back twice equals rolling back once.
    """
    t = _ts(since)
    reopened = F.coalesce(F.col("valid_to") >= t, F.lit(False))
    return history.filter(F.col("valid_from") < t).dropDuplicates([KEY, "valid_from"]).withColumns({
        "valid_to": F.when(~reopened, F.col("valid_to")),
        "is_current": reopened | F.col("is_current")}).select(*HISTORY_COLUMNS)


def attribute_changes(history: DataFrame) -> DataFrame:
    """One row per tracked attribute that differs between consecutive versions of a
    company (ordered by ``valid_from``), with old and new values as text."""
    from pyspark.sql import Window
    w = Window.partitionBy(KEY).orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in TRACKED}
    texts = []
    for c in TRACKED:
        texts.append(F.struct(F.lit(c).alias("attribute"), prev[c].cast("string").alias("old_value"),
                              F.col(c).cast("string").alias("new_value"),
                              (~prev[c].eqNullSafe(F.col(c))).alias("_diff")))
    with_prev = history.select(KEY, "valid_from", F.row_number().over(w).alias("_n"),
                               F.array(*texts).alias("_attrs"))
    return (with_prev.filter("_n > 1").select(KEY, F.col("valid_from").alias("changed_at"),
                                              F.inline("_attrs"))
            .filter("_diff").drop("_diff"))


def integrity_violations(history: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Violations of the history rules, one row each: 'no_current', 'many_current',
    'flag', 'bad_interval', 'overlap' and 'gap'."""
    from pyspark.sql import Window
    w = Window.partitionBy(KEY).orderBy("valid_from")
    wk = Window.partitionBy(KEY)
    prev_to = F.lag("valid_to").over(w)
    n = F.row_number().over(w)
    currents = F.sum(F.col("is_current").cast("int")).over(wk)
    latest = F.max("valid_from").over(wk)
    rules = [
        F.when((currents == 0) & (F.col("valid_from") == latest), F.lit("no_current")),
        F.when((currents > 1) & (F.col("valid_from") == latest), F.lit("many_current")),
        F.when((F.col("is_current") & F.col("valid_to").isNotNull())
               | (~F.col("is_current") & F.col("valid_to").isNull()), F.lit("flag")),
        F.when(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")), F.lit("bad_interval")),
        F.when((n > 1) & (prev_to.isNull() | (F.col("valid_from") < prev_to)), F.lit("overlap")),
        F.when((n > 1) & prev_to.isNotNull()
               & (F.unix_micros(F.col("valid_from")) - F.unix_micros(prev_to) > gap_seconds * 1_000_000),
               F.lit("gap")),
    ]
    tagged = history.select(KEY, "valid_from", F.array_compact(F.array(*rules)).alias("_rules"))
    return tagged.select(KEY, F.explode("_rules").alias("rule"), "valid_from")


def size_code_transitions(history: DataFrame) -> DataFrame:
    """Counts of moves between size codes across consecutive versions."""
    from pyspark.sql import Window
    w = Window.partitionBy(KEY).orderBy("valid_from")
    moves = history.select(KEY, F.lag("size_code").over(w).alias("from_code"),
                           F.col("size_code").alias("to_code"), F.row_number().over(w).alias("_n"))
    moves = moves.filter((F.col("_n") > 1) & ~F.col("from_code").eqNullSafe(F.col("to_code")))
    return moves.groupBy("from_code", "to_code").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(KEY).alias("companies"))


def lifecycle(history: DataFrame) -> DataFrame:
    """Per company: first version start, latest version start (its last change), number
    of versions, whether one is open, and when the last closed version ended. One grouped
    pass that combines map-side."""
    return history.groupBy(KEY).agg(
        F.min("valid_from").alias("first_seen"),
        F.max("valid_from").alias("last_change"),
        F.count(F.lit(1)).alias("versions"),
        F.bool_or(F.coalesce(F.col("is_current"), F.lit(False))).alias("is_open"),
        F.max("valid_to").alias("last_closed"))
