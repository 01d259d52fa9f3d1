"""Line deduplication over windows of consecutive lines.

A single repeated line is often chance; three in a row are a copied passage. Every run of
three lines is hashed, windows that occur more than once anywhere are found by one grouped
count, and each occurrence after the first marks its lines. Overlapping windows merge
into the passages that go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.common import row_key
from regflow.operators.joins import salted_join
from regflow.session import stored
from regflow.sources.tables import read_table

WIDTH = 3
#: White space that doesn't make a line a line.
BLANK = r"^[\x20\x09-\x0D]*$"


def line_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows (doc_id, _key, at, window): hashes and positions of each ``width`` consecutive lines.

    Lines without a word neither count nor part their neighbours.
    """
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("i"), x.alias("x")))
    hashed = F.transform(F.filter(lines, lambda e: ~e.x.rlike(BLANK)),
                         lambda e: F.struct(e.i.alias("i"), F.xxhash64(e.x).alias("h")))
    found = docs.select("doc_id", row_key().alias("_key"), hashed.alias("_l")).filter(F.size("_l") >= width)
    starts = F.sequence(F.lit(0), F.size("_l") - width)
    windows = F.transform(starts, lambda s: F.slice("_l", s + 1, width))
    return found.select("doc_id", "_key", F.explode(windows).alias("_w")).select(
        "doc_id", "_key", F.col("_w.i").alias("at"), F.col("_w.h").alias("window"))


def repeated_lines(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, _key, removed): positions of the lines in later occurrences of a window.

    Occurrences are ordered by doc_id (NULL first), then text hash, then position.
    """
    windows = stored(line_windows(docs, width), "line-windows")
    place = F.struct("doc_id", "_key", "at")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(
        "first != last").select("window", "first")
    later = salted_join(windows, first, ["window"], F.struct("_key", "at")).filter(~place.eqNullSafe(F.col("first")))
    covered = later.select("doc_id", "_key", F.explode("at").alias("line")).distinct()
    return covered.groupBy("doc_id", "_key").agg(F.sort_array(F.collect_list("line")).alias("removed"))


def dedup_lines(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the positions cut in ``removed_lines``.

    Needs ``doc_id`` and ``text``; the other columns stay (an older ``removed_lines`` is
    replaced). Of every line that goes, an equal one stays in an earlier place. A text of fewer than
    ``width`` lines with words stays as it is, as does NULL; one that only repeats others
    becomes empty. Rows with the same id and text count as one document and fare alike.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    docs = docs.select(names)
    cut = repeated_lines(docs.select("doc_id", "text"), width)
    whole = docs.select(F.struct(*names).alias("doc"), row_key().alias("_key"))
    joined = whole.join(cut.hint("shuffle_hash"), (whole._key == cut._key)
                        & F.col("doc.doc_id").eqNullSafe(cut.doc_id), "left")
    lines = F.split("doc.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in names],
                         F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of three lines or more that earlier ones hold."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")
