"""How far the sources of a language differ in the terms they use.

Counts by source and term form a matrix with many zeros. It is cut into tasks by sources and terms; each task halves
rows and columns again and again, as a tree over quadrants. Two sources are compared by walking their quadrants
together: where both hold only zeros, all terms there add the same known difference, so only the number of terms
counts; the quadrants that hold something are walked down to their cells.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.llm.common import batches, text_bytes
from regflow.session import stored
from regflow.sources.tables import read_table

#: Documents of a language that a term must occur in.
LEAST_DOCS = 30
#: Added to every count, and what probabilities are multiplied by.
PRIOR = 5
UNIT = 1_000_000_000
#: Terms reported for each source.
TOP = 50
#: Sources and terms that meet in a task, about.
SOURCES = 128
TERMS = 4096
#: Rows and columns of the smallest quadrants.
LEAF = 8
#: Counts that a worker gathers before it passes them on.
GATHERED = 400_000

#: Terms are runs of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
LETTERS = bytes(b | 0x20 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0x20 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, ``n`` occurrences and ``docs`` documents; each group also has a row with an empty term."""
    import pyarrow as pa

    def count(stream):
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on():
            for (lang, source), (n, docs) in groups.items():
                n[b""] = docs[b""] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()),
                     pa.array(list(n), pa.binary()).cast(pa.string()), pa.array(list(n.values()), pa.int64()),
                     pa.array([docs[t] for t in n], pa.int64())], names=["lang", "source", "term", "n", "docs"])
            groups.clear()

        for batch in batches(stream):
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.translate(LETTERS).split()
                n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in groups.values()) > GATHERED:
                yield from passed_on()
        yield from passed_on()

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    parts = docs.select(*named, text_bytes().alias("text")).mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def pair_distances(p: np.ndarray, filled: np.ndarray, empty: np.ndarray) -> np.ndarray:
    """Sum of absolute differences between every two rows of ``p``, exact.

    ``filled`` marks the cells with a count; in all others row i holds ``empty[i]``.
    """
    rows, columns = p.shape
    if not p.size:
        return np.zeros((rows, rows), np.int64)
    order = np.argsort(-filled.sum(0), kind="stable")  # zeros lie together
    up = np.argsort(-filled.sum(1), kind="stable")
    high = max(LEAF, 1 << int(max(rows, columns) - 1).bit_length())
    wide = -(-columns // LEAF) * LEAF, -(-rows // LEAF) * LEAF
    cells, marks = np.zeros((wide[1], wide[0]), np.int64), np.zeros((wide[1], wide[0]), bool)
    cells[:rows, :columns], marks[:rows, :columns] = p[np.ix_(up, order)], filled[np.ix_(up, order)]
    levels = {LEAF: marks.reshape(wide[1] // LEAF, LEAF, wide[0] // LEAF, LEAF).any((1, 3))}
    side = LEAF
    while side < high:
        below = levels[side]
        below = np.pad(below, [(0, n % 2) for n in below.shape])
        levels[side := 2 * side] = below.reshape(below.shape[0] // 2, 2, below.shape[1] // 2, 2).any((1, 3))

    total = np.zeros((wide[1], wide[1]), np.int64)
    zeros = np.zeros_like(total)
    leaves = total.reshape(wide[1] // LEAF, LEAF, -1, LEAF)
    a = b = c = np.zeros(1, np.int64)  # quadrants (a, c) and (b, c) are walked together
    while len(a):
        none = ~(levels[side][a, c] | levels[side][b, c])
        both = np.zeros([levels[side].shape[0]] * 2, np.int64)
        np.add.at(both, (a[none], b[none]), np.minimum(columns, (c[none] + 1) * side) - c[none] * side)
        zeros += np.repeat(np.repeat(both, side, 0), side, 1)[:wide[1], :wide[1]]
        a, b, c = a[~none], b[~none], c[~none]
        if side == LEAF:
            break
        side //= 2
        shape = levels[side].shape
        a, b, c = (np.concatenate([2 * x + (i >> bit & 1) for i in range(8)]) for bit, x in enumerate((a, b, c)))
        inside = (a <= b) & (b < shape[0]) & (c < shape[1])
        a, b, c = a[inside], b[inside], c[inside]
    blocks = cells.reshape(wide[1] // LEAF, LEAF, -1, LEAF).swapaxes(1, 2)
    for at in range(0, len(a), 8192):
        i, j, k = a[at:at + 8192], b[at:at + 8192], c[at:at + 8192]
        np.add.at(leaves.swapaxes(1, 2), (i, j), np.abs(blocks[i, k][:, :, None] - blocks[j, k][:, None]).sum(3))
    total, zeros = total[:rows, :rows], zeros[:rows, :rows]
    # Columns that only fill up the last quadrants hold zeros in every row and add nothing.
    total = total + zeros * np.abs(empty[up][:, None] - empty[up])
    total = np.triu(total) + np.triu(total, 1).T
    out = np.empty_like(total)
    out[np.ix_(up, up)] = total
    return out


def _compared(table, top: int):
    """Distances of the sources in a task over its terms, and each source's ``top`` terms in excess of the language."""
    import pyarrow as pa
    import pyarrow.compute as pc

    lang, row_block, column_block = (table.column(c)[0].as_py() for c in ("lang", "a", "b"))
    source, block, term, p = (table.column(c).to_pylist() for c in ("source", "block", "term", "p"))
    heads = sorted((block[i], source[i], p[i]) for i in range(len(p)) if term[i] is None and source[i] is not None)
    place = {name: i for i, (_, name, _) in enumerate(heads)}
    terms = {t: i for i, t in enumerate(sorted({t for t in term if t is not None}, key=str.encode))}
    empty = np.array([h[2] for h in heads], np.int64)
    cells, filled = np.repeat(empty[:, None], len(terms), 1), np.zeros((len(heads), len(terms)), bool)
    whole = np.full(len(terms), np.iinfo(np.int64).max)
    for s, t, x in zip(source, term, p):
        if t is not None and s is None:
            whole[terms[t]] = x
        elif t is not None:
            cells[place[s], terms[t]], filled[place[s], terms[t]] = x, True
    distance = pair_distances(cells, filled, empty)
    distance += ((pc.max(table.column("width")).as_py() or 0) - len(terms)) * np.abs(empty[:, None] - empty)  # terms of other sources only
    own = np.array([h[0] for h in heads])
    met = (own[:, None] == row_block) & (own == column_block)
    i, j = np.nonzero((met | met.T) & ~np.eye(len(heads), dtype=bool))
    names, words = np.array([h[1] for h in heads], object), np.array(list(terms), object)
    rows, columns, more = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], cells - whole
    for r in range(len(heads)):
        over = np.flatnonzero(filled[r] & (more[r] > 0)) if whole.size and row_block == column_block else []
        best = np.array(over, np.int64)[np.argsort(-more[r, over], kind="stable")[:top]] if len(over) else np.zeros(0, np.int64)
        rows.append(np.full(len(best), r))
        columns.append(best)
    r, c = np.concatenate(rows), np.concatenate(columns)
    part = ["pair"] * len(i) + ["term"] * len(r)
    return pa.table([pa.array([lang] * len(part), pa.string()), pa.array([*names[i], *names[r]], pa.string()), pa.array(part, pa.string()),
                     pa.array([*names[j], *words[c]], pa.string()), pa.array(np.concatenate([distance[i, j], more[r, c]]), pa.int64())],
                    names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """lang, source, part, item, value, rank: what sets each source of a language apart.

    Part ``pair`` has the distance to every other source of the language: absolute differences of term
    probabilities (in billionths, ``PRIOR`` added to every count), summed over the terms that at least ``least_docs``
    of its documents hold. Part ``term`` has the ``top`` terms that the source uses more than its language does.
    Needs columns text, lang and source; NULL counts as an empty text or name. A source without terms
    takes part; a language without common terms has distances of 0.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(terms.filter(F.col("docs") >= least_docs).drop("docs"), "common-terms")
    groups = counts.filter("term = ''").select("lang", "source")
    cells = stored(counts.join(terms.select("lang", "term"), ["lang", "term"]).select("lang", "source", "term", "n"), "source-terms")

    most = terms.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = 1 + (groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0) // SOURCES
    strip = F.pmod(F.xxhash64("term"), F.lit(1 + most // TERMS)).cast("int").alias("strip")
    block = F.pmod(F.xxhash64("source"), F.lit(blocks)).cast("int").alias("block")
    size = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("total"))

    def chance(n, total, v):
        wide = f"cast({n} + {PRIOR} as decimal(20, 0)) * {UNIT}"
        return F.expr(f"coalesce(1 + ({wide}) div nullif(cast({total} as decimal(20, 0)) + {PRIOR} * {v}, 0), 0)").cast("long").alias("p")

    # What every group gives a term: its own count, or none.
    totals = groups.join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        size.select("lang", "v"), "lang", "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("v", F.lit(0)).alias("v"))
    widths = terms.groupBy("lang", strip).agg(F.count(F.lit(1)).alias("width"))
    heads = totals.join(widths, "lang", "left").select(
        "lang", "source", block, F.coalesce("strip", F.lit(0)).alias("strip"), F.lit(None).cast("string").alias("term"),
        chance("0", "total", "v"), F.coalesce("width", F.lit(0)).alias("width"))
    held = cells.join(totals, ["lang", "source"]).select("lang", "source", block, strip, "term", chance("n", "total", "v"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = heads.unionByName(held, allowMissingColumns=True).withColumn("other", other).select(
        "*", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).drop("other")
    whole = terms.join(size, "lang").select("lang", strip, "term", chance("n", "total", "v")).withColumn("a", other).withColumn("b", F.col("a"))
    tasks = met.unionByName(whole, allowMissingColumns=True)
    found = tasks.groupBy("lang", "a", "b", "strip").applyInArrow(
        lambda t: _compared(t, top), "lang string, source string, part string, item string, value long")
    found = stored(found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")), "divergences")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    pairs, best = (found.filter(F.col("part") == part).withColumn("rank", rank) for part in ("pair", "term"))
    return pairs.unionByName(best.filter(F.col("rank") <= top))


def audited_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What sets the sources of all documents apart, by language."""
    return source_divergence(read_table(spark, base_dir, "documents").select("text", "lang", "source"))
