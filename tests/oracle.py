"""Comparison of a Spark result with the result of reference SQL run by DuckDB over
the same Parquet tables, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("company_history", "company_rows", "partner_rows", "landing_archives")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        cols.append(c.alias(f.name))
    names = df.columns
    rows = df.select(*cols).collect()
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = Counter()
    for r in rows:
        out[tuple(("ts", r[n]) if n in ts and r[n] is not None else _norm(r[n]) for n in names)] += 1
    return names, out


def duck_rows(sql: str, base_dir: str, names: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    got = [d[0] for d in cur.description]
    idx = [got.index(n) for n in names]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in cur.fetchall())


def assert_same(df: DataFrame, sql: str, base_dir: str) -> None:
    names, mine = spark_rows(df)
    theirs = duck_rows(sql, base_dir, names)
    if mine != theirs:
        extra = list((mine - theirs).items())[:5]
        missing = list((theirs - mine).items())[:5]
        raise AssertionError(f"{sum(mine.values())} rows vs {sum(theirs.values())} expected; "
                             f"unexpected {extra}; missing {missing}")
