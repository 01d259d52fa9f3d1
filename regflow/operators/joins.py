"""Joins that keep a frequent key from landing in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks that share the rows of one key value.
SALTS = 8


def salted_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread: Column,
                how: str = "inner", salts: int = SALTS) -> DataFrame:
    """``rows`` joined with ``lookup`` on ``keys``, each key's rows spread over ``salts`` tasks.

    ``lookup`` holds one narrow row per key and is repeated ``salts`` times; a row of
    ``rows`` picks its copy by ``spread``, a column that differs between the rows of a
    key (and is the same when a lost task runs again). NULL keys match nothing, as in
    any join; ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    salt = F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int")
    copies = lookup.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(salts)])))
    return rows.withColumn("_salt", salt).join(copies, [*keys, "_salt"], how).drop("_salt")
