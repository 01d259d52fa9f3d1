"""From raw documents to packed training sequences.

Each stage takes what the one before kept. ``run`` writes every stage's result to the shared
checkpoint folder, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.llm.lines import dedup_lines
from regflow.llm.mixing import apply_rates, label_domains, mix
from regflow.llm.packing import default_tokenizer, pack, token_pieces
from regflow.llm.quality import keep_ordinary
from regflow.llm.simhash import drop_near_duplicates
from regflow.session import stored
from regflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are neither too short, nor repetitive, nor outliers of their language and source."""
    return keep_ordinary(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those of which nothing is left go."""
    cut = dedup_lines(docs)
    whole = (F.size("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    n_chars = F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.filter(whole).withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the target weights of their domains ask for."""
    return apply_rates(docs, mix(docs, label_domains(read_table(spark, base_dir, "labels"))))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document's pieces, with their places in training sequences."""
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near duplicates", near_duplicates),
          ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table under ``base_dir``: the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
