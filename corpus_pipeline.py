"""Prepare the documents table for training: drop poor texts, repeats and leaked test items, then pack the rest.

Every stage reads the Parquet table that the stage before it wrote, so a lost executor never costs more than
the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import contamination, near_duplicates, packing, quality_rules, repeated_runs
from lakehold.llm.common import saved
from lakehold.llm.jobs import tokenizer_file
from lakehold.runtime import new_workspace, read_source


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    rules = quality_rules.fit_quality_rules(docs, read_source(spark, sf_dir, "labels"))
    return quality_rules.judged(docs, rules).where("kept").select("row.*")


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those that consisted of nothing else are dropped."""
    found = repeated_runs.delete_repeated_runs(docs)
    left = found.where(F.col("removed_runs").isNull() | F.col("text").rlike(r"[^ \t-\r]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates.near_duplicates(docs)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaked = contamination.contaminated(docs, read_source(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", duplicates),
    ("benchmark decontamination", benchmark),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = new_workspace(spark, "corpus")
    docs = read_source(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"{work}/{k}")
    return docs
