"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velozone.llm import decontamination, packing, quality, repeats, simhash
from velozone.session import new_run_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rule and the rules learned from the quality labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    labelled = quality.text_statistics(docs.join(labels, "doc_id", "left_semi"))
    rules = quality.learn_rules(labelled.where(~quality.fails_base()), labels)
    return quality.text_statistics(docs).where(~quality.fails_base() & quality.passes_rules(rules)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most three bits."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with no word left go."""
    left = repeats.remove_repeats(docs, own_space=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    left = left.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))).withColumn("text", text)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return left.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a substantial part of the benchmark."""
    found = decontamination.benchmark_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.where(~decontamination.is_contaminated()).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents as pieces of sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
