"""From raw documents to packed training sequences, in stages that each write their result.

A stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage before it kept. All but
the last return the columns of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.llm import quality_classifier, secret_scan
from fanlens.llm.compression_rules import quality_rules
from fanlens.llm.jaccard_join import similar_groups
from fanlens.llm.jobs import quality_model
from fanlens.llm.packing import pack_documents
from fanlens.session import run_dir

#: Documents that score lower are more likely poor than good.
LEAST_SCORE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, does not reject."""
    model = quality_model(spark, data_dir)
    return docs.withColumn("quality score", quality_classifier.score(F.col("text"), model)).where(
        F.col("quality score") >= LEAST_SCORE).drop("quality score")


def keep_regular(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the word rules and compress as prose does. Those without text go."""
    return docs.withColumn("quality rules", quality_rules(F.col("text"))).where("`quality rules`.kept").drop("quality rules")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near copies the document with the smallest id. Near copies share 80 % or more
    of their five-word shingles. Rows that repeat an id stay or go together."""
    groups = similar_groups(docs, run_dir(spark, "keep_distinct"), size=5, percent=80)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced."""
    return docs.withColumn("text", secret_scan.redact(F.col("text"))).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), run_dir(spark, "pack"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("n-gram Jaccard join", keep_distinct),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written, so a failure repeats one stage only."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
