"""Prepare a corpus for training: drop bad, repeated and leaked text, then pack what is left.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of the tables; all but the last return
documents again. ``run`` applies them, and keeps each step's result as Parquet
in the session's shared folder, so that a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.llm.decontamination import contaminated_documents
from loanworks.llm.jaccard_join import jaccard_components
from loanworks.llm.line_dedup import remove_boilerplate
from loanworks.llm.packing import pack
from loanworks.llm.quality import fit_quality, keep_good
from loanworks.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules and are no anomalies."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many sites share; their first document keeps them."""
    kept = remove_boilerplate(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    later = jaccard_components(spark, docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    leaks = contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, with the tokenizer file in TOKENIZER_DIR."""
    return pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = work_dir(spark, "corpus")
    for name, stage in STAGES:
        done = stage(spark, docs, folder)
        done.write.parquet(f"{base}/{name}")
        docs = spark.read.schema(done.schema).parquet(f"{base}/{name}")
    return docs
