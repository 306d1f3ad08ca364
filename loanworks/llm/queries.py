"""Each operator over its whole table, by (SparkSession, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.llm.decontamination import contaminated_documents
from loanworks.llm.jaccard_join import jaccard_components
from loanworks.llm.line_dedup import remove_boilerplate
from loanworks.llm.packing import pack
from loanworks.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from loanworks.llm.personal_data import personal_data
from loanworks.llm.quality import fit_quality, judge_quality
from loanworks.llm.secret_scan import BASE_KINDS as SECRET_KINDS
from loanworks.llm.secret_scan import labelled_strings, secrets
from loanworks.llm.spans import of_kinds, written
from loanworks.llm.substring_dedup import remove_repeated_passages
from loanworks.llm.token_counts import END, document_token_counts, flat_token_files
from loanworks.llm.url_filter import Rule, judge_urls, page_outcomes
from loanworks.llm.web_archive import read_archives, write_archives
from loanworks.session import work_dir

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75% alike."""
    return jaccard_components(spark, _table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document has, as counts and a digest."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten sites or more have."""
    return remove_boilerplate(_table(spark, folder, "documents")).select("doc_id", "source", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by URL rules and host reputation."""
    pages = _table(spark, folder, "pages")
    outcomes = page_outcomes(pages, _table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judge_urls(pages, outcomes, URL_RULES)


def _span_report(marked: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """How many spans of each kind a document has, with a digest of them and the full list."""
    counts = [F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(written(of_kinds(kinds)).cast("binary"), 256).alias("base_sha256")
    return marked.select("doc_id", *counts, digest, written(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds email addresses, IP addresses, card and phone numbers and other personal data."""
    return _span_report(personal_data(_table(spark, folder, "documents")), PERSONAL_KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, tokens, keys and strings that look like them."""
    docs = _table(spark, folder, "documents")
    return _span_report(secrets(docs, labelled_strings(docs)), SECRET_KINDS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of each document, and whether it is worth keeping."""
    docs = _table(spark, folder, "documents")
    judged = judge_quality(docs, fit_quality(docs, _table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, counted in flat token files, with the tokenizer file in TOKENIZER_DIR."""
    files = flat_token_files(spark, _table(spark, folder, "documents"), _tokenizer())
    order = files.where("doc_ids is not null").selectExpr("file", "posexplode(doc_ids) as (document, doc_id)")
    return document_token_counts(spark, files.drop("doc_ids"), END).join(order, ["file", "document"]).select("doc_id", "n_tokens")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with the tokenizer file in TOKENIZER_DIR."""
    return pack(spark, _table(spark, folder, "documents"), _tokenizer())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a web archive holds it: written to packages, and read back by place."""
    packages = write_archives(spark, _table(spark, folder, "pages"), work_dir(spark, "archives"))
    return read_archives(spark, packages, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
