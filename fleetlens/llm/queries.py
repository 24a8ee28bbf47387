"""Queries over a folder of tables, one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import (
    alignment,
    decontamination,
    divergence,
    language,
    packing,
    page_text,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    web_archive,
)
from fleetlens.llm.storage import shared_folder


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return divergence.judged(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a classifier fitted on three quarters of them."""
    docs = _table(spark, tables, "documents")
    return language.language_report(docs, language.fit(language.training_part(docs)))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extracted(_table(spark, tables, "pages"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it comes back from a web archive written for the purpose."""
    pages = _table(spark, tables, "pages")
    shards = web_archive.write_archive(pages, shared_folder(spark, "archive"))
    return web_archive.read_captures(shards, pages).drop("payload")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    return repeats.kept_report(_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document."""
    docs = _table(spark, tables, "documents")
    return secret_scan.secret_report(docs, secret_scan.fit_on(docs))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.token_report(_table(spark, tables, "documents"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.passage_report(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal size."""
    return sharding.size_law_report(_table(spark, tables, "documents"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.alignment_report(_table(spark, tables, "documents"))
