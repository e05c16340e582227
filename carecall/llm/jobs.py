"""Jobs over a folder of tables: each reads what it needs and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecall.llm import (
    exact_copies, filter_audit, line_copies, mixing, near_text, near_vectors, page_text, repeats, source_divergence, token_files, toxicity, word_bpe,
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by three quarters or more."""
    return near_text.near_duplicates(spark, _documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mixing.mix_shares(spark, _documents(spark, folder))


def token_file_checksums(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as compressed token files, and describe what they read back as."""
    return token_files.token_checksums(spark, _documents(spark, folder), _tokenizer("byte_bpe_50k.json", tokenizers))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.page_texts(spark, spark.read.parquet(f"{folder}/pages.parquet"))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_copies.exact_copies(spark, _documents(spark, folder))


def word_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's word tokens and of the text they decode to."""
    return word_bpe.word_token_digests(_documents(spark, folder), _tokenizer("word_bpe_49k.json", tokenizers))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, with the labelled documents that speak for it."""
    docs = _documents(spark, folder)
    index = toxicity.build_index(spark, docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"), "evidence",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere too."""
    return repeats.repeat_digests(spark, _documents(spark, folder))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.near_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long lines that stand in five documents or more."""
    return line_copies.line_digests(spark, _documents(spark, folder))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every order, for each language."""
    return filter_audit.filter_audit(spark, _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence.source_divergence(spark, _documents(spark, folder))
