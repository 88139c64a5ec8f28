"""The corpus operators applied to the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm import (
    decontaminate, exact_copies, language, licences, line_copies, manifest, mixing, near_copies, passages, quality, tokens, url_filter,
    vector_codes,
)
from demandflow.llm.tables import held_back, read_table


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for its text."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words the training mix takes from it, and when."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language; a fifth of the labels is held out."""
    return language.identify_language(read_table(spark, data_dir, "documents"), held_back(F.col("doc_id"), 5, 0))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score; a quarter of the labels is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality.score_quality(docs, labels, held_back(F.col("doc_id"), 4, 2))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the verdict on its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def scan_documents_for_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence phrases it holds."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold test items, with the item and the alignment score."""
    return decontaminate.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere too."""
    return passages.remove_passages(read_table(spark, data_dir, "documents"))


def find_near_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that repeat an earlier line but for one word, or one character if short."""
    return line_copies.near_copied_lines(read_table(spark, data_dir, "documents"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector with its code, its error, its label's error and the digest of the codebooks."""
    compressed = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_codes.error_by_label(compressed.codes).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(compressed.fingerprint()).alias("codebooks_sha256")
    )


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in the dataset's hash tree, checked against texts of which a third were lower-cased since."""
    text = F.col("text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return manifest.audit(read_table(spark, data_dir, "documents"), F.when(changed, F.translate(text, upper, upper.lower())).otherwise(text))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text that they decode to."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = tokens.decode_tokens(tokens.encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
