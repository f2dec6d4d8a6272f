"""The corpus operators applied to the ``documents`` table with production parameters.

Each function takes (spark, folder), reads the whole table and every whole
text, and returns one row per document unless its docstring says otherwise.
Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import (
    byte_bpe, exact_dedup, language_id, license_scan, near_dedup, packing, passages, quality_rules, secret_scan, sharding, token_counts,
)
from wayfare.session import run_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text: pattern matches and values that are costly to guess."""
    return secret_scan.scan_secrets(read_documents(spark, folder))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every text under the lower-casing word-level tokenizer."""
    return token_counts.count_tokens(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def find_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are the same without white space, and which one stays."""
    return exact_dedup.group_equal_texts(read_documents(spark, folder))


def judge_quality(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Quality measurements of every text and the verdict of the current rule policy.

    Under ``target`` the ledger is stored, from which any later policy can be
    applied, and beside it what each rule of every policy removes.
    """
    root = target or run_folder(spark, "quality")
    ledger = quality_rules.store_ledger(read_documents(spark, folder), root)
    base_failed = ~quality_rules.passes(quality_rules.POLICIES["v1"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES["v2"]).alias("kept"), "failed_rules",
    )


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row per piece."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def pack_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations packed for training on the assistant's turns, which fill at most half of a sequence."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return packing.pack_conversations(turns, tokenizer_file("byte_bpe_50k.json"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every text and the bytes they decode to, as digests."""
    return byte_bpe.round_trip(read_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learnt from the labels of three quarters of the documents."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_id.fit_profiles(docs.where(~held_out))
    predicted = language_id.identify_languages(docs, profiles)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of near-equal bytes, each a range of document ids."""
    placed = sharding.shard_by_size(read_documents(spark, folder), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_dedup.group_near_duplicates(read_documents(spark, folder))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across documents, one row per place where one occurs."""
    return passages.find_repeated_passages(read_documents(spark, folder))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named, tagged or quoted in every text."""
    return license_scan.summarize_licenses(license_scan.find_licenses(read_documents(spark, folder)))
