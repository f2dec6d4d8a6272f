"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder). ``run`` writes every
stage's result as Parquet and reads it again as the next stage's documents, so
a lost executor costs at most one stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from wayfare.llm.common import Stages
from wayfare.llm.queries import read_documents, tokenizer_file


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that resemble no language of the corpus."""
    return language_id.keep_identified(docs, language_id.fit_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text and count its characters again."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens, one row per piece."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    stages = Stages(spark, "corpus-pipeline")
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stages.write(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
