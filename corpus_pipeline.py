"""Prepare a corpus for training: from raw documents to packed sequences of tokens.

Each stage takes the documents that the one before kept, and its decisions take effect:
documents that it rejects are gone, and texts that it changes stay changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.decontaminate import drop_contaminated
from hirelake.llm.language import keep_identified
from hirelake.llm.near_duplicates import drop_similar
from hirelake.llm.packing import pack_documents, read_tokenizer
from hirelake.llm.personal_data import redact_personal_data
from hirelake.runtime import fresh_location


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognized."""
    return keep_identified(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The lowest document of each group of near copies."""
    return drop_similar(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat items of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, and their places in sequences of equal length."""
    return pack_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("personal data", redact_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``.

    Each stage is written under the session's warehouse folder and read again, so a lost
    executor costs no more than its part of one stage.
    """
    written = fresh_location(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
