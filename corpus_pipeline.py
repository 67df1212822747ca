"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` writes every stage's result to
the shared checkpoint folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.llm import credentials, language, mixing, packing, simhash
from carelane.llm.frames import balanced_sample
from carelane.session import work_root


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts, texts without letters, and texts that look like no learned language.

    A document keeps the language that it came with; the one found fills in where that is null.
    Without any labelled document to learn from, missing languages stay missing.
    """
    filters = language.learn_filters(balanced_sample(docs, "lang", 1500))
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.language_of(F.col("text"), filters)).where("_found is not null")
    return found.withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs, shingle=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a placeholder; no document is dropped."""
    clean = docs.withColumn("text", credentials.without_secrets(F.col("text"), credentials.shared_words(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, packing.read_tokenizer(spark, path))


STAGES = [
    ("identify language", identify_language),
    ("drop near copies", drop_near_copies),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the packed pieces."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
