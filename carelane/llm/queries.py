"""The operations applied to the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.llm import bm25, credentials, language, lines, mixing, neighbours, packing, pii, quality, simhash, toxicity
from carelane.llm.frames import balanced_sample, held_out
from carelane.llm.spans import counted, written
from carelane.session import state_dir
from carelane.sources.tables import read_table, table_path


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies (three-word shingles, two bits)."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from at most about 1,500 documents per language."""
    docs = read_table(spark, folder, "documents")
    filters = language.learn_filters(balanced_sample(docs, "lang", 1500))
    return language.identify(docs, filters).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 4,096 tokens; the tokenizer's file lies in the folder ``$TOKENIZER_DIR``."""
    definition = packing.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(read_table(spark, folder, "documents"), definition)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _span_digest(found: DataFrame, base_kinds: list[str], kinds: list[str]) -> DataFrame:
    """Per document: base spans counted and hashed, and all spans written out."""
    base: Column = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *counted("spans", base_kinds), F.sha2(written(base, kinds).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans"), kinds).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return _span_digest(credentials.scan_secrets(read_table(spark, folder, "documents")), credentials.KINDS[:3], credentials.KINDS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return _span_digest(pii.scan_personal_data(read_table(spark, folder, "documents")), pii.KINDS[:4], pii.KINDS)


SAMPLE_PER_CLASS = 2000


def _labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> tuple[list[str], list[int], float]:
    """Texts and labels of a bounded sample to learn from, and the share of label 1 among all that may be learned from."""
    share = labels.where(~held_out("doc_id")).agg(F.avg(label)).first()[0] or 0.0
    chosen = balanced_sample(labels, label, SAMPLE_PER_CLASS).select("doc_id", label)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    return [t or "" for t in rows["text"]], rows[label].tolist(), share


def _decided(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; the model learns from about 2,000 labelled documents of each class."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.learn(*_labelled_texts(docs, read_table(spark, folder, "labels"), "toxic"))
    return _decided(toxicity.score_toxicity(docs, model), 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; the model learns from about 2,000 labelled documents of each class."""
    docs = read_table(spark, folder, "documents")
    model = quality.learn(*_labelled_texts(docs, read_table(spark, folder, "labels"), "quality"))
    return _decided(quality.score_quality(docs, model), 0.3)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match all words of every fiftieth document best."""
    return bm25.similar_documents(read_table(spark, folder, "documents"), F.col("doc_id") % 50 == 0, k=10)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one holds: lines counted, and a digest of what stays."""
    docs = read_table(spark, folder, "documents")
    index = lines.LineIndex(spark, f"{state_dir(spark, 'line_index', table_path(folder, 'documents'))}/{uuid.uuid4().hex}")
    index.insert(docs)
    return lines.without_repeats(docs, index).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
