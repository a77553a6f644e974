"""Jobs that apply an operator to a whole table of a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    byte_pairs,
    chats,
    kneser_ney,
    mixing,
    packing,
    quality,
    rules,
    simhash,
    top_k,
    toxicity,
)
from ledgerlens.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(id_column: str) -> Column:
    """One of five folds, fixed by the id as text; -1, which is never held out, without one."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5, F.lit(-1))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    documents = _table(spark, tables_dir, "documents")
    return toxicity.judge_toxicity(documents, toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document."""
    return byte_pairs.count_tokens(_table(spark, tables_dir, "documents"), byte_pairs.tokenizer_path("word_bpe_49k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; fold 0 is held out of the fit."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    classifier = quality.fit_quality_classifier(documents, labels.where(_fold("doc_id") != 0))
    return quality.score_documents(documents, classifier).select(
        "doc_id", (_fold("doc_id") == 0).alias("held_out"), "score", "predicted")


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered chats without snapshots of longer ones."""
    return chats.render_chats(_table(spark, tables_dir, "conversations"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    documents = _table(spark, tables_dir, "documents")
    return rules.judge_documents(documents, rules.fit_quality_rules(documents, _table(spark, tables_dir, "labels")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return top_k.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in packed training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a weighted mix of sources takes of every document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; fold 1 is held out of the counts."""
    documents = _table(spark, tables_dir, "documents")
    model = kneser_ney.fit_kneser_ney(documents.where(_fold("doc_id") != 1))
    return kneser_ney.score_documents(documents, model).select(
        "doc_id", (_fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
