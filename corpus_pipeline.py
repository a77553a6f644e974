"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  ``sf_dir`` is the folder that
holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import byte_pairs, mixing, packing, quality, rules, simhash
from ledgerlens.session import shared_dir, table_path

# The tokenizer whose tokens fill the sequences, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a fixed limit or look unlike good ones."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return rules.keep_good_documents(docs, rules.fit_quality_rules(docs, labels))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return quality.keep_good_documents(docs, quality.fit_quality_classifier(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that sources have their target weights."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences; a row per piece of a document."""
    return packing.pack_documents(docs, tokenizer=byte_pairs.tokenizer_path(TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages; each result is stored below the shared checkpoint folder."""
    folder = shared_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
