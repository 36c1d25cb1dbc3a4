"""From raw documents to packed training sequences.

The stages drop toxic documents, exact copies and near copies, mask personal data and pack what is
left.  Each takes the documents that the one before has kept and returns the same columns, but for
the last, which returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airexposure.llm import exact_dedup, jaccard_join, packing, personal_data, toxicity
from airexposure.llm.frames import read_table
from airexposure.llm.jobs import tokenizer_file
from airexposure.session import fresh_storage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without documents that a classifier, trained on the labelled ones, takes for toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With one document of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With one document of each group of near duplicates."""
    return jaccard_join.drop_similar(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As pieces of training sequences."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_similar),
          ("personal data", mask_personal_data), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, each stored before the next one starts."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_storage(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
