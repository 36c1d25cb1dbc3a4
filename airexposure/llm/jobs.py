"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airexposure.llm import (exact_dedup, jaccard_join, license_scan, line_dedup, nearest, packing, personal_data, phrases,
                             piece_codec, repeated_passages, resampling, toxicity, url_filter)
from airexposure.llm.frames import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    return piece_codec.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, placed in training sequences of 2048."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a classifier trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))


def find_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each that stays."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence text, and those with lines that state one."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"), license_scan.known_licenses(spark))


def find_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return jaccard_join.find_similar(read_table(spark, data_dir, "documents"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long passages that occur more than once."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, judged by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without long lines that five or more documents hold."""
    found = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's language, and a draw of a twentieth of them."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most unexpectedly."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
