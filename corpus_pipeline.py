"""From raw documents to training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import exact, packing, quality, repeats, simhash
from shopstream.llm.common import read_table, stage, tokenizer_path

PASSAGE_WORDS = 51  # repeated passages of over 50 words are cut out


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return exact.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out long passages that occur more than once."""
    return repeats.cut_repeats(docs, PASSAGE_WORDS).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences."""
    return packing.pack_documents(docs, packing.read_model(tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
