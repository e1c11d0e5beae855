"""Runnable corpus queries, each a function of (SparkSession, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import boilerplate, byte_bpe, contamination, language_id, licences, quality_net, sharding, simhash, substrings, token_records, whitening


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.groups(documents(spark, sf_dir))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded as byte-level BPE ids and decoded again."""
    return byte_bpe.round_trip(documents(spark, sf_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's ids written to binary record files and read back."""
    return token_records.token_file_digests(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents placed in 40 shards by their ids."""
    return sharding.shard_layout(documents(spark, sf_dir))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the eight widest components, scaled to unit variance."""
    rows = whitening.whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, predicted by a model of those whose language is known."""
    return language_id.predicted_languages(documents(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document scored by a network that learns from the labelled ones."""
    return quality_net.quality_scores(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination.report(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return licences.licence_notices(documents(spark, sf_dir))


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether it stays without its site's common lines."""
    return boilerplate.quality_rules(documents(spark, sf_dir)).drop("kept_text")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without long substrings that earlier documents hold."""
    return substrings.report(documents(spark, sf_dir))
