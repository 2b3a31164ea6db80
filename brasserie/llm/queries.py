"""Corpus jobs over a data folder: each applies one operator to a whole table.

They return ids, counts and digests of what the operators produce, which can be compared between
runs and held against the texts without moving these. Tokenizer files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasserie.llm import collocations, host_rules, language, minhash, mixing, packing, ranked_search, repeated_passages, similar_sets, token_files, top_products, toxicity
from brasserie.llm.frames import documents
from brasserie.session import shared_dir

TOXICITY_CHAIN = ("quality", "toxic")


def tokenizer_file(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_products.top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    left = repeated_passages.without_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources in their proportions takes."""
    return mixing.mixed(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", F.size("slots").alias("copies"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return host_rules.judge(documents(spark, data_dir).select("doc_id", "source", "text")).drop("source", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2,048 tokens."""
    pieces = packing.cut(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents to Arrow files and describe what is read back."""
    index = token_files.write(documents(spark, data_dir), f"{shared_dir(spark)}/tokens", tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learnt from three quarters of the labels."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn(docs.where(~F.coalesce(held_out, F.lit(False))))
    rows = docs.select("doc_id", held_out.alias("held_out"), language.predicted(F.col("text"), model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, given its text and its likely quality."""
    docs = documents(spark, data_dir)
    chain = toxicity.learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), TOXICITY_CHAIN)
    found = docs.select("doc_id", toxicity.predicted(F.col("text"), chain, TOXICITY_CHAIN).alias("found"))
    return found.select("doc_id", (F.col("found.toxic") > 0.5).alias("toxic"), F.col("found.toxic").alias("score"), F.col("found.quality").alias("quality_score"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similar_sets.similar_groups(documents(spark, data_dir).select("doc_id", "text"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(documents(spark, data_dir))


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document by pairs of words, and whether it is the one to keep."""
    groups = minhash.near_copies(documents(spark, data_dir).select("doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with every benchmark item."""
    return ranked_search.ranked(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), "item_id")
