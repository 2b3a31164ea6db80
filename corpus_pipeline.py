"""From raw documents to packed training sequences in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` writes each result as Parquet
to the shared folder and hands it on, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasserie.llm import host_rules, mixing, packing, repeated_passages, similar_sets
from brasserie.llm.frames import documents, stored
from brasserie.llm.queries import tokenizer_file
from brasserie.session import shared_dir

NEAR_WORDS = 5
NEAR_PERCENT = 80


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return host_rules.judge(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group; of rows with one id and text, one.

    Different texts with one id are documents of their own.
    """
    keyed = docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = similar_sets.similar_groups(keyed.select("_key", "text"), "_key", shingle=NEAR_WORDS, percent=NEAR_PERCENT)
    near = stored(groups.where("component_id != doc_id").select(F.col("doc_id").alias("_member"), F.col("component_id").alias("_group")).distinct())
    members = near.union(near.select("_group", "_group").distinct())
    named = members.join(keyed.select("doc_id", "_key"), F.col("_member") == F.col("_key"))
    stay = named.groupBy("_group").agg(F.min(F.struct("doc_id", "_key")).alias("_first")).select(F.col("_first._key").alias("_stays"))
    others = stored(members.join(stay, F.col("_member") == F.col("_stays"), "left_anti").select("_member"))
    first = Window.partitionBy("_key").orderBy(F.xxhash64(*docs.columns))
    left = keyed.join(others, F.col("_key") == F.col("_member"), "left_anti")
    return left.withColumn("_nth", F.row_number().over(first)).where("_nth = 1 OR doc_id IS NULL").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those of which nothing is left go."""
    cut = repeated_passages.without_repeats(docs).where("n_words > n_removed")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumns({"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.in_proportion(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document and where they lie in the training sequences.

    `packing.sequences` joins them to whole sequences.
    """
    pieces = packing.cut(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}", documents(spark, data_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
