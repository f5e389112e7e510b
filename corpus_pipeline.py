"""Prepare a corpus for training: the stages in order, and a function that runs them.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes
what a stage returns to the shared checkpoint folder and hands the next stage
what it reads back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panenlake.llm.blocks import stored
from panenlake.llm.bpe import BYTE_TOKENIZER, encode_and_decode
from panenlake.llm.leaks import find_leaks
from panenlake.llm.private_data import mask_private_data
from panenlake.llm.quality import quality_rules
from panenlake.llm.similar import similar_documents

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their id and text, since ids can be null or repeat."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = _keyed(docs)
    good = quality_rules(keyed, doc_id="row_key").where("kept").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(good, "row_key", "left_semi").select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id, or any if none has an id."""
    keyed = _keyed(docs)
    groups = similar_documents(keyed, doc_id="row_key").select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    ids = keyed.select("row_key", "doc_id").distinct()
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    first = groups.join(ids, "row_key").groupBy("component_id").agg(smallest.alias("row_key")).select("row_key")
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    keyed = _keyed(docs)
    leaks = find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="row_key").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(COLUMNS)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the name of its kind in place of each piece of personal data."""
    return mask_private_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_private),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
