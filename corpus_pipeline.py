"""Prepare a corpus for training: judge, remove repeats, mix sources and encode.

``STAGES`` are applied in order. Each takes the session, what the stage before it
kept and the folder of tables, and returns the documents that it keeps; the last
returns their tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import bpe, line_dedup, mixing, near_duplicates, quality
from martforge.llm.corpus import new_folder, stored
from martforge.sources.tables import read_table

#: Documents that may be sent to all workers at once, at about 50 bytes each.
MOST_SENT = 2_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = quality.score_quality(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("quality_score >= 0.3").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that others hold too."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; of rows that repeat both doc_id and text, one stays."""
    groups = near_duplicates.near_duplicates(docs).groupBy("doc_id")
    found = stored(groups.agg(F.bool_and("kept").alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1"))
    found = found.where("doc_id is not null")
    if found.count() <= MOST_SENT:
        # Then the texts stay where they are.
        found = F.broadcast(found)
    single = docs.join(found, "doc_id", "left_anti")
    repeated = docs.join(found.where("stays"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each of them whole."""
    return mixing.mixed_texts(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(docs, vocabulary).select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_copy),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each is written before the next reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
