"""One function for each corpus job, taking the session and the folder of its tables.

Each returns one row per input row, as identifiers, counts and digests that are
small enough to keep and compare; the operators themselves return the texts,
tokens and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import bpe, line_dedup, line_frequency, lm_scoring, mixing, near_duplicates, nearest, quality, toxicity
from martforge.llm.corpus import in_fold
from martforge.sources.tables import read_table


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learnt from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    return lm_scoring.score_texts(docs, in_fold(docs["doc_id"], 10))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality.score_quality(docs, labels.where(~in_fold(labels["doc_id"], 5)))
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), 5).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that three or more documents share, as counts and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality of every document: its own statistics, and lines that its source repeats."""
    judged = line_frequency.judge_documents(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def word_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a public vocabulary and decoded again, as counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.decode_tokens(bpe.encode_texts(read_table(spark, folder, "documents"), path), path)
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, at 85 hundredths of shared five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all vectors for every fiftieth, by inner product of their components in 256ths."""
    rows = read_table(spark, folder, "embeddings")
    real = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(real).select("vec_id", whole.alias("vector"))
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.score_toxicity(docs, labels.where(~in_fold(labels["doc_id"], 5)))
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), 5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
