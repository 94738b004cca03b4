"""Quality rules for texts: their size and repetition, and lines that fill a host.

The rule between documents hashes normalised lines and counts, for every host,
the documents that hold each line. A line above the limit is boilerplate: menus,
notices, templates. A document that has too few words left without such lines is
depleted and is rejected; the others can go on without these lines. All of it is
built-in functions; a line travels as its hash, and only once for each document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import BLANK, stored

BLANKS = " \t\n\v\f\r"
SYMBOLS = r"[#*$%&|<>]"


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` (row, key, doc_id, host, text) with each text's statistics and, for every line with a word, its hash and words."""
    inside = F.btrim("text", F.lit(BLANKS))
    has_word = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    # Each step is a column of its own, for Spark evaluates an expression anew wherever a lambda uses it.
    return (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("words", F.when(has_word, F.split(inside, BLANK + "++")).otherwise(F.array().cast("array<string>")))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("windows", _windows(F.col("words")))
        .withColumn("unlike", F.size(F.array_distinct("windows")) == F.size("windows"))
        .withColumn("placed", F.when(~F.col("unlike"), F.array_sort(F.arrays_zip("windows", F.sequence(F.lit(0), F.size("windows") - 1).alias("i")))))
        .withColumn("repeated", _repeated(F.col("placed")))
        .select(
            "row",
            "key",
            "doc_id",
            "host",
            "n_words",
            (F.length("text") - F.regexp_count("text", F.lit(BLANK))).cast("bigint").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce("repeated", F.lit(0)).cast("bigint").alias("n_repeat_words"),
            F.transform("lines", _hashed_line).alias("lines"),
        )
    )


def _windows(words: Column) -> Column:
    """Hashes of all windows of three words."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) >= 3, hashes).otherwise(F.array().cast("array<bigint>"))


def _repeated(placed: Column) -> Column:
    """How many words stand in windows that occur twice or more, from the sorted (hash, place) of all windows."""

    def like_next(x: Column, k: Column) -> Column:
        near = (F.get(placed, k - 1)["windows"] == x["windows"]), (F.get(placed, k + 1)["windows"] == x["windows"])
        return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

    spans = F.transform(F.filter(placed, like_next), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
    return F.size(F.array_distinct(F.flatten(spans)))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def _hashed_line(line: Column) -> Column:
    inside = F.btrim(line, F.lit(BLANKS))
    return F.struct(_line_hash(line).alias("line"), (F.regexp_count(inside, F.lit(BLANK + "++")) + 1).alias("words"))


def judge_documents(
    docs: DataFrame,
    host: Column | str = "source",
    min_words: int = 50,
    max_repeated: float = 0.5,
    line_docs: int = 20,
    min_left: float = 0.25,
) -> DataFrame:
    """Statistics of every document and whether it is ``kept``.

    A document fails by itself (``base_failed``) with fewer than ``min_words``
    words, or with more than ``max_repeated`` of them in repeated windows of
    three. A line is removed where more than ``line_docs`` documents of the
    host hold it, however many documents the host has, compared without blanks
    at its ends and in lower case; a document that keeps less than ``min_left``
    of its words is rejected. Returns (doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    boilerplate_words, kept, text), one row for each row of ``docs``; ``text``
    holds the lines that are not removed. A null text has no words and stays
    null, and documents without a host are a host of their own.
    """
    host = F.col(host) if isinstance(host, str) else host
    text_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), text_key, "doc_id", host.alias("host"), "text")
    measured = stored(_measured(rows))

    # A null host gets a key of its own: joins then need no special rule for it.
    key = F.xxhash64("host", F.col("host").isNull())
    lines = (
        measured.select("row", key.alias("host"), F.explode("lines").alias("l"))
        .groupBy("row", "host", "l.line")
        .agg(F.sum("l.words").alias("words"))
    )
    common = lines.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > line_docs)
    removed = (
        lines.join(common, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("removed"))
    )
    # Texts are not stored with the statistics but read again, and only if the caller uses them.
    texts = docs.select(text_key, "text").groupBy("key").agg(F.first("text").alias("text"))
    stay = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("removed", _line_hash(line)))

    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * max_repeated)
    left = F.col("n_words") - F.col("boilerplate_words")
    return (
        measured.drop("lines", "host")
        .join(removed, "row", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= F.col("n_words") * min_left))
        .join(texts, "key", "left")
        .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n")))
        .drop("row", "key", "removed")
    )
