"""Drop lines that many documents share, keeping them in one document.

Two Bloom filters of a fixed size hold the hashes of lines seen once and seen
twice. Every task fills its own pair and the pairs are merged: a bit set in two
tasks, or twice in one, is a bit seen twice. A line whose bits are all seen
twice is a suspect. Only suspects are shuffled, as 128-bit digests, to count
their documents exactly and choose the one that keeps the line. Then the texts
that lose a line are shuffled to meet the digests of those lines; all others stay
in the task that reads them. Should a corpus outgrow the filters, more
lines are suspects and more digests are shuffled; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import join_groups, rows_in, stored

BLANKS = " \t\n\v\f\r"
#: Bytes of a piece of a filter, the unit in which filters are merged.
PIECE = 1 << 16
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_key(line: str, least: int) -> bytes | None:
    """Digest of a line without the blanks at its ends and with A-Z lower-cased; None if shorter than ``least``."""
    line = line.strip(BLANKS)
    return blake2b(line.translate(_LOWER).encode(), digest_size=16).digest() if len(line) >= least else None


def _keys(text: str | None, least: int) -> list[bytes]:
    """The distinct keys of a text's lines."""
    return list({key: None for line in (text or "").split("\n") if (key := line_key(line, least))})


def _bits(keys: list[bytes], bits: int) -> np.ndarray:
    """Two bit positions for each key."""
    return (np.frombuffer(b"".join(keys), np.uint64) % np.uint64(bits)).reshape(-1, 2)


def seen_twice(docs: DataFrame, least: int, filter_mb: int) -> np.ndarray:
    """The filter of lines seen twice or more, one bit per place."""
    size = filter_mb << 20

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size * 8, bool), np.zeros(size * 8, bool)
        for batch in batches:
            keys = [key for text in batch.column(0).to_pylist() for key in _keys(text, least)]
            # A key's two places count once each, so a place met again was set by another line.
            places = np.sort(_bits(keys, size * 8), axis=1)
            own = np.concatenate([places[:, 0], places[places[:, 0] != places[:, 1], 1]]).astype(np.int64)
            met, times = np.unique(own, return_counts=True)
            twice[met[(times > 1) | once[met]]] = True
            once[met] = True
        yield from _pieces(np.packbits(once), np.packbits(twice))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for piece, once, twice in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if piece in held:
                    before = held[piece]
                    held[piece] = [before[0] | once, before[1] | twice | (before[0] & once)]
                else:
                    held[piece] = [once, twice]
        for piece, (once, twice) in held.items():
            yield _piece(piece, once, twice)

    parts = docs.select("text").mapInArrow(fill, "piece int, once binary, twice binary")
    merged = parts.repartition("piece").mapInArrow(merge, "piece int, once binary, twice binary")
    twice = np.zeros(size, np.uint8)
    for row in merged.select("piece", "twice").toLocalIterator():
        twice[row["piece"] * PIECE : (row["piece"] + 1) * PIECE] = np.frombuffer(row["twice"], np.uint8)
    return twice


def _pieces(once: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The pieces of two filters that have any bit set."""
    for piece in range(len(once) // PIECE):
        part = slice(piece * PIECE, (piece + 1) * PIECE)
        if once[part].any():
            yield _piece(piece, once[part], twice[part])


def _piece(piece: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([piece], pa.int32()), pa.array([once.tobytes()], pa.binary()), pa.array([twice.tobytes()], pa.binary())],
        ["piece", "once", "twice"],
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_mb: int = 4
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, but for the largest doc_id holding each.

    Lines are compared without blanks at their ends and with A-Z lower-cased,
    and only from ``min_chars`` characters on. A document keeps or loses all
    its lines of one key together. Null and empty texts are one empty line.
    Adds ``n_lines`` (before dropping) and ``n_dropped``; ``text`` holds the
    lines that stay. All other columns are kept. Documents that share a doc_id
    count one by one and keep the line together; a null doc_id is below all
    others. Texts are never null in the result.
    """
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(seen_twice(docs, min_chars, filter_mb))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_keys(text, min_chars) for text in batch.column(1).to_pylist()]
            keys = [key for own in texts for key in own]
            place = _bits(keys, len(twice.value) * 8)
            again = (twice.value[place >> np.uint64(3)] >> (7 - (place & np.uint64(7)).astype(np.uint8)) & 1).all(1)
            owner = np.repeat(np.arange(len(texts)), [len(own) for own in texts])[again]
            chosen = pa.array([keys[i] for i in np.flatnonzero(again)], pa.binary())
            yield pa.record_batch([batch.column(0).take(pa.array(owner, pa.int64())), chosen], ["doc_id", "key"])

    found = stored(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(suspects, "doc_id bigint, key binary")
    )
    shared = (
        found.groupBy("key")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_docs)
    )
    losing = stored(
        join_groups(found, shared, "key", "holders")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("__doc"))
        .agg(F.collect_set("key").alias("__keys"))
    )

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def kept(text: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, lost in zip(text, keys, strict=True):
            whole, lost = whole or "", set() if lost is None else set(lost)
            lines = whole.split("\n")
            stay = [line for line in lines if line_key(line, min_chars) not in lost] if lost else lines
            rows.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    def result(rows: DataFrame, text: Column, n_lines: Column, n_dropped: Column) -> DataFrame:
        others = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
        return rows.select(*others, n_lines.alias("n_lines"), n_dropped.alias("n_dropped"))

    doc_id = F.col("doc_id").cast("bigint")
    marked = docs.withColumn("__loses", rows_in(losing, "__doc")(F.xxhash64(doc_id)))
    whole = F.coalesce("text", F.lit(""))
    breaks = F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit("")))
    untouched = result(marked.where(~F.col("__loses")), whole, (breaks + 1).cast("bigint"), F.lit(0).cast("bigint"))
    joined = marked.where("__loses").join(losing, doc_id.eqNullSafe(F.col("__doc")), "left")
    cut = joined.withColumn("__kept", kept("text", "__keys"))
    return untouched.unionByName(result(cut, F.col("__kept.text"), F.col("__kept.n_lines"), F.col("__kept.n_dropped")))
