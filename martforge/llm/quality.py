"""Classify texts by quality with a factorisation machine.

Features are the text's words, hashed into buckets and weighted by the
logarithm of their counts; statistics of its structure (symbols, capitals,
digits, separators, repeated words and lines, lengths); and metadata, the
recorded number of characters. A text's score is the logistic of

    bias + sum_i w_i x_i + 1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)

whose last term is the sum of all pairwise interactions, taken in time linear
in the number of features.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
FACTORS = 8
SYMBOLS = b"#*$%&|<>!@^~=_{}[]\\"
_PUNCTUATION = b".,;:?'\"()-"


def structure(text: bytes, own: list[bytes], counts: Counter[bytes], n_chars: float | None) -> list[float]:
    """Statistics of a text's structure and metadata, most of them between 0 and 1."""
    size, n = max(len(text), 1), max(len(own), 1)
    lines = text.split(b"\n")
    most = max(counts.values(), default=0)
    repeated = sum(a == b for a, b in zip(own, own[1:]))
    return [
        (len(text) - len(text.translate(None, SYMBOLS))) / n,
        (len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size,
        (len(text) - len(text.translate(None, b"0123456789"))) / size,
        (len(text) - len(text.translate(None, _PUNCTUATION))) / n,
        text.count(b"!") / n,
        text.count(b"|") / n,
        repeated / n,
        most / n,
        len(counts) / n,
        1 - len(set(lines)) / len(lines),
        min(size / n / 20, 2),
        math.log1p(len(own)) / 10,
        math.log1p(len(lines)) / 10,
        math.log1p(max(n_chars or 0, 0)) / 12,
        float(not own),
    ]


N_STRUCTURE = len(structure(b"", [], Counter(), None))


def features(text: bytes | None, n_chars: float | None, bucket_of: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; a null text is an empty one."""
    text = text or b""
    own = text.split()
    counts = Counter(own)
    for word in counts:
        if word not in bucket_of:
            bucket_of[word] = N_STRUCTURE + zlib.crc32(word.lower()) % BUCKETS
    at = np.fromiter(map(bucket_of.__getitem__, counts), np.int32, len(counts))
    weight = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    weight /= max(float(np.sqrt(weight @ weight)), 1e-9)
    facts = structure(text, own, counts, n_chars)
    return np.concatenate([np.arange(N_STRUCTURE, dtype=np.int32), at]), np.concatenate([np.float32(facts), weight])


def _featured(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    bucket_of: dict[bytes, int] = {}
    for text, n_chars in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["n_chars"].to_pylist(), strict=True):
        if len(bucket_of) > 500_000:
            bucket_of.clear()
        yield features(text, n_chars, bucket_of)


class FactorisationMachine:
    def __init__(self, seed: int = 3):
        n = N_STRUCTURE + BUCKETS
        self.bias, self.linear = np.zeros(1, np.float32), np.zeros(n, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.03, (n, FACTORS)).astype(np.float32)

    def scores(self, at: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of the texts whose features begin at ``starts``, and their factor sums."""
        vx = self.factors[at] * x[:, None]
        sums = np.add.reduceat(vx, starts, axis=0)
        pairs = (sums**2).sum(1) - np.add.reduceat((vx**2).sum(1), starts)
        return self.bias + np.add.reduceat(self.linear[at] * x, starts) + pairs / 2, sums

    def chances(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each text."""
        z, _ = self.scores(*_joined(rows))
        return 1 / (1 + np.exp(-np.clip(z.astype(np.float64), -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int, rate: float, decay: float, seed: int) -> None:
        """Adagrad on the logistic loss, in shuffled batches."""
        draw, parts = np.random.default_rng(seed), (self.bias, self.linear, self.factors)
        squares = [np.full_like(p, 1e-6) for p in parts]
        for _ in range(epochs):
            for chosen in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 64)):
                at, x, starts = _joined([rows[i] for i in chosen])
                z, sums = self.scores(at, x, starts)
                error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[chosen]) / len(chosen)
                owner = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, len(at))))
                flow = error[owner] * x
                used, place = np.unique(at, return_inverse=True)
                by_factor = flow[:, None] * (sums[owner] - self.factors[at] * x[:, None])
                slopes = [
                    np.array([error.sum()]),
                    np.bincount(place, flow, len(used)),
                    np.stack([np.bincount(place, column, len(used)) for column in by_factor.T], 1),
                ]
                for part, square, slope, rows_of in zip(parts, squares, slopes, (slice(None), used, used), strict=True):
                    slope = slope.astype(np.float32) + decay * part[rows_of]
                    square[rows_of] += slope * slope
                    part[rows_of] -= rate * slope / np.sqrt(square[rows_of])


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of several texts end to end, and where each text's begin."""
    starts = np.cumsum([0] + [len(at) for at, _ in rows[:-1]])
    return np.concatenate([at for at, _ in rows]), np.concatenate([x for _, x in rows]), starts


def trained(
    docs: DataFrame, sample: DataFrame, epochs: int = 6, rate: float = 0.1, decay: float = 1e-5, seed: int = 5
) -> FactorisationMachine:
    """Fit on the texts of ``docs`` that the bounded ``sample`` of (doc_id, label) names."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_featured(batch))
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["label"].cast(pa.int32()),
                    pa.array([at.tobytes() for at, _ in rows], pa.binary()),
                    pa.array([x.tobytes() for _, x in rows], pa.binary()),
                ],
                ["doc_id", "label", "at", "x"],
            )

    chosen = docs.select("doc_id", "text", "n_chars").join(F.broadcast(sample), "doc_id")
    got = (
        chosen.select(F.col("doc_id").cast("bigint"), "label", "text", "n_chars")
        .mapInArrow(featured, "doc_id bigint, label int, at binary, x binary")
        .toArrow()
        .sort_by("doc_id")
    )
    model = FactorisationMachine()
    if got.num_rows:
        rows = [
            (np.frombuffer(at, np.int32), np.frombuffer(x, np.float32))
            for at, x in zip(got["at"].to_pylist(), got["x"].to_pylist(), strict=True)
        ]
        model.fit(rows, got["label"].to_numpy().astype(np.float32), epochs, rate, decay, seed)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 8_000) -> DataFrame:
    """``docs`` with ``quality_score``, the probability from 0 to 1 that a text's label is 1.

    ``labels`` has doc_id and quality (0 or 1; other values and nulls are
    skipped) of the texts to learn from. The model is fitted to at most
    ``max_training_rows`` of them, the lowest by a hash of doc_id; every text
    is scored whole. Only the text and n_chars are inputs of a score. Null and
    empty texts have a score like any other. Without any label all scores are
    near 0.5. All columns of ``docs`` are kept; one that has the new column's
    name is replaced.
    """
    if "n_chars" not in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text"))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    sent = docs.sparkSession.sparkContext.broadcast(trained(docs, sample))

    @F.pandas_udf("double")
    def quality(text: pd.Series, n_chars: pd.Series) -> pd.Series:
        batch = pa.record_batch(
            [pa.array(text, pa.string(), from_pandas=True), pa.array(n_chars, pa.float64(), from_pandas=True)],
            ["text", "n_chars"],
        )
        scores, rows = [np.zeros(0)], []
        for row in _featured(batch):
            rows.append(row)
            if len(rows) == 256:
                scores.append(sent.value.chances(rows))
                rows = []
        if rows:
            scores.append(sent.value.chances(rows))
        return pd.Series(np.concatenate(scores))

    return docs.withColumn("quality_score", quality("text", F.col("n_chars").cast("double")))
