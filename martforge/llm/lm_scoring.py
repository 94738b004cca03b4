"""Score texts with a log-bilinear neural language model.

The model predicts the next *unit* from the two before it. A unit is one of
the most frequent words, the end of a text, or a class of the remaining words
(those sharing their first two bytes and their last). A context vector is the
sum of the two preceding units' vectors, each multiplied by the matrix of its
position; its products with the output vectors, plus biases, are the scores of
all units. A word inside a class has its smoothed share of the class's count,
so the probabilities of all known words, of the end, and of one unknown word
for each class add up to 1.

Word counts cover every training text. Training is noise-contrastive: tasks
run stochastic gradient steps on all training texts of their partitions, and
the parameters are averaged, weighted by tokens, after each round; each round
takes another share of the texts. Scoring needs no sampling: batched matrix
products give the normaliser of every pair of context units once.

Words beyond the ``frequent_words`` most frequent ones are never sent to
workers as a table; their counts are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import stored, words

CLASSES = 256
WIDTH = 24
#: Tokens in a gradient step, in a block with noise of its own, and noise units for each block.
BATCH = 8192
BLOCK = 128
NOISE = 16
SLICE = 64
#: Distinct words that a worker holds before it hands their counts on.
HELD = 400_000


@dataclass
class Vocabulary:
    """Counts of the training tokens: of the most frequent words, of each class and of all."""

    words: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray
    class_tokens: np.ndarray
    class_types: np.ndarray
    texts: int
    tokens: int
    types: int
    n_units: int

    @property
    def end(self) -> int:
        return self.n_units - 1

    @property
    def unigram(self) -> np.ndarray:
        """Share of every unit in the training tokens, none of them 0."""
        n = np.zeros(self.n_units)
        own = self.units < self.n_units - 1 - CLASSES
        n[self.units[own]] = self.counts[own]
        n[self.n_units - 1 - CLASSES : -1] = self.class_tokens
        n[-1] = self.texts
        return (n + 0.1) / (n + 0.1).sum()


def word_class(word: bytes) -> int:
    return zlib.crc32(word[:2] + word[-1:]) % CLASSES


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, class, n) over the column ``text``, one row per distinct word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(words(text))
                if len(seen) >= HELD:
                    yield told(seen)
                    seen = Counter()
        yield told(seen)

    def told(seen: Counter[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(seen.keys(), pa.binary()),
                pa.array(map(word_class, seen), pa.int32()),
                pa.array(seen.values(), pa.int64()),
            ],
            ["word", "class", "n"],
        )

    partial = texts.select("text").mapInArrow(count, "word binary, class int, n bigint")
    return partial.groupBy("word", "class").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int, frequent_words: int, output_words: int) -> Vocabulary:
    """Gather the ``frequent_words`` most frequent words and the totals of all."""
    top = (
        counts.orderBy(F.desc("n"), "word").limit(frequent_words).select("word", "class", "n").toArrow()
    )
    n, kind = (top.column(c).to_numpy().astype(np.int64) for c in ("n", "class"))
    own = min(output_words, len(n))
    units = np.where(np.arange(len(n)) < own, np.arange(len(n)), own + kind).astype(np.int32)
    tokens, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        tokens[row["class"]], types[row["class"]] = row["n"], row["types"]
    total, distinct = int(tokens.sum()) + texts, int(types.sum()) + (texts > 0)
    np.subtract.at(tokens, kind[:own], n[:own])
    np.subtract.at(types, kind[:own], 1)
    known = {w: i for i, w in enumerate(top.column("word").to_pylist())}
    return Vocabulary(known, n, units, tokens, types, texts, total, distinct, own + CLASSES + 1)


class LogBilinear:
    """Parameters and gradient steps; ``flat`` holds all of them in one vector."""

    def __init__(self, n_units: int, flat: np.ndarray):
        shapes = [(n_units, WIDTH), (n_units, WIDTH), (2, WIDTH, WIDTH), (n_units,)]
        cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        self.flat = flat
        self.inputs, self.outputs, self.places, self.bias = (
            part.reshape(shape) for part, shape in zip(np.split(flat, cuts), shapes, strict=True)
        )

    @classmethod
    def start(cls, unigram: np.ndarray, seed: int) -> LogBilinear:
        """Small random vectors, and biases that alone give the unigram distribution."""
        n, draw = len(unigram), np.random.default_rng(seed)
        vectors = draw.normal(0, 0.1, (2 * n, WIDTH)).ravel()
        places = np.stack([np.eye(WIDTH), np.eye(WIDTH) / 2]).ravel()
        return cls(n, np.concatenate([vectors, places, np.log(unigram)]).astype(np.float32))

    def learn(self, stream: np.ndarray, noise: np.ndarray, log_noise: np.ndarray, squares: np.ndarray, rate: float) -> None:
        """One Adagrad step on noise-contrastive loss over a stream of units; the first two are context only.

        ``noise`` has a row of noise units for each equal block of the stream,
        ``log_noise`` the log of how many noise tokens of a unit meet a token.
        """
        last, before, unit = stream[1:-1], stream[:-2], stream[2:]
        context = (self.inputs @ self.places[0])[last] + (self.inputs @ self.places[1])[before]
        blocks = context.reshape(len(noise), -1, WIDTH)
        own, other, start = self.outputs[unit], self.outputs[noise], self.bias - log_noise
        # The loss's slope by the scores: of the real units, then of the noise.
        real = -1 / (1 + np.exp(np.minimum(np.einsum("ij,ij->i", context, own) + start[unit], 30)))
        fake = 1 / (1 + np.exp(np.minimum(-(blocks @ other.transpose(0, 2, 1) + start[noise][:, None]), 30)))
        back = real[:, None] * own + (fake @ other).reshape(-1, WIDTH)

        slope = LogBilinear(len(self.bias), np.zeros_like(self.flat))
        noisy = (fake.transpose(0, 2, 1) @ blocks).reshape(-1, WIDTH)
        both = np.concatenate([unit, noise.ravel()])
        slope.outputs[:] = self._gathered(both, np.concatenate([real[:, None] * context, noisy]))
        slope.bias[:] = np.bincount(both, np.concatenate([real, fake.sum(1).ravel()]), len(self.bias))
        for place, seen in enumerate((last, before)):
            summed = self._gathered(seen, back)
            slope.inputs[:] += summed @ self.places[place].T
            slope.places[place] = self.inputs.T @ summed
        step = slope.flat / np.float32(len(unit))
        squares += step * step
        self.flat -= np.float32(rate) * step / np.sqrt(squares)

    def _gathered(self, unit: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum of the rows of each unit."""
        order = np.argsort(unit.astype(np.int16), kind="stable")
        unit = unit[order]
        first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
        out = np.zeros((len(self.bias), WIDTH), np.float32)
        out[unit[first]] = np.add.reduceat(rows[order], first, axis=0)
        return out

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by (last unit, unit) and (unit before it, unit), and normalisers by (last, before), as natural logarithms."""
        near = (self.inputs @ self.places[0] @ self.outputs.T + self.bias).astype(np.float32)
        far = (self.inputs @ self.places[1] @ self.outputs.T).astype(np.float32)
        norm = np.empty_like(near)
        for last, row in enumerate(near):
            scores = far + row
            most = scores.max(1)
            norm[last] = np.log(np.exp(scores - most[:, None]).sum(1)) + most
        return near, far, norm


def _read(texts: pa.Array, vocab: Vocabulary) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Of each text its words, their places in the vocabulary (-1: not among the frequent) and its units after two ends."""
    first_class, units = vocab.end - CLASSES, np.append(vocab.units, 0)
    for text in texts.cast(pa.binary()).to_pylist():
        own = words(text)
        at = np.fromiter(map(vocab.words.get, own, repeat(-1)), np.int32, len(own))
        unit = np.full(len(own) + 3, vocab.end, np.int64)
        unit[2:-1] = units[at]
        for i in np.flatnonzero(at < 0).tolist():
            unit[i + 2] = first_class + word_class(own[i])
        yield own, at, unit


def trained(texts: DataFrame, round_of: Column, vocab: Vocabulary, rounds: int, rate: float, seed: int) -> LogBilinear:
    """Train on all ``texts``; those whose ``round_of`` is r take part in round r."""
    spark = texts.sparkSession
    unigram = vocab.unigram
    model = LogBilinear.start(unigram, seed)
    shared_vocab = spark.sparkContext.broadcast(vocab)
    length = len(model.flat)
    for r in range(rounds):
        start = spark.sparkContext.broadcast(model.flat)

        def learn(batches: Iterator[pa.RecordBatch], start=start, r=r) -> Iterator[pa.RecordBatch]:
            vocab = shared_vocab.value
            own, draw = LogBilinear(vocab.n_units, start.value.copy()), np.random.default_rng(seed + r)
            squares, tokens, held, size = np.full(length, 1e-8, np.float32), 0, [], 0
            chance, log_noise = np.cumsum(unigram), np.log(NOISE * unigram).astype(np.float32)

            def step() -> None:
                stream = np.concatenate(held)
                for k in range(0, len(stream) - 2, BATCH):
                    part = stream[k : k + BATCH + 2]
                    blocks = BATCH // BLOCK if len(part) == BATCH + 2 else 1
                    even = (np.arange(blocks * NOISE) + draw.random()) / (blocks * NOISE)
                    noise = np.minimum(np.searchsorted(chance, even), vocab.end)
                    draw.shuffle(noise)
                    own.learn(part, noise.reshape(blocks, NOISE), log_noise, squares, rate)

            for batch in batches:
                for _, _, unit in _read(batch.column(0), vocab):
                    held.append(unit)
                    size += len(unit)
                    tokens += len(unit) - 2
                    if size >= 16 * BATCH:
                        step()
                        held, size = [], 0
            if held:
                step()
            if tokens:
                flat = np.pad(own.flat, (0, -length % SLICE)).reshape(-1, SLICE)
                yield pa.record_batch(
                    [
                        pa.array(np.arange(len(flat), dtype=np.int32)),
                        pa.array(np.full(len(flat), float(tokens))),
                        pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel().astype(np.float64)), SLICE).cast(pa.list_(pa.float64())),
                    ],
                    ["slice", "tokens", "part"],
                )

        parts = texts.where(round_of == r).select("text").mapInArrow(learn, "slice int, tokens double, part array<double>")
        means = parts.groupBy("slice").agg(
            *[(F.sum(F.col("part")[i] * F.col("tokens")) / F.sum("tokens")).alias(f"p{i}") for i in range(SLICE)]
        )
        if rows := means.orderBy("slice").collect():
            model = LogBilinear(vocab.n_units, np.array([row[1:] for row in rows], np.float32).ravel()[:length].copy())
        start.destroy()
    return model


def score_texts(
    docs: DataFrame,
    held_out: Column,
    frequent_words: int = 300_000,
    output_words: int = 511,
    rounds: int = 2,
    rate: float = 0.1,
    seed: int = 7,
) -> DataFrame:
    """Log10 probability of every text of ``docs`` under a model trained on those not ``held_out``.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), one row for each row of ``docs``. ``base_score`` is the smoothed
    unigram score of the same tokens. A null or empty text is its end alone. A
    null ``held_out`` counts as false. With no training text nothing is known
    and every token has its smoothed share of nothing, a base score of 0.
    Repeated rows are scored each; other columns are not read.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = stored(word_counts(training))
    vocab = vocabulary(counts, training.count(), frequent_words, output_words)
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(rounds))
    model = trained(training, turn, vocab, rounds, rate, seed)

    # The sums over a text's frequent words travel as the row of a word that no
    # text can hold, so that one join and one aggregate complete them.
    numbered = docs.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "held_out", "text")
    known = F.col("n").isNotNull()
    rare = F.when(F.col("tokens") == 0, F.log10(F.coalesce("n", F.lit(0)) + 0.1)).otherwise(0.0)
    return (
        numbered.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast((vocab, model.tables()))), _SUMS)
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.sum("tokens").alias("n_tokens"),
            F.sum(F.col("known") + known.cast("bigint")).alias("n_known"),
            F.lit(vocab.tokens).cast("bigint").alias("train_tokens"),
            F.sum(F.col("base") + rare).alias("base_score"),
            F.sum(F.col("total") + rare).alias("score"),
        )
        .drop("row")
    )


_SUMS = "row bigint, doc_id bigint, held_out boolean, word binary, tokens bigint, known bigint, base double, total double"


def _scorer(sent):
    """For each text a row with its sums, and a row for each of its words whose count is still to be joined."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, (near, far, norm) = sent.value
        first_class = vocab.end - CLASSES
        log_count = np.log10(vocab.counts + 0.1)
        log_class = np.log10(vocab.class_tokens + 0.1 * (vocab.class_types + 1))
        log_all = np.log10(vocab.tokens + 0.1 * (vocab.types + 1))
        log_end = np.log10(vocab.texts + 0.1)
        for batch in batches:
            rows, ids, held, texts = batch.columns
            tokens, known, base, total, rare, rare_of = [], [], [], [], [], []
            for row, (own, at, unit) in zip(rows.to_pylist(), _read(texts, vocab), strict=True):
                last, before, unit = unit[1:-1], unit[:-2], unit[2:]
                logs = near[last, unit] + far[before, unit] - norm[last, before]
                spread = unit[:-1] >= first_class
                frequent = at >= 0
                inner = log_count[at[frequent & spread]].sum() - log_class[unit[:-1][spread] - first_class].sum()
                tokens.append(len(unit))
                known.append(int(frequent.sum()) + (vocab.texts > 0))
                base.append(log_count[at[frequent]].sum() + log_end - len(unit) * log_all)
                total.append(logs.sum(dtype=np.float64) / np.log(10) + inner)
                unknown = np.flatnonzero(~frequent).tolist()
                rare += [own[i] for i in unknown]
                rare_of += [row] * len(unknown)
            n = len(rare)
            yield pa.record_batch(
                [
                    pa.concat_arrays([rows.cast(pa.int64()), pa.array(rare_of, pa.int64())]),
                    pa.concat_arrays([ids.cast(pa.int64()), pa.nulls(n, pa.int64())]),
                    pa.concat_arrays([held, pa.nulls(n, pa.bool_())]),
                    pa.array([b" %d" % row for row in rows.to_pylist()] + rare, pa.binary()),
                    pa.array(tokens + [0] * n, pa.int64()),
                    pa.array(known + [0] * n, pa.int64()),
                    pa.array(base + [0.0] * n, pa.float64()),
                    pa.array(total + [0.0] * n, pa.float64()),
                ],
                ["row", "doc_id", "held_out", "word", "tokens", "known", "base", "total"],
            )

    return score
