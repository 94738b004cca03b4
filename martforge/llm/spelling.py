"""Group the spelling variants of a corpus's words by k-d trees over their letters.

One edit changes the letter counts of a word by 2 at most, taken over all
letters: a replaced letter by 2, one more or less by 1. So the words near a word
lie in a small box around its letter counts. Words of each length are dealt to
the cells of a k-d tree whose splits ask how often a letter occurs. A cell's
words stand in blocks, ordered by a tree of their own, and a block meets only the
cells whose boxes come near it. Inside two blocks leaves are pruned the same way,
then words, and what is left is compared letter by letter.

Letter counts are kept in 64 bits, two for each of 32 letter classes: the letter
is there, and is there again. Distances between such counts are never above the
true ones, so no pair is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import stored

#: Words from which the splits of the cells are learnt.
SAMPLE = 200_000
#: Words that a cell should hold at most, and those that a block and a leaf of a block may hold.
CELL, BLOCK, LEAF = 1024, 1024, 24
#: Letters that the words of a block have together at most; one longer word is a block of its own.
BLOCK_LETTERS = 1 << 18
_RUN = re.compile("[a-zA-ZÀ-ÿ]+")
_ALL = np.uint64(2**64 - 1)


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n): the distinct words of every whole text and how often it has them.

    Words are the longest runs of Latin letters up to U+00FF with A-Z
    lower-cased. Null texts and texts without letters have no rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, words, counts = [], [], []
            for k, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                if text:
                    own = Counter(_RUN.findall(text.lower().decode()))
                    places.append(np.full(len(own), k))
                    words += own.keys()
                    counts += own.values()
                if len(words) > 100_000 or k == batch.num_rows - 1:
                    at = pa.array(np.concatenate([np.zeros(0, np.int64), *places]))
                    yield pa.record_batch(
                        [batch.column(0).take(at), pa.array(words, pa.string()), pa.array(counts, pa.int64())],
                        ["doc_id", "word", "n"],
                    )
                    places, words, counts = [], [], []

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, word string, n bigint")


def letters_of(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_bits(letters: np.ndarray) -> np.ndarray:
    """For each row of letters, which of 32 letter classes it has (bits 0 to 31) and which more than once (32 to 63)."""
    place = letters % np.uint32(32) + np.arange(0, 32 * len(letters), 32)[:, None]
    counts = np.bincount(place.ravel(), minlength=32 * len(letters)).reshape(-1, 32)
    return np.packbits(np.hstack([counts > 0, counts > 1]), axis=1, bitorder="little").view(np.uint64).ravel()


def apart(ones: np.ndarray, zeros: np.ndarray, other_ones: np.ndarray, other_zeros: np.ndarray) -> np.ndarray:
    """The least distance between letter counts of two boxes, each given by the bits that all in it have, or lack."""
    return np.bitwise_count((ones & other_zeros) | (zeros & other_ones))


def _best_split(bits: np.ndarray) -> tuple[int, np.ndarray] | None:
    """The bit that cuts these letter counts most evenly, and which of them have it; none if all are equal."""
    having = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bit = int(np.abs(2 * having - len(bits)).argmin())
    if having[bit] in (0, len(bits)):
        return None
    return bit, (bits >> np.uint64(bit)) & np.uint64(1) == 1


@dataclass
class Cells:
    """A k-d tree over the letter counts of words of one length; one cell where it has no splits."""

    #: For each node the bit it asks for (-1: it is a cell) and the nodes for words without and with it.
    bit: np.ndarray = field(default_factory=lambda: np.array([-1]))
    kids: np.ndarray = field(default_factory=lambda: np.zeros((1, 2), np.int64))
    #: For each node the bits that all its words have, and those that they lack.
    ones: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))
    zeros: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint64))

    @classmethod
    def learnt(cls, bits: np.ndarray, size: float) -> Cells:
        """Split until no cell has more than ``size`` of the sampled words."""
        ask, kids, ones, zeros, open_ = [-1], [(0, 0)], [0], [0], [(0, bits)]
        while open_:
            node, own = open_.pop()
            split = _best_split(own) if len(own) > max(size, 1) else None
            if split:
                at, having = split
                ask[node], kids[node] = at, (len(ask), len(ask) + 1)
                for side, some in enumerate((own[~having], own[having])):
                    open_.append((len(ask), some))
                    ask.append(-1)
                    kids.append((0, 0))
                    ones.append(ones[node] | side << at)
                    zeros.append(zeros[node] | (1 - side) << at)
        return cls(np.array(ask), np.array(kids), np.array(ones, np.uint64), np.array(zeros, np.uint64))

    def cell_of(self, bits: np.ndarray) -> np.ndarray:
        """The node that is each word's cell."""
        node = np.zeros(len(bits), np.int64)
        while (inner := self.bit[node] >= 0).any():
            has = (bits[inner] >> self.bit[node[inner]].astype(np.uint64)) & np.uint64(1)
            node[inner] = self.kids[node[inner], has.astype(np.int64)]
        return node

    def near(self, ones: np.uint64, zeros: np.uint64, within: int) -> list[int]:
        """The cells that may hold letter counts at most ``within`` from those of a box."""
        return np.flatnonzero((apart(self.ones, self.zeros, ones, zeros) <= within) & (self.bit < 0)).tolist()


def leaves(bits: np.ndarray) -> list[np.ndarray]:
    """The places of letter counts in the leaves of their k-d tree."""
    out, open_ = [], [np.arange(len(bits))]
    while open_:
        own = open_.pop()
        split = _best_split(bits[own]) if len(own) > LEAF else None
        if split:
            open_ += [own[~split[1]], own[split[1]]]
        else:
            out += [own[k : k + LEAF] for k in range(0, len(own), LEAF)]
    return out


@dataclass
class Block:
    """Words of one length, ready for a search."""

    letters: np.ndarray
    counts: np.ndarray
    #: The places of each leaf's words, -1 behind the last, and their letter counts.
    leaf: np.ndarray
    bits: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, letters: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> Block:
        """Words stand leaf by leaf, and ``sizes`` tells how many each leaf has."""
        bits, start, place = letter_bits(letters), np.cumsum(sizes) - sizes, np.arange(LEAF)
        leaf = np.where(place < sizes[:, None], start[:, None] + place, -1)
        ones, zeros = np.bitwise_and.reduceat(bits, start), ~np.bitwise_or.reduceat(bits, start)
        return cls(letters, counts, leaf, bits[leaf], ones, zeros)

    @classmethod
    def unpacked(cls, row: pa.StructScalar) -> Block:
        words, counts, sizes = (row[k].as_py() for k in ("words", "counts", "leaves"))
        counts = np.frombuffer(counts, np.int64)
        letters = np.frombuffer(words.encode("utf-32-le"), np.uint32).reshape(len(counts), -1)
        return cls.of(letters, counts, np.frombuffer(sizes, np.int64))


def near_pairs(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a word of ``a`` and one of ``b`` that one edit turns into each other.

    The words of ``b`` are as long or one letter longer. If both are the same
    block, each pair is found once.
    """
    longer = b.letters.shape[1] - a.letters.shape[1]
    within, found = 2 - longer, [(np.zeros(0, np.int64),) * 2]
    left, right = np.nonzero(apart(a.ones[:, None], a.zeros[:, None], b.ones, b.zeros) <= within)
    if a is b:
        left, right = left[left <= right], right[left <= right]
    for k in range(0, len(left), 2048):
        p, q = left[k : k + 2048], right[k : k + 2048]
        at, x, y = np.nonzero(np.bitwise_count(a.bits[p][:, :, None] ^ b.bits[q][:, None, :]) <= within)
        i, j = a.leaf[p[at], x], b.leaf[q[at], y]
        real = (i >= 0) & (j >= 0)
        if a is b:
            real &= (p != q)[at] | (i < j)
        i, j = i[real], j[real]
        step = max(1, (1 << 22) // a.letters.shape[1])
        for s in range(0, len(i), step):
            good = _one_edit(a.letters[i[s : s + step]], b.letters[j[s : s + step]])
            found.append((i[s : s + step][good], j[s : s + step][good]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For rows of letters, whether one replaced letter, or one put into ``short``, makes them equal."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(1) == 1
    before, after = short != long[:, :-1], short != long[:, 1:]
    first = np.where(before.any(1), before.argmax(1), size)
    last = np.where(after.any(1), size - after[:, ::-1].argmax(1), 0)
    return last <= first


def _dealt(trees: dict[int, Cells]):
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            size = np.fromiter(map(len, words), np.int32, len(words))
            cell = np.zeros(len(words), np.int32)
            for length in np.unique(size).tolist():
                if length in trees:
                    own = np.flatnonzero(size == length)
                    cell[own] = trees[length].cell_of(letter_bits(letters_of(words[own].tolist())))
            yield pa.record_batch([pa.array(size), pa.array(cell), *batch.columns], ["length", "cell", "word", "n"])

    return dealt


def _blocks(trees: dict[int, Cells]):
    """Sorted words as blocks of one cell, numbered, with the cells that each must meet."""

    def block(key: tuple[int, int], number: int, words: list[str], counts: list[int]) -> dict:
        (length, cell), letters = key, letters_of(words)
        bits = letter_bits(letters)
        parts = leaves(bits)
        order = np.concatenate(parts)
        ones, zeros = np.bitwise_and.reduce(bits), ~np.bitwise_or.reduce(bits)
        meets = [(length, c) for c in trees.get(length, Cells()).near(ones, zeros, 2) if c >= cell]
        meets += [(length + 1, c) for c in trees.get(length + 1, Cells()).near(ones, zeros, 1)]
        meets = [{"length": n, "cell": c} for n, c in meets]
        return {
            "length": length,
            "cell": cell,
            "block": number,
            "words": letters[order].tobytes().decode("utf-32-le"),
            "counts": np.array(counts, np.int64)[order].tobytes(),
            "leaves": np.array([*map(len, parts)]).tobytes(),
            "meets": meets,
        }

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, number, words, counts = None, 0, [], []
        for batch in batches:
            out = []
            for length, cell, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if words and ((length, cell) != last or len(words) == BLOCK or (len(words) + 1) * length > BLOCK_LETTERS):
                    out.append(block(last, number, words, counts))
                    number, words, counts = number + 1 if (length, cell) == last else 0, [], []
                last = length, cell
                words.append(word)
                counts.append(n)
            yield pa.RecordBatch.from_pylist(out, _BLOCK)
        if words:
            yield pa.RecordBatch.from_pylist([block(last, number, words, counts)], _BLOCK)

    return blocks


_BLOCK = pa.schema(
    [
        ("length", pa.int32()),
        ("cell", pa.int32()),
        ("block", pa.int32()),
        #: One behind the other, leaf by leaf; then 64-bit numbers: how often each was seen, and the words of each leaf.
        ("words", pa.string()),
        ("counts", pa.binary()),
        ("leaves", pa.binary()),
        ("meets", pa.list_(pa.struct([("length", pa.int32()), ("cell", pa.int32())]))),
    ]
)
_BLOCK_DDL = (
    "length int, cell int, block int, words string, counts binary, leaves binary, meets array<struct<length:int,cell:int>>"
)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of two blocks with near words in the other: how many, and the one that counts most."""
    for batch in batches:
        for k in range(batch.num_rows):
            a = Block.unpacked(batch.column(0)[k])
            b = Block.unpacked(batch.column(1)[k]) if batch.column(1)[k].is_valid else a
            i, j = near_pairs(a, b)
            if not len(i):
                continue
            if a is b:
                i, j = np.concatenate([i, j]), np.concatenate([j, i])
                yield _best(a, i, a, j)
            else:
                yield _best(a, i, b, j)
                yield _best(b, j, a, i)


def _best(words: Block, i: np.ndarray, near: Block, j: np.ndarray) -> pa.RecordBatch:
    # By word, then the largest count, then the first by code points.
    order = np.lexsort((*near.letters[j].T[::-1], -near.counts[j], i))
    own, start, many = np.unique(i[order], return_index=True, return_counts=True)
    best = j[order][start]
    columns = [_texts(words.letters[own]), pa.array(many, pa.int64()), pa.array(near.counts[best]), _texts(near.letters[best])]
    return pa.record_batch(columns, ["word", "n_near", "form_n", "form"])


def _texts(letters: np.ndarray) -> pa.Array:
    size, text = letters.shape[1], letters.tobytes().decode("utf-32-le")
    return pa.array([text[k : k + size] for k in range(0, len(text), size)], pa.string())


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual spelling of every word, as (word, form, root, n, n_near, form_n).

    ``words`` has a word and how often it was seen, n; rows of one word are
    added up. Words with fewer than ``min_letters`` code points or seen fewer
    than ``min_count`` times take no part, nor do null words; a null n is 0.
    Two words are near if one inserted, deleted or replaced code point makes
    them equal, and ``n_near`` counts a word's near words. Its ``form`` is the
    near word seen most often (ties: the first by code points), if that was
    seen ``ratio`` times as often as the word itself (2 or more), else null;
    ``form_n`` tells how often. ``root`` is where forms lead, one after the
    other; a word without a form is its own.
    """
    known = words.where("word is not null").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    known = stored(known.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", F.col("n").cast("bigint")))
    total = known.count()
    rate = max(1, total // SAMPLE)
    sample = known.where(F.pmod(F.xxhash64("word"), F.lit(rate)) == 0).select("word").toArrow()["word"].to_pylist()
    by_length: dict[int, list[str]] = {}
    for word in sorted(sample):
        by_length.setdefault(len(word), []).append(word)
    trees = {length: Cells.learnt(letter_bits(letters_of(own)), CELL / rate) for length, own in by_length.items()}

    dealt = known.mapInArrow(_dealt(trees), "length int, cell int, word string, n bigint")
    blocks = stored(
        dealt.repartition("length", "cell").sortWithinPartitions("length", "cell", "word").mapInArrow(_blocks(trees), _BLOCK_DDL)
    )
    place, own = ["length", "cell", "block"], F.struct("words", "counts", "leaves")
    first = blocks.select(F.explode("meets").alias("at"), F.struct(*place).alias("first"), own.alias("a"))
    met = first.select("at.*", "first", "a").join(blocks.select(*place, own.alias("b")), ["length", "cell"])
    home = (F.col("first.length") == F.col("length")) & (F.col("first.cell") == F.col("cell"))
    itself = home & (F.col("first.block") == F.col("block"))
    found = (
        met.where(~home | (F.col("first.block") <= F.col("block")))
        # A block that meets itself is sent once.
        .select("a", F.when(~itself, F.col("b")).alias("b"))
        .mapInArrow(_met, "word string, n_near bigint, form_n bigint, form string")
    )
    best = found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word"))).alias("best")
    )
    joined = known.join(best, "word", "left")
    usual = -F.col("best.n") >= ratio * F.col("n")
    variants = stored(
        joined.select(
            "word",
            F.when(usual, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(usual, -F.col("best.n")).cast("bigint").alias("form_n"),
        )
    )
    roots = _roots(variants.where("form is not null").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Where forms lead: each round doubles the steps taken, and no chain is longer than counts can double."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        forms = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return forms
