"""Encode texts with a byte-pair vocabulary, and decode them.

A text is normalised and split into words. Greedy longest match proposes the
tokens of each new word. The proposal is what merging by rank gives exactly if
that holds for every two neighbours, so array operations check all neighbouring
pairs of many words at once, and only words with a failing pair are merged step
by step, many words in each step. Known words come from a table that each task
keeps.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: Words whose tokens a task remembers.
KNOWN = 200_000
#: Letters up to which words are merged together.
SHORT = 64
#: Texts whose new words are checked together.
TOGETHER = 128
#: Blocks on which all versions of Unicode agree, and Python with the tokenizers library.
_SETTLED = re.compile("[\x00-\x1b\x20-\u0557\u2010-\u2027\u2030-\u205e\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]*")
_NEVER = 1 << 30


class WordBpe:
    """The tokens of words under a vocabulary of merges with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        library = Tokenizer.from_str(definition)
        self._normal = library.normalizer.normalize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._split = regex.compile(pattern)
        # The kinds stand inside character classes, so the library's letters can take their place.
        for kind in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(kind, _ranges(kind))
        self._split_any = regex.compile(pattern)
        self._added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.letter_of = _byte_letters()

        pairs = [m if isinstance(m, list) else m.split(" ", 1) for m in model["merges"]]
        n = max(*self.ids.values(), *self.added.values()) + 1
        # When a token is made, and of which two; single letters are there from the start.
        self.made, self.left, self.right = np.full(n, -1, np.int64), np.full(n, -1), np.full(n, -1)
        keys = np.empty(len(pairs), np.int64)
        for rank, (a, b) in enumerate(pairs):
            left, right, whole = self.ids[a], self.ids[b], self.ids[a + b]
            self.made[whole], self.left[whole], self.right[whole] = rank, left, right
            keys[rank] = left * n + right
        self._rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self._width, self._by_key = n, np.argsort(keys)
        self._keys = keys[self._by_key]
        self._whole = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        # Tokens as they stand in words that each end in a line feed.
        self._size, self._longest = np.zeros(n, np.int64), Automaton()
        for token, i in self.ids.items():
            spelled = token.removesuffix(self.end) + "\n" if self.end and token.endswith(self.end) else token
            self._size[i] = len(spelled)
            self._longest.add_word(spelled, i)
        self._longest.make_automaton()
        # The tokens of single letters, inside a word and at its end.
        letters = self.letter_of.values()
        self._letter = np.zeros((2, max(map(ord, letters)) + 1), np.int64)
        for letter in letters:
            self._letter[:, ord(letter)] = self.ids[letter], self.ids[letter + self.end]
        self._forget()

    def _forget(self) -> None:
        #: The place of each known word; a word's tokens stand in _tokens from _start on.
        self._known: dict[str, int] = {}
        self._tokens, self._start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def words(self, text: str) -> Iterator[str]:
        """The text's words, added tokens among them as they are."""
        for k, part in enumerate(self._added.split(text) if self._added else [text]):
            if k % 2:
                yield part
            else:
                yield from self._plain_words(part)

    def _plain_words(self, text: str) -> list[str]:
        """Words in composed, lower-case letters; no word holds a blank, so blanks may stay as they are."""
        if _SETTLED.fullmatch(text):
            # Lower-casing goes letter by letter, so a final sigma has no form of its own.
            return self._split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return self._split_any.findall(self._normal(text))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        texts = iter(texts)
        while some := [list(self.words(text)) for text in islice(texts, TOGETHER)]:
            if len(self._known) > KNOWN:
                self._forget()
            self._learn(sorted(word for word in set().union(*some) if word not in self._known))
            places = np.fromiter(map(self._known.__getitem__, chain.from_iterable(some)), np.int64)
            start = self._start[places]
            ends = np.cumsum(self._start[places + 1] - start)
            before = np.append(0, ends)
            tokens = self._tokens[np.repeat(start - before[:-1], np.diff(before)) + np.arange(before[-1])]
            yield from np.split(tokens, before[np.cumsum([len(own) for own in some])[:-1]])

    def _learn(self, new: list[str]) -> None:
        if not new:
            return
        spelled = [word.encode().decode("latin-1").translate(self.letter_of) for word in new]
        flat, owner, fails = self._longest_matches(spelled)
        inside = owner[1:] == owner[:-1]
        fails[owner[1:][inside][~self.fitting(flat[:-1][inside], flat[1:][inside])]] = True
        others: dict[int, Sequence[int]] = {k: [self.added[word]] for k, word in enumerate(new) if word in self.added}
        fails[list(others)] = True
        short = [k for k in np.flatnonzero(fails).tolist() if k not in others and len(spelled[k]) <= SHORT]
        others |= zip(short, self._merged_together([spelled[k] for k in short]), strict=True)
        others |= {k: self.merged(spelled[k]) for k in np.flatnonzero(fails).tolist() if k not in others}
        # The tokens of all words, in the order of the words.
        right = ~fails[owner]
        owner = np.append(owner[right], np.repeat([*others], [len(tokens) for tokens in others.values()]).astype(np.int64))
        flat = np.append(flat[right], np.fromiter(chain.from_iterable(others.values()), np.int64))
        self._tokens = np.append(self._tokens, flat[np.argsort(owner, kind="stable")].astype(np.int32))
        self._start = np.append(self._start, self._start[-1] + np.cumsum(np.bincount(owner, minlength=len(new))))
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))

    def _longest_matches(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From the left, the longest token at each place of all words; their words; and which words they don't fill.

        A word isn't filled where the last letters are only a token inside of words.
        """
        found = list(self._longest.iter_long("\n".join(words) + "\n"))
        tokens = np.fromiter((token for _, token in found), np.int64, len(found))
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.searchsorted(np.cumsum(size), np.fromiter((end for end, _ in found), np.int64, len(found)), side="right")
        return tokens, owner, np.bincount(owner, self._size[tokens], len(words)) != size

    def fitting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging by rank leaves the border between two neighbouring tokens alone, for many pairs at once.

        Goes back in time from the finished tokens: at each moment the pieces
        that touch the border must not have had a merge that came before the
        next merge of either of them.
        """
        fits = np.ones(len(left), bool)
        open_ = np.arange(len(left))
        a, b = left.copy(), right.copy()
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(open_):
            rank = self._ranks(a, b)
            # Of equal merges the left one goes first.
            crossed = (rank < until_a) & (rank <= until_b) & (rank < _NEVER)
            fits[open_[crossed]] = False
            later = self.made[a] > self.made[b]
            goes_on = ~crossed & (np.maximum(self.made[a], self.made[b]) >= 0)
            # Equal only for two of one token: the right one was made last.
            until_a, until_b = np.where(later, self.made[a], until_a), np.where(later, until_b, self.made[b])
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
            open_, a, b, until_a, until_b = (x[goes_on] for x in (open_, a, b, until_a, until_b))
        return fits

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._by_key[at], _NEVER)

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all letters, and where each word begins."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(word) for word in words])
        tokens = self._letter[0][code]
        if self.end:
            tokens[ends - 1] = self._letter[1][code[ends - 1]]
        return tokens, np.append(0, ends[:-1])

    def _merged_together(self, words: list[str]) -> list[list[int]]:
        """Tokens of many words by merging neighbours, one merge of each word at a time."""
        out: list[list[int]] = [[]] * len(words)
        if not words:
            return out
        tokens, start = self._letters(words)
        word = np.arange(len(words))
        while len(word):
            rank = np.append(self._ranks(tokens[:-1], tokens[1:]), _NEVER)
            rank[start[1:] - 1] = _NEVER
            # Lowest rank first, then the leftmost.
            best = np.minimum.reduceat(rank * len(rank) + np.arange(len(rank)), start)
            at, goes_on = best % len(rank), best // len(rank) < _NEVER
            size = np.diff(np.append(start, len(tokens)))
            for k, a, n in zip(word[~goes_on].tolist(), start[~goes_on].tolist(), size[~goes_on].tolist(), strict=True):
                out[k] = tokens[a : a + n].tolist()
            at = at[goes_on]
            tokens[at] = self._whole[rank[at]]
            stays = np.repeat(goes_on, size)
            stays[at + 1] = False
            tokens, word, size = tokens[stays], word[goes_on], size[goes_on] - 1
            start = np.cumsum(size) - size
        return out

    def merged(self, letters: str) -> tuple[int, ...]:
        """Tokens of a long word by merging its neighbours, lowest rank and leftmost first, from a heap of merges."""
        tokens = self._letters([letters])[0]
        ranks = self._ranks(tokens[:-1], tokens[1:]).tolist()
        tokens, n = tokens.tolist(), len(tokens)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank < _NEVER]
        heapify(heap)
        ranks.append(_NEVER)
        while heap:
            rank, at = heappop(heap)
            if ranks[at] != rank:
                continue
            gone = after[at]
            tokens[at], after[at] = int(self._whole[rank]), after[gone]
            tokens[gone], ranks[gone] = -1, _NEVER
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                right = after[left] if left >= 0 else n
                if left < 0 or right >= n:
                    if left >= 0:
                        ranks[left] = _NEVER
                    continue
                ranks[left] = self._rank_of.get(tokens[left] * self._width + tokens[right], _NEVER)
                if ranks[left] < _NEVER:
                    heappush(heap, (ranks[left], left))
        return tuple(token for token in tokens if token >= 0)


@cache
def _ranges(kind: str) -> str:
    """What stands in a character class for all letters that the tokenizers library counts as ``kind``."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    runs = Split(Regex(kind + "+"), "removed", invert=True).pre_tokenize_str(every)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(others)}


@cache
def _coder(definition: str) -> WordBpe:
    """One for each worker, whose tasks share the words it knows."""
    return WordBpe(definition)


@cache
def _names(definition: str) -> np.ndarray:
    """The token of each id, all that decoding needs of a vocabulary; empty for ids without one."""
    spec = json.loads(definition)
    token_of = {i: token for token, i in spec["model"]["vocab"].items()}
    token_of |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    return np.array([token_of.get(i, "") for i in range(max(token_of) + 1)], object)


def _in_parts(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches, few at a time, so that a worker holds Python objects of a few texts only."""
    for batch in batches:
        for start in range(0, len(batch), TOGETHER):
            yield batch.slice(start, TOGETHER)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, read on the driver: from a local path, or by Spark from any other store."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).head()[0]


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the column ``text``.

    ``vocabulary`` is the path of a JSON file of the tokenizers library: a BPE
    model with word ends behind the normaliser NFC, white space, lower case.
    Null and empty texts have no tokens. Texts are encoded whole. All columns
    are kept; one named ``ids`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, vocabulary))

    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(sent.value)
        for some in _in_parts(texts):
            ends, out = [0], []
            for tokens in coder.encode(text or "" for text in some.to_pylist()):
                out.append(tokens)
                ends.append(ends[-1] + len(tokens))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*out, np.zeros(0, np.int32)])))

    return docs.withColumn("ids", ids("text"))


def decode_tokens(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with ``decoded``, the text of the column ``ids``: its tokens with a space between them, null for null."""
    sent = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(tokens.sparkSession, vocabulary))

    @F.arrow_udf("string")
    def decoded(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        name_of = _names(sent.value)
        for some in _in_parts(ids):
            # Null rows have no values in flatten(), and no length here.
            lengths = some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat, ends = name_of[some.flatten().to_numpy()], [0, *np.cumsum(lengths).tolist()]
            texts = (" ".join(flat[a:b].tolist()) for a, b in zip(ends, ends[1:]))
            yield pa.array([text if known else None for text, known in zip(texts, some.is_valid().to_pylist(), strict=True)], pa.string())

    return tokens.withColumn("decoded", decoded("ids"))
