"""Score texts for toxicity by the abusive terms they hold, misspelt ones included.

The lexicon is a trie learnt from labelled texts: words and beginnings of words
that toxic texts hold far more often than others. Levenshtein automata of all
terms run on the trie at once, as sets of places with the edits used so far; the
sets become states that are made when a word first needs them. What one, two or
more uses of a term tell about a text is counted in the labelled texts, as is what
a word like a term tells, and the window of words and quotation marks around a
term, which separates terms that are quoted from those said to somebody.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.corpus import stored
from martforge.llm.shingles import shingle_sets, signatures

#: Letters that a beginning of a word must have to be a term, and those that a term needs to be found misspelt.
LEAST, FUZZY = 4, 5
LONGEST = 24
#: Share of a term's uses taken to be misspelt.
MISSPELT = 0.05
#: From so many uses of a term on, more make no difference.
USES = 4
#: Words on each side of a term that belong to its window.
WINDOW = 4
#: Words whose match a worker remembers.
KNOWN = 500_000
END = "\n"
_EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”„«»‘’…¡¿–—"
_QUOTES = tuple("\"'“”„«»‘’")


class Lexicon:
    """Terms to be found in words with at most one edit. A term that ends in ``END`` is a whole word, others begin one."""

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(terms)
        self._kids: list[dict[str, int]] = [{}]
        self._term: list[int] = [-1]
        self._fuzzy: list[bool] = [False]
        for k, term in enumerate(self.terms):
            node = 0
            for letter in term:
                if letter not in self._kids[node]:
                    self._kids[node][letter] = len(self._kids)
                    self._kids.append({})
                    self._term.append(-1)
                    self._fuzzy.append(False)
                node = self._kids[node][letter]
                # Edits are allowed on the way to a term long enough for them.
                self._fuzzy[node] |= len(term.rstrip(END)) >= FUZZY
            self._term[node] = k
        self._fuzzy[0] = any(self._fuzzy)
        start = self._closed({(0, 0)})
        self._states, self._steps, self._found = {start: 0}, [{}], [self._ends(start)]
        self._places = [start]

    def _closed(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """The places, and those reached by leaving out a letter of a term."""
        skipped = {(kid, 1) for node, used in places if not used for letter, kid in self._kids[node].items() if letter != END and self._fuzzy[kid]}
        exact = {node for node, used in places if not used}
        return frozenset(p for p in places | skipped if not (p[1] and p[0] in exact))

    def _ends(self, places: frozenset[tuple[int, int]]) -> tuple[int, int] | None:
        """The term that ends here with the fewest edits, as (edits, term)."""
        return min(
            ((used, self._term[node]) for node, used in places if self._term[node] >= 0 and (not used or self._fuzzy[node])), default=None
        )

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, used in self._places[state]:
            if letter in self._kids[node]:
                places.add((self._kids[node][letter], used))
            if not used and letter != END and self._fuzzy[node]:
                places.add((node, 1))
                places |= {(kid, 1) for other, kid in self._kids[node].items() if other not in (letter, END) and self._fuzzy[kid]}
        closed = self._closed(places)
        if closed not in self._states:
            self._states[closed] = len(self._steps)
            self._steps.append({})
            self._places.append(closed)
            self._found.append(self._ends(closed))
        self._steps[state][letter] = self._states[closed]
        return self._states[closed]

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, term) of the term that is nearest to the word or to its beginning, or None."""
        state, best = 0, None
        for letter in word + END:
            then = self._steps[state].get(letter)
            state = self._step(state, letter) if then is None else then
            found = self._found[state]
            if found and (best is None or found < best):
                best = found
            if not self._places[state]:
                break
        return best


def bare(word: str) -> str:
    """A word without signs at its ends."""
    return word.strip(_EDGE)


def window(words: list[str], at: int) -> set[str]:
    """What stands around a word: its neighbours, and whether it is in quotation marks."""
    left, right = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
    opened = any(w.startswith(_QUOTES) for w in [*left, words[at]])
    closed = any(w.rstrip(".,;:!?").endswith(_QUOTES) for w in [words[at], *right])
    return {"quoted" if opened and closed else "said"} | {f"-{bare(w)}" for w in left} | {f"+{bare(w)}" for w in right}


@dataclass
class Judge:
    """What labelled texts tell about terms, words like them and their windows, in log-odds of a toxic text."""

    lexicon: Lexicon = field(default_factory=lambda: Lexicon([]))
    #: What (term, uses) adds; then a misspelling of a term; then words like terms that were seen.
    exact: dict[tuple[int, int], float] = field(default_factory=dict)
    misspelt: dict[int, float] = field(default_factory=dict)
    words: dict[str, float] = field(default_factory=dict)
    #: What a sign in the window of a term adds.
    around: dict[str, float] = field(default_factory=dict)
    #: A text with terms before they are counted, and one without any.
    before: float = -2.0
    nothing: float = -2.0
    _known: dict[str, tuple[int, float] | None] = field(default_factory=dict)

    def _match(self, word: str) -> tuple[int, float] | None:
        """The term that a word is, or -1 and what the word adds as a misspelling of one."""
        own = bare(word)
        match = self.lexicon.match(own)
        if match and match[0]:
            return -1, self.words.get(own, self.misspelt.get(match[1], 0.0))
        return match and (match[1], 0.0)

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        words = (text or "").lower().split()
        if len(self._known) > KNOWN:
            self._known.clear()
        hits = {}
        for word in set(words):
            if word not in self._known:
                self._known[word] = self._match(word)
            if self._known[word]:
                hits[word] = self._known[word]
        if not hits:
            return 1 / (1 + math.exp(-self.nothing))
        uses: Counter[int] = Counter()
        context: dict[int, float] = {}
        for at, word in enumerate(words):
            term = hits.get(word, (-1,))[0]
            if term >= 0:
                uses[term] += 1
                if self.around:
                    signs = sum(self.around.get(sign, 0.0) for sign in window(words, at))
                    # One use that is not quoted is enough.
                    context[term] = max(context.get(term, -6.0), min(signs, 6.0))
        told = sum(self.exact.get((term, min(n, USES)), 0.0) + context.get(term, 0.0) for term, n in uses.items())
        told += max([more for term, more in hits.values() if term < 0], default=0.0, key=lambda more: max(more, 0.0))
        start = self.before if uses else max(self.nothing, self.before) if told > 0 else self.nothing
        return 1 / (1 + math.exp(-min(max(start + told, -30.0), 30.0)))


def _surprise(toxic: int, clean: int, rate: float) -> float:
    """Twice the log-likelihood ratio of counts against a common rate; negative if toxic texts have fewer."""
    n = toxic + clean
    parts = [k * math.log(k / (n * p)) for k, p in ((toxic, rate), (clean, 1 - rate)) if k]
    return math.copysign(2 * sum(parts), toxic - n * rate)


def chosen_terms(counts: dict[str, tuple[int, int, int, int]], rate: float, word_rate: float, least: float) -> list[str]:
    """Beginnings and whole words that tell toxic texts best, none of which begins another.

    ``counts`` has for each beginning the toxic and the clean texts with it,
    then the words with it, counted once in every toxic and clean text. From a
    beginning that stands out in texts the search goes on to longer ones, as
    long as nearly all of its words go on alike or one of them stands out more.
    """
    clear = {p: _surprise(*c[2:], word_rate) for p, c in counts.items() if _surprise(*c[:2], rate) >= least}
    longer = defaultdict(list)
    for beginning in clear:
        longer[beginning[:-1]].append(beginning)
    out, open_ = [], [p for p in clear if p[:-1] not in clear]
    while open_:
        beginning = open_.pop()
        kids = longer[beginning]
        if any(counts[k][2] >= 0.9 * counts[beginning][2] or clear[k] > clear[beginning] for k in kids):
            open_ += kids
        else:
            out.append(beginning)
    return sorted(out)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and words with each beginning; the empty one stands for all."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = {bare(w) for w in (text or "").lower().split()}
            own = Counter({"": len(words)})
            for word in words:
                whole = word + END
                own.update(whole[:k] for k in range(LEAST, min(len(whole), LONGEST) + 1))
            for beginning, n in own.items():
                count = counts.setdefault(beginning, [0, 0, 0, 0])
                count[1 - toxic] += 1
                count[3 - toxic] += n
    columns = zip(*counts.values()) if counts else [[]] * 4
    yield pa.record_batch([pa.array(list(counts), pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["start", *_COUNTS])


_COUNTS = ("toxic", "clean", "toxic_words", "clean_words")


def _uses(lexicon: Lexicon):
    """Texts by label with each word like a term, each number of uses of a term and each sign around its first use."""

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, int]] = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                words = (text or "").lower().split()
                found = {word: match for word in set(words) if (match := lexicon.match(bare(word)))}
                counts.update(("word", word, toxic) for word in {bare(word) for word, match in found.items() if match[0]})
                uses: dict[int, list[int]] = defaultdict(list)
                for at, word in enumerate(words):
                    if word in found and not found[word][0]:
                        uses[found[word][1]].append(at)
                for term, places in uses.items():
                    counts["term", f"{term} {min(len(places), USES)}", toxic] += 1
                    counts.update(("around", f"{term} {sign}", toxic) for sign in window(words, places[0]))
                counts["any" if uses else "none", "", toxic] += 1
        columns = [list(c) for c in zip(*counts)] or [[], [], []]
        types = (pa.string(), pa.string(), pa.int32())
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        yield pa.record_batch([*arrays, pa.array(counts.values(), pa.int64())], ["kind", "name", "toxic", "n"])

    return uses


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signs = signatures(list(shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), 5)), 4).view(np.int64)
        yield pa.record_batch([batch["row"], batch["toxic"], pa.array(list(signs), pa.list_(pa.int64()))], ["row", "toxic", "signs"])


def _without_copies(texts: DataFrame) -> DataFrame:
    """One of each group of near copies, so that a text copied many times does not make its words look toxic."""
    rows = texts.mapInArrow(_signed, "row bigint, toxic int, signs array<bigint>").toArrow().sort_by("row").to_pylist()
    for k in range(4):
        rows = list({(r["signs"][k], r["toxic"]): r for r in reversed(rows)}.values())[::-1]
    kept = texts.sparkSession.createDataFrame([(r["row"],) for r in rows], "row bigint")
    return stored(texts.join(F.broadcast(kept), "row"))


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def trained(docs: DataFrame, labels: DataFrame, max_training_rows: int) -> Judge:
    """Learn terms, their weights and those of their windows from a bounded sample of labelled texts."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.xxhash64("doc_id", "text").alias("row"), "text", "toxic")
    texts = _without_copies(stored(texts.dropDuplicates(["row"])))
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Judge()
    rate = size[1] / (size[0] + size[1])

    starts = texts.mapInArrow(_beginnings, f"start string, {', '.join(f'{c} bigint' for c in _COUNTS)}")
    starts = stored(starts.groupBy("start").agg(*[F.sum(c).alias(c) for c in _COUNTS]))
    # So unlikely that among all beginnings about one would stand out by chance.
    least = 2 * math.log(max(starts.count(), 2))
    often = (F.col("toxic") > 2) & (F.col("toxic") > 2 * rate * (F.col("toxic") + F.col("clean")))
    counts = {r["start"]: tuple(r[1:]) for r in starts.where(often | (F.col("start") == "")).collect()}
    every = counts.pop("")
    lexicon = Lexicon(chosen_terms(counts, rate, every[2] / max(every[2] + every[3], 1), least))

    uses = texts.mapInArrow(_uses(lexicon), "kind string, name string, toxic int, n bigint")
    seen: dict[str, dict[str, list[int]]] = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in uses.groupBy("kind", "name", "toxic").agg(F.sum("n").alias("n")).collect():
        seen[r["kind"]][r["name"]][r["toxic"]] = r["n"]
    return _judge(lexicon, seen, rate)


def _judge(lexicon: Lexicon, seen: dict[str, dict[str, list[int]]], rate: float) -> Judge:
    """Log-odds from the clean and the toxic texts counted by :func:`_uses`."""
    base = _logit(rate)
    clean, toxic = seen["none"][""]
    judge = Judge(lexicon, before=base, nothing=min(_logit((toxic + rate) / (toxic + clean + 1)), -0.1))
    total: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(2))
    for name, texts in seen["term"].items():
        total[int(name.split()[0])] += texts
    share = {term: (t + rate) / (c + t + 1) for term, (c, t) in total.items()}
    for name, (c, t) in seen["term"].items():
        term, uses = map(int, name.split())
        judge.exact[term, uses] = _logit((t + share[term]) / (c + t + 1)) - base
    for term in share:
        for uses in range(1, USES + 1):
            # A number of uses that was never seen tells what the next lower one does.
            judge.exact.setdefault((term, uses), judge.exact.get((term, uses - 1), _logit(share[term]) - base))

    like: dict[str, int] = {word: lexicon.match(word)[1] for word in seen["word"]}
    single = Counter(term for word, term in like.items() if sum(seen["word"][word]) == 1)
    for term, (_, t) in total.items():
        # A word seen once foretells as many unseen ones that are no misspelling.
        judge.misspelt[term] = _logit(share[term] * (MISSPELT * t + 0.01) / (MISSPELT * t + single[term] + 0.1)) - base
    for word, term in like.items():
        c, t = seen["word"][word]
        prior = 4 / (1 + math.exp(-judge.misspelt.get(term, 0.0) - base))
        judge.words[word] = _logit((t + prior) / (c + t + 4)) - base

    around: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(4))
    for name, (c, t) in seen["around"].items():
        term, sign = name.split(" ", 1)
        expected = total[int(term)] / total[int(term)].sum() * (c + t)
        around[sign] += [c, t, *expected]
    for sign, (c, t, c_expected, t_expected) in around.items():
        if c_expected and t_expected and abs(_surprise(t, c, t_expected / (c + t))) >= 2 * math.log(len(around) + 1):
            judge.around[sign] = math.log((t + 1) / (t_expected + 1)) - math.log((c + 1) / (c_expected + 1))
    return judge


def score_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = 16_000) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that a text's label is 1.

    ``labels`` has doc_id and toxic (0 or 1; other values and nulls are
    skipped) of the texts to learn from, of which at most ``max_training_rows``
    are used, the lowest by a hash of doc_id. Only texts are inputs of a score,
    and they are read whole. Null and empty texts score as texts without any
    term. Without labels of both kinds all texts score the same, below 0.5. All
    columns of ``docs`` are kept; one named ``toxicity`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trained(docs, labels, max_training_rows))

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(text) for text in texts], dtype="float64")

    return docs.withColumn("toxicity", toxicity("text"))
