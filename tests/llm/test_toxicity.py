"""Toxicity on texts made up for the tests, with invented words in place of abusive ones."""

import random

import pytest
from pyspark.sql import functions as F

from martforge.llm import toxicity
from martforge.llm.toxicity import END, Lexicon

PLAIN = "the cat sat on a mat while rain fell over grey hills and dogs slept near warm stoves".split()


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_finds_terms_with_one_edit():
    draw = random.Random(6)
    terms = ["abbac" + END, "caba" + END, "bbcca", "ccccc" + END]
    lexicon = Lexicon(terms)
    assert lexicon.terms == sorted(terms)
    for _ in range(4000):
        word = "".join(draw.choice("abc") for _ in range(draw.randrange(9)))
        wanted = []
        for k, term in enumerate(sorted(terms)):
            bare = term.rstrip(END)
            options = [word] if term.endswith(END) else [word[:n] for n in range(len(word) + 1)]
            edits = min(_edits(option, bare) for option in options)
            if edits <= (len(bare) >= toxicity.FUZZY):
                wanted.append((edits, k))
        assert lexicon.match(word) == min(wanted, default=None), word


def _texts(draw, n, said):
    return [" ".join(words[:9] + [said(draw)] + words[9:]) for _ in range(n) for words in [[draw.choice(PLAIN) for _ in range(18)]]]


@pytest.fixture
def learnt(spark, documents):
    """Texts with an invented insult, plain texts and texts that only quote it; then texts to be judged."""
    draw = random.Random(7)
    toxic = _texts(draw, 150, lambda d: d.choice(["you grobnik", "you zlampet", "these Grobnik!"]))
    plain = _texts(draw, 400, lambda d: d.choice(PLAIN))
    quoted = _texts(draw, 60, lambda d: f'he wrote "{d.choice(["grobnik", "zlampet"])}" there')
    others = ["you are a grobnk , all of you", 'they said he wrote "grobnik" there once', "the cat sat", "", None, "cat " * 60_000 + "you zlampet now", "GROBNIK"]
    docs = documents(list(enumerate([*toxic, *plain, *quoted, *others]))).withColumn("toxicity", F.lit("clash"))
    labels = [(k, int(k < 150)) for k in range(610)] + [(3, None), (700, 1), (None, 1), (4, 7)]
    return docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_abuse_is_told_from_quotation_and_misspelling_found(learnt):
    docs, labels = learnt
    got = toxicity.score_toxicity(docs, labels)
    assert got.columns == docs.columns
    scores = {r["doc_id"]: r["toxicity"] for r in got.collect()}
    assert len(scores) == 617 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[k] >= 0.5) == (k < 150) for k in range(610)) >= 600
    assert [scores[k] >= 0.5 for k in range(610, 617)] == [True, False, False, False, False, True, True]


def test_without_labels_or_texts(learnt):
    docs, labels = learnt
    scores = {r["toxicity"] for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()}
    assert len(scores) == 1 and scores.pop() < 0.5
    assert toxicity.score_toxicity(docs.limit(0), labels).collect() == []
