"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from martforge.llm import spelling


def _near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _plain(counts, ratio=2):
    """(form, root, n_near) of every word, by comparing all."""
    near = {w: [x for x in counts if x != w and _near(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), len(near[w])) for w in counts}


@pytest.fixture
def small_cells(monkeypatch):
    """Cells, blocks and leaves so small that a few hundred words fill many."""
    monkeypatch.setattr(spelling, "CELL", 24)
    monkeypatch.setattr(spelling, "BLOCK", 16)
    monkeypatch.setattr(spelling, "LEAF", 4)


def test_variants_equal_a_comparison_of_all_pairs(spark, small_cells):
    draw = random.Random(4)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randrange(5, 8))) for _ in range(500)}
    counts = {word: draw.randrange(3, 60) for word in words} | {"z" * 3000: 9, "z" * 2999: 4, "äöüß😀": 3, "äöüß": 80}
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 9), ("once", None), ("rarely", 2), ("rarely", None)]
    got = {r["word"]: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()}
    counts.pop("äöüß")
    plain = _plain(counts)
    assert {w: (r["form"], r["root"], r["n_near"]) for w, r in got.items()} == plain
    assert all((r["n"], r["form_n"]) == (counts[w], counts.get(r["form"])) for w, r in got.items())
    assert any(form and root != form for form, root, _ in plain.values())


def test_words_with_the_same_letters_fill_several_blocks(spark, small_cells):
    words = {"".join(random.Random(k).sample("abcdef", 6)) for k in range(300)}
    table = spark.createDataFrame([(w, 3) for w in [*words, *(w + "x" for w in words)]], "word string, n bigint")
    got = {r["word"]: r["n_near"] for r in spelling.spelling_variants(table).collect()}
    assert got == {w: 1 for w in [*words, *(w + "x" for w in words)]}


def test_words_of_documents(spark, documents):
    rows = [(1, "Élan élan, ÉLAN it's a×b İx"), (2, None), (3, ""), (4, "12 ;"), (4, "a" * 200_000 + " b")]
    got = {(r["doc_id"], r["word"]): r["n"] for r in spelling.document_words(documents(rows)).collect()}
    once = [(1, "élan"), (1, "it"), (1, "s"), (1, "a×b"), (1, "x"), (4, "a" * 200_000), (4, "b")]
    assert got == {(1, "Élan"): 2} | dict.fromkeys(once, 1)


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert spelling.spelling_variants(empty).collect() == []
    extra = spark.createDataFrame([("words", 5, "f")], "word string, n bigint, form string")
    assert spelling.spelling_variants(extra.select("word", F.col("n"), "form")).head()["root"] == "words"
