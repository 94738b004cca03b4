"""Stages of the corpus pipeline on rows that repeat. All texts are made up for the tests."""

from collections import Counter

import corpus_pipeline
from martforge.llm import mixing, near_duplicates


def _text(name, n=40):
    return " ".join(f"{name}{k}" for k in range(n))


def test_texts_that_share_an_id_are_all_compared(documents):
    # Each text of document 7 has a near copy of its own.
    rows = [(7, _text("a")), (7, _text("b")), (8, _text("a") + " x"), (9, _text("b") + " x"), (9, _text("b") + " x"), (10, _text("c"))]
    got = near_duplicates.near_duplicates(documents(rows)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(7, 7), (7, 7), (8, 7), (9, 7), (9, 7), (10, 10)]


def test_one_copy_stays_of_repeated_rows(spark, documents):
    rows = [(1, _text("a")), (1, _text("a")), (2, _text("a")), (3, _text("b")), (3, _text("c")), (4, None), (None, _text("d"))]
    kept = corpus_pipeline.keep_one_copy(spark, documents(rows), "")
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter({row for row in rows if row[0] != 2})
    assert kept.columns == documents(rows).columns


def test_mix_takes_no_more_of_repeated_rows(documents):
    rows = [(i % 40, _text(f"s{i % 40}w", 64), None if i % 3 else "a") for i in range(80)]
    rows += [(None, _text("none", 64), "a"), (5, None, "a"), (5, "", "b")]
    docs = documents(rows)
    wanted = sum(r["taken"] for r in mixing.mix_sources(docs).collect())
    mixed = mixing.mixed_texts(docs).collect()
    got = sum(len(r["text"].split()) for r in mixed)
    assert 0 <= wanted - got <= len(rows)
    assert max(Counter((r["doc_id"], r["source"]) for r in mixed).values()) <= 4
    assert {r["text"] for r in mixed} <= {row[1] for row in rows}
