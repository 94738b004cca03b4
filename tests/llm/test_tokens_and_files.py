"""Tokens, token files, archives, mixes and vectors: round trips and brute force on small rows.

All texts, pages and vectors here are made up for the tests.
"""

import math
import os
import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martforge.llm import archives, bpe, mixing, nearest, token_files

ODD = [
    None,
    "",
    "a",
    "aaaaaaaa Mississippi's we'll 'S",
    "İstanbul ΣΑΣ. ß 123½",
    "hello<|endoftext|>World <|startoftext|>",
    "x y\x85z\x1cw 日本語 \U0001f600!!?",
    "word " * 30_000,
]


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_librarys(documents):
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("aeinorst hl.,'é") for _ in range(400)) for _ in range(60)]
    docs = documents(list(enumerate(texts))).withColumn("ids", F.lit("clash"))
    library = Tokenizer.from_file(_vocabulary())
    coded = bpe.decode_tokens(bpe.encode_texts(docs, _vocabulary()), _vocabulary())
    for r in coded.collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_a_border_fits_if_merging_keeps_it():
    coder = bpe.WordBpe(open(_vocabulary(), encoding="utf-8").read())
    draw = random.Random(2)
    tokens = [t for t in coder.ids if t.isascii() and t.isalpha()]
    pairs = [(draw.choice(tokens), draw.choice(tokens)) for _ in range(3000)]
    left, right = (np.array([coder.ids[p[k]] for p in pairs]) for k in (0, 1))
    end = coder.end
    coder.end = ""
    expected = [coder.merged(a + b) == (coder.ids[a], coder.ids[b]) for a, b in pairs]
    coder.end = end
    assert coder.fitting(left, right).tolist() == expected


def test_token_counts_across_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 4)
    os.makedirs(f"{scratch}/t")
    files = {"a": [5, 5, 2, 2, 7, 7, 7, 7, 7, 7, 7, 7, 7, 2, 9], "b": [2], "c": [], "d": [3, 3, 3, 3, 3], "e": [1, 2, 1, 2]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch}/t/{name}")
    got = {}
    for r in token_files.token_counts(spark, f"{scratch}/t", 2).orderBy("file", "document").collect():
        got.setdefault(r["file"][-1], []).append((r["document"], r["start"], r["n_tokens"], r["ended"]))
    assert got == {
        "a": [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 9, True), (3, 14, 1, False)],
        "b": [(0, 0, 0, True)],
        "d": [(0, 0, 5, False)],
        "e": [(0, 0, 1, True), (1, 2, 1, True)],
    }


def test_arc_versions_become_warc(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    page = b"<p>same page</p>" * 10
    bodies = [page, b"WARC/1.1\r\n\r\nnot a record", page, b"", "é\n\n".encode() * 60]
    for version in (1, 2):
        names = archives.FIELDS[b"%d" % version]
        about = f"{version} 0 test\n{names}\n".encode()
        out = b"filedesc://x 0.0.0.0 2024 text/plain %d\n%s\n" % (len(about), about)
        for k, body in enumerate(bodies):
            block = b"HTTP/1.1 200 OK\r\nN: %d\r\nContent-Length: %d\r\n\r\n%s" % (10 * version + k, len(body), body)
            more = b"200 - - 0 x " if version == 2 else b""
            out += b"http://h/a b%d 192.0.2.1 20240102030405 text/html %s%d\n%s\n" % (k, more, len(block), block)
        with open(f"{scratch}/arc/{version}.arc", "wb") as file:
            file.write(out)
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", key_header="N")
    rows = {int(r["N"]): r for r in archives.read_warc(spark, f"{scratch}/warc", ("N",)).collect()}
    assert len(rows) == 10
    for n, r in rows.items():
        body = bodies[n % 10]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), sha256(body).hexdigest())
        assert r["url"] == f"http://h/a b{n % 10}" and r["date"] == "2024-01-02T03:04:05Z"
        assert r["payload"] == (body if r["record_type"] == "response" else None)
    refers = {n: r["refers_to"] for n, r in rows.items() if r["record_type"] == "revisit"}
    assert refers == {12: rows[10]["record_id"], 20: rows[10]["record_id"], 22: rows[10]["record_id"], 24: rows[14]["record_id"]}


def test_seats_go_to_the_highest_quotients(spark):
    draw = random.Random(3)
    for seats in (1, 7, 100):
        votes = [draw.randrange(0, 1000) for _ in range(9)]
        rows = spark.createDataFrame([("g", i, v) for i, v in enumerate(votes)], "g string, party int, votes bigint")
        got = {r["party"]: r["quota"] for r in mixing.apportion(rows, "votes", F.lit(seats), ["g"]).collect()}
        quotients = sorted(((-v / (2 * j + 1), i) for i, v in enumerate(votes) if v for j in range(seats)))[:seats]
        assert got == {i: sum(party == i for _, party in quotients) for i in range(9)}


def test_mix_meets_targets(documents):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randrange(0, 400), draw.choice(["a", "b", "b", "b", None])) for i in range(400)]
    rows += [(900, None, "c"), (901, "", "c"), (902, "x\ty\n", "d")]
    got = mixing.mix_sources(documents(rows), shard_words=2000).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 100
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert sum({r["source"]: r["target"] for r in got}.values()) == 1.5 * sum(r["size"] for r in got)
    assert mixing.mix_sources(documents([])).count() == 0
    taken = {r["doc_id"]: r["taken"] / r["size"] for r in mixing.mix_sources(documents(rows)).collect() if r["size"]}
    assert any(n % 1 for n in taken.values())
    texts = {}
    for r in mixing.mixed_texts(documents(rows)).collect():
        texts.setdefault(r["doc_id"], []).append(r["text"])
    assert {i: len(own) for i, own in texts.items()} == {i: math.ceil(n - 0.5) for i, n in taken.items() if n > 0.5}
    assert all(dict((r[0], r[1]) for r in rows)[i] == t for i, own in texts.items() for t in own)


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centre = draw.integers(-200, 200, (4, 6))
    vectors = {i: (centre[i % 4] + draw.integers(-3, 4, 6)).tolist() for i in range(700)}
    vectors |= {i: vectors[1] for i in range(700, 1000)}
    rows = [*vectors.items(), (2000, None), (2001, [1, None, 2]), (None, [1, 2, 3])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").withColumn("score", F.lit("clash"))
    got = {}
    for r in nearest.nearest(table, F.col("vec_id") % 50 == 0, pivots=8).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    for q in range(0, 1000, 50):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        assert got[q] == {k + 1: (i, -s) for k, (s, i) in enumerate(best)}
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest(table.where("vec_id in (1, 2, 3)"), F.lit(True)).count() == 6


def test_nearest_vectors_of_a_repeated_id_come_from_other_cells(spark):
    rows = [(50, [100, 0])] * 6 + [(i, [0, 100]) for i in range(1, 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = nearest.nearest(table, F.col("vec_id") == 50, pivots=11).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(50, i, i, 0) for i in range(1, 6)]


def test_a_large_cell_is_the_work_of_many_tasks(spark, monkeypatch):
    for blocks, parts in ((1, 1), (3, 40), (24000, 4000), (1, 100000), (100000, 1)):
        rows, columns = nearest._grid(blocks, parts)
        assert rows <= blocks and columns <= parts
        assert math.ceil(blocks / rows) * math.ceil(parts / columns) <= 2 * nearest.PAIRS
    # Made-up vectors, most of them equal, in small blocks: one cell has a grid of many tasks.
    for name, size in (("BLOCK", 20), ("QUERIES", 5), ("PAIRS", 4)):
        monkeypatch.setattr(nearest, name, size)
    vectors = {i: [7, 7] if i % 5 else [i, -i] for i in range(400)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, vector array<bigint>")
    got = {}
    for r in nearest.nearest(table, F.col("vec_id") % 8 == 0, k=3, pivots=4).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in range(0, 400, 8):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:3]
        assert sorted(got[q]) == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]


def test_very_long_words_as_the_library_does():
    draw = random.Random(10)
    library = Tokenizer.from_file(_vocabulary())
    library.no_truncation()
    coder = bpe.WordBpe(open(_vocabulary(), encoding="utf-8").read())
    texts = ["".join(draw.choice("etaoinshrdlé") for _ in range(n)) for n in (bpe.SHORT - 1, bpe.SHORT, bpe.SHORT + 1, 700, 40_000)]
    texts += ["a" * 5000, "the" * 900, "", "a"]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
