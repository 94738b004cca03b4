"""Scores, rules and repeats of texts, compared with plain computations on small rows.

All texts here are made up for the tests.
"""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from martforge.llm import line_dedup, line_frequency, lm_scoring, near_duplicates, quality
from martforge.llm.corpus import in_fold


def _sentence(draw, n, words="the cat sat on a mat while rain fell over grey hills and dogs slept"):
    return " ".join(draw.choice(words.split()) for _ in range(n))


def test_language_model_beats_unigrams_on_held_out_order(documents):
    draw = random.Random(1)
    # Each word but the first follows from the one before it.
    cycle = "one two three four five six seven eight".split()
    rows = [(i, " ".join(cycle[(s + k) % 8] for k in range(60))) for i in range(300) for s in [draw.randrange(8)]]
    rows += [(1000, None), (1001, ""), (1002, "never Seené words"), (1002, "never Seené words")]
    docs = documents(rows).withColumn("score", F.lit("clash"))
    got = lm_scoring.score_texts(docs, F.col("doc_id") % 10 == 0, rounds=2).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 300]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)

    train = [t for i, t in rows if i % 10]
    counts = Counter(w for t in train for w in (t or "").lower().split())
    n, v = sum(counts.values()) + len(train), len(counts) + 1
    for r in got:
        text = dict(rows)[r["doc_id"]]
        c = [counts[w] for w in (text or "").lower().split()] + [len(train)]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(c), sum(x > 0 for x in c), n)
        assert math.isclose(r["base_score"], sum(math.log10((x + 0.1) / (n + 0.1 * (v + 1))) for x in c), rel_tol=1e-9)


def test_language_model_without_frequent_words_or_texts(documents):
    rows = [(i, f"w{i} w{i + 1}") for i in range(30)]
    joined = lm_scoring.score_texts(documents(rows), F.lit(False), frequent_words=3, output_words=2).collect()
    whole = lm_scoring.score_texts(documents(rows), F.lit(False)).collect()
    key = lambda r: (r["doc_id"], r["n_known"], round(r["base_score"], 9))
    assert sorted(map(key, joined)) == sorted(map(key, whole))
    assert lm_scoring.score_texts(documents([]), F.lit(False)).count() == 0


def test_unit_probabilities_add_up_to_one():
    import numpy as np

    model = lm_scoring.LogBilinear.start(np.full(20, 0.05), 3)
    near, far, norm = model.tables()
    total = np.exp(near[:, None, :] + far[None, :, :] - norm[:, :, None]).sum(2)
    assert np.allclose(total, 1, atol=1e-4)


def test_quality_on_held_out_texts(spark, documents):
    draw = random.Random(2)
    # Junk is the same words with symbols behind them.
    good = [(i, _sentence(draw, 80)) for i in range(0, 400, 2)]
    junk = [(i, _sentence(draw, 80).replace(" ", "%%% ")) for i in range(1, 400, 2)]
    docs = documents([*good, *junk, (900, None), (901, ""), (902, "x " * 50_000)])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(5, None), (7, 9)], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, labels.where(~in_fold(labels["doc_id"], 5)))
    rows = {r["doc_id"]: r["quality_score"] for r in scored.collect()}
    assert len(rows) == 403 and all(0 <= s <= 1 for s in rows.values())
    held = [r["doc_id"] for r in labels.where(in_fold(labels["doc_id"], 5)).collect()]
    assert held and all((rows[i] >= 0.5) == (i % 2 == 0) for i in held)
    assert quality.score_quality(documents([(1, "a")]), labels.limit(0)).head()["quality_score"] > 0.3


def test_a_very_common_line_leaves_all_documents_but_one(documents):
    # Made up: one line is in every document, so it is hot; others are in a few, and odd ids lose nothing else.
    common = "a line that every document holds"
    rows = [(i, f"{common}\nown line of document number {i}" + (f"\nshared by a few documents {i // 10}" if i % 2 == 0 else "")) for i in range(3000)]
    rows += [(None, common), (5000, "only lines of its own\n\n")]
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(documents(rows)).collect()}
    assert len(got) == 3002 and got[5000]["n_dropped"] == 0 and got[5000]["n_lines"] == 3 and got[5000]["text"] == "only lines of its own\n\n"
    assert got[None]["text"] == "" and got[None]["n_dropped"] == 1
    for i in range(3000):
        lines = rows[i][1].split("\n")
        stay = [line for k, line in enumerate(lines) if k == 1 or (k == 0 and i == 2999) or (k == 2 and i % 10 == 8)]
        assert (got[i]["text"].split("\n"), got[i]["n_lines"], got[i]["n_dropped"]) == (stay, len(lines), len(lines) - len(stay))


def test_shared_lines_stay_in_one_document(documents):
    line, other = "A line that several documents share", "a line that only two documents share"
    rows = [
        (1, f"{line}\nown one\n{other}"),
        (2, f"  {line.upper()}\t\n{line}"),
        (3, f"{line}\n{line}\r\nshort"),
        (4, other),
        (5, None),
        (6, ""),
        (7, "short\nshort"),
        (8, "short"),
    ]
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(documents(rows).withColumn("n_lines", F.lit("x"))).collect()}
    assert got[1]["text"] == f"own one\n{other}" and (got[1]["n_lines"], got[1]["n_dropped"]) == (3, 1)
    assert got[2]["text"] == "" and got[2]["n_dropped"] == 2
    assert got[3]["text"] == rows[2][1] and got[3]["n_dropped"] == 0
    assert [got[i]["text"] for i in (4, 5, 6, 7, 8)] == [other, "", "", "short\nshort", "short"]
    assert line_dedup.drop_shared_lines(documents([])).count() == 0


def test_quality_rules_match_plain_counts(documents):
    draw = random.Random(3)
    rows = [(i, "\n".join(_sentence(draw, 12) for _ in range(6))) for i in range(20)]
    rows += [(50, None), (51, ""), (52, " \n\n "), (53, "a b"), (54, "x y z " * 3000), (55, "a|b <c>\na|b <c>\n\n\n# é")]
    for r in line_frequency.judge_documents(documents(rows)).collect():
        text = dict(rows)[r["doc_id"]] or ""
        words = text.split()
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            if seen[tuple(words[k : k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words),
            sum(map(len, words)),
            len(lines) - len(set(lines)),
            len(covered),
        )
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_documents_of_boilerplate_are_rejected(documents):
    draw = random.Random(4)
    menu = _sentence(draw, 60)
    rows = [(i, menu, None) for i in range(30)] + [(100 + i, _sentence(draw, 60), None) for i in range(30)]
    rows += [(200, menu, "other")]
    # Random sentences of few words repeat windows; this test is about lines alone.
    got = {r["doc_id"]: r["kept"] for r in line_frequency.judge_documents(documents(rows), max_repeated=1.0).collect()}
    assert not any(got[i] for i in range(30)) and all(got[100 + i] for i in range(30)) and got[200]


def test_boilerplate_is_found_in_a_large_host(documents):
    draw = random.Random(6)
    menu = _sentence(draw, 60)
    rows = [(i, menu) for i in range(21)] + [(100 + i, _sentence(draw, 60)) for i in range(600)]
    got = {r["doc_id"]: r["kept"] for r in line_frequency.judge_documents(documents(rows), max_repeated=1.0).collect()}
    assert not any(got[i] for i in range(21)) and all(got[100 + i] for i in range(600))


def test_texts_are_returned_without_boilerplate(documents):
    rows = [(i, f"Home | News\n\nown {i}\n  home | news\t\nend {i}\n", "a") for i in range(25)]
    rows += [(7, "Home | News\nother", "a"), (7, "Home | News\nother", "b"), (7, "Home | News\nother", "b"), (None, "x\n", "a"), (90, None, "a")]
    got = Counter((r["doc_id"], r["text"]) for r in line_frequency.judge_documents(documents(rows)).collect())
    wanted = [(i, f"\nown {i}\nend {i}\n") for i in range(25)]
    wanted += [(7, "other"), (7, "Home | News\nother"), (7, "Home | News\nother"), (None, "x\n"), (90, None)]
    assert got == Counter(wanted)


def test_near_duplicates_match_all_pairs(documents):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    rows, i = [], 0
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([6, 40, 200]))]
        for _ in range(draw.choice([1, 3, 40])):
            text = list(base)
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((i, " ".join(text).upper() if i % 2 else " ".join(text)))
            i += 1
    rows += [(900, None), (901, "  "), (902, "a b"), (903, "A  b"), (904, ""), (905, "a b c")]
    sets = {}
    for key, text in rows:
        own = (text or "").lower().split()
        sets[key] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    got = near_duplicates.near_duplicates(documents(rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    sizes = defaultdict(int)
    for r in got:
        sizes[r["component_id"]] += 1
    assert max(sizes.values()) > 3
    assert near_duplicates.near_duplicates(documents([])).count() == 0
