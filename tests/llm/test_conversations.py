"""Repairs of conversations against a search of all of them. All turns are made up for the tests."""

import random

import pytest

from martforge.llm import conversations


def _cheapest_of_all(turns, inserts=4):
    """(cost, edits) of the best repair, by trying every one with at most ``inserts`` empty turns."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    found = []

    def go(k, last, cost, edits, left):
        if k == len(turns) and last in ("", "a"):
            found.append((cost, edits))
        for role in after[last].replace("s", ""):
            if left:
                go(k, role, cost + 2, edits + "I", left - 1)
        if k < len(turns):
            initial, fault = turns[k]
            go(k + 1, last, cost + 3, edits + "D", left)
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                if initial in after[last]:
                    go(k + 1, initial, cost + more, edits + "K", left)
                for role in after[last].replace("s", ""):
                    go(k + 1, role, cost + 2 + more, edits + "R", left)

    go(0, "", 0, "", inserts)
    return min(found)


@pytest.mark.parametrize("piece", [256, 2])
def test_cheapest_repair_and_first_of_equals(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    draw = random.Random(5)
    for _ in range(400):
        turns = [(draw.choice("suaux"), draw.choice([None, None, "blank", "truncated"])) for _ in range(draw.randrange(5))]
        coded = "".join(conversations._code(*turn) for turn in turns)
        assert conversations.repair(coded) == _cheapest_of_all(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 3, "user", "So it is"), (1, 7, "assistant", " \t"),
        (2, None, "user", "Hello!"), (2, 4, "assistant", "Hi."), (3, 1, None, None), (None, 2, "user", "Who?"), (None, 3, "assistant", "Me."),
    ]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r["conv_id"]: r for r in conversations.repair_conversations(table).collect()}
    assert tuple(got[1])[1:8] == (4, 1, 1, 1, 2, 9, "KKDRD")
    assert [tuple(t) for t in got[1]["turns"]] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "So it is")]
    assert tuple(got[2])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 3, "D", [])
    assert got[None]["audit"] == "KK"


def test_long_conversation_and_empty_table(spark):
    turns = [(5, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(3001)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string").repartition(8)
    row = conversations.repair_conversations(table).head()
    assert (row["cost"], row["audit"], len(row["turns"])) == (2, "K" * 3001 + "I", 3002)
    assert row["turns"][-1]["text"] == ""
    assert conversations.repair_conversations(table.limit(0)).collect() == []
