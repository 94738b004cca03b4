"""Repair conversations so that their turns alternate: an optional system turn, then user and assistant in pairs.

A repair keeps, deletes or renames turns and puts in empty ones. Its states form a
lattice: how many turns are done, and which role the repaired conversation ended
with. Two searches by Dijkstra's method, from the start and from the end, meet in
between; all crossings of least cost are finished, and of the cheapest repairs the
one whose list of edits comes first is taken. A long conversation is searched in
pieces, from each role that one may end with to each that the next may.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits: keep, give another role, delete, insert; and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Turns that are searched at once.
PIECE = 256
#: What the repaired turns may go on with after none, a system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {
    _START: {"s": _SYSTEM, "u": _USER},
    _SYSTEM: {"u": _USER},
    _USER: {"a": _ASSISTANT},
    _ASSISTANT: {"u": _USER},
}
_DONE = (_START, _ASSISTANT)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
#: Edits that don't use up a turn, as (initial, state, next state, cost).
_INSERTS = [("I", a, b, INSERT) for a in _NEXT for b in _NEXT[a].values() if b in _ROLE]


@lru_cache(maxsize=None)
def _edits(turn: str) -> list[tuple[str, int, int, int]]:
    """Edits that use up a turn, given as its role's initial with the case or sign of :func:`_code`."""
    out = [("D", a, a, DELETE) for a in _NEXT]
    if turn != "-":
        more = TRUNCATED if turn.isupper() or turn == "?" else 0
        out += [("K", a, _NEXT[a][turn.lower()], KEEP + more) for a in _NEXT if turn.lower() in _NEXT[a]]
        out += [("R", a, b, REROLE + more) for _, a, b, _ in _INSERTS]
    return out


def _code(initial: str, fault: str | None) -> str:
    """A turn as one sign: its initial, upper-case if truncated; ``.`` and ``?`` for other roles, ``-`` if it must go."""
    if fault in ("blank", "duplicate"):
        return "-"
    known = initial in ("s", "u", "a")
    return (initial.upper() if known else "?") if fault else (initial if known else ".")


@lru_cache(maxsize=100_000)
def cheapest(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Least cost and edits from state ``start`` before the turns to one of ``ends`` behind them; of equal costs the first edits.

    Edits of no cost always use up a turn. So of nodes of equal cost those with
    fewer turns behind them go first in either direction, and a node is only
    settled when all edits that lead to it at that cost are known.
    """
    n = len(turns)
    heaps = [[(0, 0, "", start)], [(0, 0, "", end) for end in ends]]
    settled: list[dict[tuple[int, int], tuple[int, str]]] = [{}, {}]
    best: tuple[int, str] | None = None
    while heaps[0] and heaps[1]:
        if best and heaps[0][0][0] + heaps[1][0][0] > best[0]:
            break
        back = heaps[1][0][0] < heaps[0][0][0]
        own, other = settled[back], settled[not back]
        cost, done, edits, state = heappop(heaps[back])
        at = n - done if back else done
        if (at, state) in own:
            continue
        own[at, state] = cost, edits
        crossings = [(cost, edits, (at, state))]
        used = at - 1 if back else at
        steps = [(step, 1) for step in _edits(turns[used])] if 0 <= used < n else []
        for (initial, a, b, price), turn in steps + [(step, 0) for step in _INSERTS]:
            if (b if back else a) == state:
                whole = initial + edits if back else edits + initial
                heappush(heaps[back], (cost + price, done + turn, whole, a if back else b))
                crossings.append((cost + price, whole, (at - turn, a) if back else (at + turn, b)))
        for total, some, node in crossings:
            if node in other:
                rest, others = other[node]
                found = total + rest, others + some if back else some + others
                best = min(best, found) if best else found
    return best


def repair(turns: str) -> tuple[int, str]:
    """Least cost and edits for a whole conversation."""
    live = {_START: (0, "")}
    for k in range(0, max(len(turns), 1), PIECE):
        piece, last = turns[k : k + PIECE], k + PIECE >= len(turns)
        reached: dict[int, tuple[int, str]] = {}
        for state, (cost, edits) in live.items():
            for ends in [_DONE] if last else [(end,) for end in _NEXT]:
                if found := cheapest(piece, state, ends):
                    whole = cost + found[0], edits + found[1]
                    reached[ends[0]] = min(reached.get(ends[0], whole), whole)
        live = reached
    return live[_START]


def repaired(turns: list[tuple[str | None, str | None]], edits: str) -> list[dict[str, str | None]]:
    """The turns (role, text) after the edits."""
    out, left, state = [], iter(turns), _START
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = _NEXT[state][role[0]] if edit == "K" else next(b for b in _NEXT[state].values() if b in _ROLE)
        out.append({"role": role if edit == "K" else _ROLE[state], "text": text})
    return out


def _judged(conv_id: Any, rows: list[tuple[int | None, str | None, str | None]]) -> dict[str, Any]:
    faults: dict[str | None, int] = {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}
    seen, codes = set(), []
    for _, role, text in rows:
        fault, content = None, (text or "").encode().strip(b" \t\n\v\f\r")
        if not content:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif content[-1:] not in (b".", b"!", b"?"):
            fault = "truncated"
        seen.add((role, text))
        faults[fault] += 1
        codes.append(_code((role or "")[:1], fault))
    initials = [(role or "")[:1] for _, role, _ in rows]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = repair("".join(codes))
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults["blank"],
        "duplicate": faults["duplicate"],
        "truncated": faults["truncated"],
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "turns": repaired([row[1:] for row in rows], audit),
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation with its faults, the cheapest repair and the repaired turns.

    ``turns`` has conv_id, turn, role and text. A conversation's rows count in
    the order of ``turn``, nulls first, then of role and text. Returns conv_id;
    ``gaps``, the turn numbers missing between the first and the last;
    how many rows are ``blank`` (no text), ``duplicate`` (role and text as
    before) and ``truncated`` (no end of a sentence), each row counted once, in
    this order; ``illegal``, the neighbours whose roles may not follow each
    other; ``cost`` and ``audit``, an initial for each edit (Keep, Rerole,
    Delete, Insert); and ``turns`` with role and text. Blank and duplicate rows
    are always deleted. A null text is blank, and a null role is never kept. An
    empty result is a valid repair. Rows without a conv_id are one conversation.

    A conversation becomes one row, so a task holds one at a time, whatever
    their number.
    """
    kind = turns.schema["conv_id"].dataType
    faults = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    declared = f"conv_id {kind.simpleString()}, {', '.join(f'{c} bigint' for c in faults)}, audit string, turns array<struct<role:string,text:string>>"

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last, out, held, schema = [], None, [], 0, None
        for batch in batches:
            if schema is None:
                schema = pa.schema([
                    batch.schema.field("conv_id"),
                    *[(c, pa.int64()) for c in faults],
                    ("audit", pa.string()),
                    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                ])
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and conv_id != last:
                    out.append(_judged(last, rows))
                    rows = []
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, held = [], 0
                last = conv_id
                rows.append(row)
                held += len(row[2] or "")
        if rows:
            out.append(_judged(last, rows))
            yield pa.RecordBatch.from_pylist(out, schema)

    ordered = turns.select("conv_id", F.col("turn").cast("bigint"), "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(judged, declared)
