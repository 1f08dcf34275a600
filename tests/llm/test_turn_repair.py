"""The turns in this file are made up for the tests."""
import heapq
import itertools
import random

import pytest

from quayside.llm import turn_repair
from quayside.llm.turn_repair import repair_conversations, text_digests


def cheapest(turns):
    """Cost and edits by trying them in order of cost, then of their initials. Turns are (role's initial, fault)."""
    heap, seen = [(0, "", 0, "start")], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(turns) and state in ("start", "a"):
            return cost, audit
        due = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, due))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
            if fault in ("", "truncated"):
                cost += fault != ""
                heapq.heappush(heap, (cost + 2, audit + "R", at + 1, due))
                if role == due or role == "s" and state == "start":
                    heapq.heappush(heap, (cost, audit + "K", at + 1, role))


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_equals_a_search_by_cost(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    pick = random.Random(3)
    roles, rows, expected = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}, [], {}
    for conv in range(150):
        turns = [(pick.choice("suuaaat"), pick.choice(["", "", "", "truncated", "blank"])) for _ in range(pick.randint(1, 12))]
        rows += [(conv, n, roles[r], {"": f"Number {n}.", "truncated": f"Number {n}", "blank": "\t "}[f]) for n, (r, f) in enumerate(turns)]
        expected[conv] = cheapest(turns)
    report, _ = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(7))
    assert {r.conv_id: (r.cost, r.audit) for r in report.collect()} == expected


def test_reruns_stop_where_costs_differ_by_a_constant():
    for turns in map("".join, itertools.product("suaxU-", repeat=4)):
        for vector, (to, constant) in zip(turn_repair.vectors(), turn_repair.transfers(turns)):
            borders, taken = turn_repair.search(turns, vector)
            assert (turn_repair.vectors()[to], constant) == (borders[0], taken[0])


def test_odd_rows_and_repaired_text(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi"),
            (None, 0, "user", "Who?"), (2, None, None, None), (3, 7, "assistant", "Well. \n"), (3, None, "user", "First."), (4, 0, "user", "x" * 300_000 + ".")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, pos string")
    report, repaired = repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"), None: (0, 0, 0, 0, 0, 2, "KI"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 0, 2, "KI")}
    texts = {}
    for r in repaired.orderBy("place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text[:10]))
    assert texts == {1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi")], None: [("user", "Who?"), ("assistant", "")],
                     3: [("user", "First."), ("assistant", "Well. \n")], 4: [("user", "x" * 10), ("assistant", "")]}
    assert {r.conv_id for r in text_digests(repaired).collect()} == {1, None, 3, 4}
    empty, none = repair_conversations(turns.limit(0))
    assert empty.count() == none.count() == 0
