"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from surveyspark.llm import repair
from surveyspark.llm.repair import repair_conversations, repair_report

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines, from (role, text, fault), cheapest first and
    then by alphabet."""
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, at, state, lines = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, edits, list(lines)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        for role in "ua":
            if (state, role) in NEXT:
                heapq.heappush(heap, (cost + 5, edits + "I", at, NEXT[state, role], (*lines, NAMES[role] + ":")))
        if at < len(turns):
            name, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, state, lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            if (state, name[:1]) in NEXT:
                heapq.heappush(heap, (cost, edits + "K", at + 1, NEXT[state, name[:1]], (*lines, f"{name}:{text}")))
            for role in "ua":
                if (state, role) in NEXT:
                    heapq.heappush(heap, (cost + 1, edits + "R", at + 1, NEXT[state, role], (*lines, f"{NAMES[role]}:{text}")))


@pytest.mark.parametrize("chunk", [4096, 4])
def test_same_as_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(repair, "CHUNK", chunk)
    rng = random.Random(chunk)
    # invented chat turns, most of them faulty
    kinds = [["user", "assistant"], ["user", "assistant", "system", "tool", "", "user"], ["system"], ["user"]]
    texts = [["One {}.", "Two {}!", "Cut {}"], ["Same.", " \t\n", "", "Open", "Done {}?"], ["Cut {}"], ["Fine {}."]]
    rows = []
    for conv in range(60):
        roles, said = kinds[conv % 4], texts[conv // 4 % 4]
        rows += [(conv, turn, rng.choice(roles), rng.choice(said).format(turn)) for turn in range(rng.choice([1, 3, 9, 40]))]
    got = {r.conv_id: r for r in repair_report(repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))).collect()}
    for conv in range(60):
        turns, seen = [], set()
        for _, _, role, text in (r for r in rows if r[0] == conv):
            end = text.strip(" \t\n")[-1:]
            turns.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None))
            seen.add((role, text))
        cost, edits, lines = cheapest(turns)
        assert (got[conv].cost, got[conv].audit) == (cost, edits)
        assert got[conv].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert got[conv].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_odd_rows(spark):
    # invented turns: nulls, gaps, repeated rows and columns with the operator's own names
    rows = [(1, None, "user", "First."), (1, 2, "assistant", "Yes."), (1, 5, "user", "Go on."), (1, 5, "user", "Go on."), (1, 9, None, None), (None, 0, "assistant", "Alone.")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, fault string")
    edits = repair_conversations(table)
    got = {r.conv_id: r for r in repair_report(edits).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (5, 1, 1, 0, 2, 6, "KKDDD")
    assert (got[None].audit, got[None].cost) == ("D", 2)
    kept = [(r.role, r.text) for r in edits.where("conv_id = 1 and edit != 'D'").orderBy("place", "nth").collect()]
    assert kept == [("user", "First."), ("assistant", "Yes.")]
    assert repair_report(repair_conversations(table.limit(0))).count() == 0
