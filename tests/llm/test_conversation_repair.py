"""Conversation repair against a plain cheapest-path search."""

from __future__ import annotations

import heapq
import random

from orchard.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, fault string"


def _cheapest(turns: str) -> tuple[int, str]:
    """Cost and alphabetically least edits, by Dijkstra's algorithm."""
    follows = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        role, then = follows[state]
        heapq.heappush(heap, (cost + 3, edits + "I", i, then))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            cut = 3 * turns[i].isupper()
            if turns[i] != "x":
                heapq.heappush(heap, (cost + 3 + cut, edits + "R", i + 1, then))
                if turns[i].lower() == role:
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, then))
                elif turns[i].lower() == "s" and state == 0:
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, 1))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(2)
    for _ in range(3000):
        turns = "".join(rng.choice("suauaoxSUAO") for _ in range(rng.randint(0, 9)))
        assert repair.cheapest_edits(turns) == _cheapest(turns)


def test_segments_give_the_edits_of_one_search(monkeypatch):
    monkeypatch.setattr(repair, "SEGMENT", 3)
    rng = random.Random(3)
    for _ in range(1500):
        letters = [rng.choice("suauaoxSUAO") for _ in range(rng.randint(0, 25))]
        plan = repair._Plan(1)
        for letter in letters:
            plan.add(None, letter.lower(), "blank" if letter == "x" else "truncated" if letter.isupper() else None)
        row = plan.row()
        assert (row["cost"], row["audit"]) == _cheapest("".join(letters))


def test_faults_edits_and_repaired_turns(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!\n"), (1, 2, "assistant", "Hello!\n"), (1, 5, "user", "So?"),
        (2, None, "user", "no stop"), (2, 3, None, None), (2, 4, "assistant", " \t\n"),
        (3, 0, "assistant", "Yes."), (4, 7, "user", "   "),
    ]
    df = spark.createDataFrame([(*t, "clash", "clash") for t in turns], SCHEMA).repartition(4)
    plans = repair.plan_repairs(df)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 0, 1, 0, 1, 7, "KKKDKI"), 2: (0, 2, 0, 1, 2, 12, "DDD"), 3: (0, 0, 0, 0, 0, 3, "IK"), 4: (0, 1, 0, 0, 0, 4, "D"),
    }
    got = sorted(map(tuple, repair.repair_turns(df, plans).collect()))
    assert got == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!\n"), (1, 3, "user", "So?"), (1, 4, "assistant", ""),
        (3, 0, "user", ""), (3, 1, "assistant", "Yes."),
    ]
    assert {r.conv_id for r in repair.repaired_digests(df, plans).collect()} == {1, 3}


def test_a_long_conversation_is_repaired_in_pieces(spark):
    rows = [(1, i, "user" if i % 2 == 0 or i % 50 == 1 else "assistant", f"Turn {i}.", "", "") for i in range(20_000)]
    df = spark.createDataFrame(rows, SCHEMA)
    plan = repair.plan_repairs(df).first()
    assert plan.cost == 3 * 400 and plan.audit == "".join("R" if i % 50 == 1 else "K" for i in range(20_000))
    assert repair.repair_turns(df, repair.plan_repairs(df)).filter("role = 'assistant'").count() == 10_000


def test_an_empty_table_has_no_conversations(spark):
    df = spark.createDataFrame([], SCHEMA)
    plans = repair.plan_repairs(df)
    assert (plans.count(), repair.repair_turns(df, plans).count(), repair.repaired_digests(df, plans).count()) == (0, 0, 0)
