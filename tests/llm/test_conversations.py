"""Repair of conversations against all possible edits, on turns made up for the tests."""

import heapq
import random

from scour.llm.conversations import cheapest_repair, repair_conversations

TURNS = "conv_id long, turn int, role string, text string, cost string, turns int"


def _all_edits(initials, faults):
    """Every sequence of edits in order of cost and audit, until one ends well."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        pairs = roles.removeprefix("s")
        if i == len(initials) and (not roles or pairs and pairs == "ua" * (len(pairs) // 2)):
            return cost, audit
        if pairs != ("ua" * len(pairs))[: len(pairs)]:
            continue
        steps = [(3, "I", i, r) for r in "ua"]
        if i < len(initials):
            steps.append((4, "D", i + 1, ""))
            if faults[i] not in "bd":
                more = 3 * (faults[i] == "t")
                steps += [(3 + more, "R", i + 1, r) for r in "ua"] + [(more, "K", i + 1, initials[i] or "?")]
        for price, letter, after, role in steps:
            heapq.heappush(heap, (cost + price, audit + letter, after, roles + role))


def test_repairs_equal_the_cheapest_of_all_edits():
    draw = random.Random(4)
    for _ in range(600):
        n = draw.randint(0, 5)
        initials = [draw.choice(["s", "u", "a", "u", "a", " ", ""]) for _ in range(n)]
        faults = "".join(draw.choice("---tbd") for _ in range(n))
        assert cheapest_repair(initials, faults) == _all_edits(initials, faults)


def test_long_conversations_are_repaired_at_once():
    draw = random.Random(6)
    initials = [draw.choice("uauauas") for _ in range(3000)]
    cost, audit = cheapest_repair(initials, "-" * 3000)
    assert len(audit) - audit.count("I") == 3000 and cost == 3 * (audit.count("R") + audit.count("I")) + 4 * audit.count("D")


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Cut of"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye."), (1, 5, "user", "\t "),
        (2, None, "user", "First?"), (2, 3, "assistant", "Yes."), (2, 3, "assistant", "Yes."),
        (3, None, None, None), (None, 1, "system", "Be kind. \n"),
    ]
    turns = spark.createDataFrame([(*r, "clash", 7) for r in rows], TURNS)
    got = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [got[1][f] for f in fields] == [2, 1, 0, 1, 2, 11, "KDKKDI"]
    assert [tuple(t) for t in got[1]["repaired"]] == [("user", "Hello there."), ("assistant", "Hello!"), ("user", "Bye."), ("assistant", "")]
    assert [got[2][f] for f in fields] == [0, 0, 1, 0, 1, 4, "KKD"]
    assert [got[3][f] for f in fields] == [0, 1, 0, 0, 0, 4, "D"] and got[3]["repaired"] == []
    assert [got[None][f] for f in fields] == [0, 0, 0, 0, 0, 4, "D"]
    assert repair_conversations(turns.limit(0)).collect() == []
