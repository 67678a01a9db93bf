"""Find faults in conversations and repair them by the cheapest edits.

A sound conversation is empty, or a system turn that may be missing followed by
pairs of a user and an assistant turn. The cheapest edits that make a conversation
sound are found by depth-first branch and bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
#: What a truncated turn adds unless it is deleted.
TRUNCATED = 3
BLANK_TURN, DUPLICATE_TURN, TRUNCATED_TURN, SOUND_TURN = "bdt-"
_WHITE = "\t\n\x0b\f\r "
#: Initials that may follow the one before; a conversation may end at its start or after an assistant turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")


def turn_faults(turns: list[tuple[int, str]]) -> str:
    """The first fault of each turn, given as its digest and the last character that isn't white space."""
    seen, faults = set(), []
    for digest, last in turns:
        faults.append(BLANK_TURN if not last else DUPLICATE_TURN if digest in seen else SOUND_TURN if last in ".!?" else TRUNCATED_TURN)
        seen.add(digest)
    return "".join(faults)


def _suffix_bounds(initials: list[str], faults: str) -> list[dict[str, int]]:
    """For each turn, the least that it and those after it can cost, by the role wanted
    there: u or a, or "" as long as no turn stays. That a system turn can't stand
    alone is left out of account."""
    bounds = [{"": 0, "u": 0, "a": INSERT}]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        after, extra, least = bounds[-1], TRUNCATED if fault == TRUNCATED_TURN else 0, {}
        stays = fault not in (BLANK_TURN, DUPLICATE_TURN)
        for role, other in ("ua", "au"):
            least[role] = DELETE + after[role]
            if stays:
                least[role] = min(least[role], after[other] + (KEEP if initial == role else REROLE) + extra)
        found = {role: min(least[role], least[other] + INSERT) for role, other in ("ua", "au")}
        found[""] = min(DELETE + after[""], found["u"])
        if stays and initial == "s":
            found[""] = min(found[""], KEEP + extra + after["u"])
        bounds.append(found)
    return bounds[::-1]


def cheapest_repair(initials: list[str], faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones, the first in the order of their audits.

    The audit has a letter for each edit: Keep, Rerole (to user or assistant), Delete
    or Insert (a user or assistant turn without text). Blank and duplicate turns must
    be deleted. The first incumbent takes the edit that looks cheapest at every turn.
    Then prefixes are searched from a stack in the order of their audits. One is
    dropped if with the least that the turns left can cost it is no better than the
    incumbent, or if an earlier prefix came to the same turn and role at no more cost.
    """
    n = len(initials)
    bounds = _suffix_bounds(initials, faults)

    def edits(i: int, before: str, cost: int, audit: str) -> list[tuple[int, str, int, str]]:
        """All next steps, in the order of their audits."""
        role = FOLLOWS[before][-1]
        steps = [(i, role, cost + INSERT, audit + "I")]
        if i < n:
            steps.insert(0, (i + 1, before, cost + DELETE, audit + "D"))
            if faults[i] not in (BLANK_TURN, DUPLICATE_TURN):
                extra = TRUNCATED if faults[i] == TRUNCATED_TURN else 0
                if initials[i] and initials[i] in FOLLOWS[before]:
                    steps.append((i + 1, initials[i], cost + KEEP + extra, audit + "K"))
                steps.append((i + 1, role, cost + REROLE + extra, audit + "R"))
        return steps

    def least(i: int, before: str, cost: int, audit: str) -> tuple[int, str]:
        return cost + bounds[i][before and FOLLOWS[before]], audit

    node = start = (0, "", 0, "")
    while node[0] < n or node[1] not in ENDS:
        node = min(edits(*node), key=lambda step: (least(*step)[0], -step[0], step[3]))
    incumbent = node[2:]
    reached: dict[tuple[int, str], int] = {}
    stack = [start]
    while stack:
        node = stack.pop()
        i, before, cost, audit = node
        if least(*node) >= incumbent or reached.get((i, before), cost + 1) <= cost:
            continue
        reached[i, before] = cost
        if i == n and before in ENDS:
            incumbent = (cost, audit)
        stack += reversed(edits(*node))
    return incumbent


def repaired_turns(initials: list[str], audit: str) -> list[tuple[int | None, str | None]]:
    """For each turn after the repair, the turn it comes from (null if inserted) and its new role (null if kept)."""
    turns, i, before = [], 0, ""
    for edit in audit:
        role = FOLLOWS[before][-1]
        if edit == "K":
            before = initials[i]
            turns.append((i, None))
        elif edit != "D":
            before = role
            turns.append((i if edit == "R" else None, {"u": "user", "a": "assistant"}[role]))
        i += edit != "I"
    return turns


FOUND = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, sources array<int>, roles array<string>"


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for initials, digests, lasts in zip(batch["initials"], batch["digests"], batch["lasts"]):
            initials = list(initials)
            faults = turn_faults(list(zip(digests, lasts)))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            cost, audit = cheapest_repair(initials, faults)
            turns = repaired_turns(initials, audit)
            counts = [faults.count(f) for f in (BLANK_TURN, DUPLICATE_TURN, TRUNCATED_TURN)]
            rows.append((*counts, illegal, cost, audit, [t[0] for t in turns], [t[1] for t in turns]))
        yield pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "sources", "roles"])


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of every conversation, the edits that repair it and its turns after them.

    Returns the id, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` turns
    (the last character isn't ``.``, ``!`` or ``?``), each turn counted under its
    first fault, ``illegal`` (neighbours whose roles can't follow each other),
    ``cost`` and ``audit`` (see ``cheapest_repair``) and ``repaired``, an array of
    role and text.

    Turns are taken by number, null first, and those of one number by role and text.
    Null roles and texts count as one space. Rows without a conversation id form one
    conversation. A conversation is one training example and is held in one row.
    """
    said = F.struct(
        F.col(f"`{turn_col}`").alias("turn"),
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))],
    )
    grouped = turns.select(F.col(f"`{id_col}`").alias("id"), said.alias("said")).groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    numbers = F.filter("turns.turn", lambda t: t.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    found = F.pandas_udf(_repair, FOUND)(
        F.struct(
            F.transform("turns.role", lambda r: F.substring(r, 1, 1)).alias("initials"),
            F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("digests"),
            F.transform("turns.text", lambda t: F.right(F.rtrim(t, F.lit(_WHITE)), F.lit(1))).alias("lasts"),
        )
    )
    source = lambda i: F.get("turns", i)
    repaired = F.zip_with(
        "found.sources",
        "found.roles",
        lambda i, role: F.struct(F.coalesce(role, source(i)["role"]).alias("role"), F.coalesce(source(i)["text"], F.lit("")).alias("text")),
    )
    return grouped.withColumn("found", found).select(
        F.col("id").alias(id_col),
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[f"found.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")],
        repaired.alias("repaired"),
    )
