"""Repairs of made-up conversations equal the best of all possible ones."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from ticketlake.llm.turn_repair import repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, again int, conv string"
TEXTS = ["Yes.", "No!", "Well", " \t", "", None, "Is it? ", "a\x0b"]


def all_repairs(turns):
    """(cost, audit, repaired turns) of every way to edit turns, with up to two inserted in a row."""
    seen, choices, faults, roles = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}, "".join(x[1][:1] or "-" for x in turns)
    for _, role, text in turns:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        more = fault == "truncated"
        kept = [] if fault in ("blank", "duplicate") else [(more, "K", [(role, text)]), (2 + more, "R", [("user", text)]), (2 + more, "R", [("assistant", text)])]
        choices.append([(3, "D", []), *kept])
    added = [(2 * n, "I" * n, [(x, "") for x in names]) for n in range(3) for names in product(("user", "assistant"), repeat=n)]
    best = None
    for ways in product(*[x for choice in choices for x in (added[:3], choice)], added):
        repaired = [x for way in ways for x in way[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in repaired)):
            found = (sum(x[0] for x in ways), "".join(x[1] for x in ways), repaired)
            best = min(best or found, found)
    illegal = sum(roles[k : k + 2] not in ("su", "ua", "au") for k in range(len(roles) - 1))
    numbers = [x[0] for x in turns if x[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = sha256("\n".join(f"{role}:{text}" for role, text in best[2]).encode()).hexdigest()
    return (gaps, *faults.values(), illegal, int(best[0]), best[1], digest)


@pytest.mark.parametrize("chunk", [2, 1_000_000])
def test_repairs_are_the_cheapest(spark, chunk):
    rng, rows = random.Random(4), []
    for conv in range(120):
        for _ in range(rng.choice([1, 2, 3, 4])):
            role = rng.choice(["user", "assistant", "system", "tool", "", None])
            rows.append((conv if conv else None, rng.choice([None, 0, 1, 2, 5]), role, rng.choice(TEXTS), 1, "clash"))
    rows += rows[40:60]
    got = {x.conv_id: tuple(x)[1:] for x in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), chunk).collect()}
    chats = {}
    for conv, turn, role, text, *_ in rows:
        chats.setdefault(conv, []).append((turn, role or "", text or ""))
    assert set(got) == set(chats)
    for conv, turns in chats.items():
        if len(turns) <= 5:
            turns.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
            assert got[conv] == all_repairs(turns), (conv, turns)


def test_a_giant_conversation_is_repaired_in_chunks(spark):
    turns = spark.range(60_000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    [row] = repair_conversations(turns.where("turn != 30000"), 7_000).collect()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2)
    assert row.audit == "K" * 30_000 + "I" + "K" * 29_999


def test_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
