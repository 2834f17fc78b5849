"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Each turn can be kept, given another role or
deleted, and empty turns can be inserted anywhere. The cheapest way is found
while the turns stream by in order: what is kept of a conversation is, for each
place in that pattern, the cost, the rank of its edits among equals and a running
digest. One byte per turn and place says where each came from. Of a giant
conversation these bytes leave the task in chunks, and a second stream walks
them back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1

# Places in the pattern: nothing yet, after the system, a user's, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}  # the role of an added turn
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to add at the end

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK = 1_000_000
NONE = 255
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
STREAMED = f"conv string, chunk long, steps binary, place int, {', '.join(f'{x} long' for x in COUNTS)}, repaired_sha256 string"
WALKED = f"conv string, {', '.join(f'{x} long' for x in COUNTS)}, audit string, repaired_sha256 string"


@lru_cache(maxsize=None)
def advance(places: tuple, initial: str, faulty: bool, truncated: bool) -> tuple[int, tuple, tuple]:
    """Edit one more turn. places holds (cost, rank) or None. Returns what all new
    costs exceed, the new places, and each one's (previous place, inserted?, edit)."""
    ways: list[list] = [[] for _ in places]
    for before, known in enumerate(places):
        for inserted in (0, 1) if known else ():
            cost, rank = known[0] + inserted * COST[INSERT], known[1]
            place = MOVES[before, WANTED[before][0]] if inserted else before
            ways[place].append((cost + COST[DELETE], rank, INSERT * inserted + DELETE, before))
            if not faulty:
                cost += truncated * TRUNCATED
                ways[MOVES[place, WANTED[place][0]]].append((cost + COST[REROLE], rank, INSERT * inserted + REROLE, before))
                if (place, initial) in MOVES:
                    ways[MOVES[place, initial]].append((cost + COST[KEEP], rank, INSERT * inserted + KEEP, before))
    best = [min(x, default=None) for x in ways]
    least = min(x[0] for x in best if x)
    # strings of as many edits of turns are never beginnings of each other, so later edits keep this order
    order = sorted({x[1:3] for x in best if x})
    return least, tuple(x and (x[0] - least, order.index(x[1:3])) for x in best), tuple(x and (x[3], len(x[2]) - 1, x[2][-1]) for x in best)


class Repair:
    """One conversation, turn by turn."""

    def __init__(self, conv: str | None) -> None:
        self.conv, self.places, self.digests = conv, ((0, 0), None, None, None), [sha256(), None, None, None]
        self.steps, self.chunk, self.counts = bytearray(), 0, dict.fromkeys(COUNTS, 0)
        self.first = self.last = self.role = None

    def add(self, turn: str | None, role: str, text: str, again: bool) -> None:
        if turn is not None:
            turn = int(turn)
            self.first = turn if self.first is None else self.first
            self.counts["gaps"] += max(0, turn - self.last - 1) if self.last is not None else 0
            self.last = turn
        shown = text.rstrip(WHITE_SPACE)
        fault = "blank" if not shown else "duplicate" if again else "truncated" if shown[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.role = role
        more, self.places, ways = advance(self.places, role[:1] if role[:1] in ("s", "u", "a") else "", fault in ("blank", "duplicate"), fault == "truncated")
        self.counts["cost"] += more
        digests = []
        for way in ways:
            digests.append(None)
            self.steps.append(NONE if way is None else way[0] | way[1] << 2 | "KRD".index(way[2]) << 3)
            if way:
                before, inserted, edit = way
                place = MOVES[before, WANTED[before][0]] if inserted else before
                turns = [f"{WANTED[before]}:"] * inserted
                turns += [] if edit == DELETE else [f"{role if edit == KEEP else WANTED[place]}:{text}"]
                digests[-1] = self.extended(before, turns)
        self.digests = digests

    def extended(self, place: int, turns: list[str]):
        if not turns:
            return self.digests[place]
        digest = self.digests[place].copy()
        digest.update(("" if place == START else "\n").encode() + "\n".join(turns).encode())
        return digest

    def flush(self) -> tuple:
        row = (self.conv, self.chunk, bytes(self.steps), None, *[None] * len(COUNTS), None)
        self.steps, self.chunk = bytearray(), self.chunk + 1
        return row

    def end(self) -> tuple:
        ends = [(x[0] + MISSING[k] * COST[INSERT], x[1], MISSING[k], k) for k, x in enumerate(self.places) if x]
        cost, _, missing, place = min(ends)
        self.counts["cost"] += cost
        digest = self.extended(place, ["user:", "assistant:"][2 - missing :])
        return (self.conv, self.chunk, bytes(self.steps), place, *self.counts.values(), digest.hexdigest())


def stream(batches: Iterator[pd.DataFrame], chunk: int) -> Iterator[pd.DataFrame]:
    """Sorted turns to each conversation's steps, in chunks; the last chunk has the counts."""
    names, now = [x.split()[0] for x in STREAMED.split(", ")], None
    for batch in batches:
        rows = []
        for conv, turn, role, text, again in batch.itertuples(index=False, name=None):
            if now is None or conv != now.conv:
                rows += [now.end()] if now else []
                now = Repair(conv)
            now.add(turn, role, text, again)
            if len(now.steps) >= 4 * chunk:
                rows.append(now.flush())
        yield pd.DataFrame(rows, columns=names, dtype=object)
    if now:
        yield pd.DataFrame([now.end()], columns=names, dtype=object)


def walk_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks, the last of each conversation first, to the edits that led to its end."""
    head, parts, place = None, [], None
    for batch in batches:
        rows = []
        for conv, chunk, steps, end, *counts in batch.itertuples(index=False, name=None):
            if end is not None and end == end:  # the last chunk
                head, place = (conv, *[int(x) for x in counts[:-1]], counts[-1]), int(end)
                parts = [INSERT * MISSING[place]]
            edits = []
            for k in range(len(steps) - 4, -4, -4):
                way = steps[k + place]
                edits.append("KRD"[way >> 3] + INSERT * (way >> 2 & 1))
                place = way & 3
            parts.append("".join(edits)[::-1])
            if chunk == 0:
                rows.append((*head[:-1], "".join(reversed(parts)), head[-1]))
        yield pd.DataFrame(rows, columns=[x.split()[0] for x in WALKED.split(", ")], dtype=object)


def repair_conversations(rows: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per conversation its faults and its cheapest repair.

    rows has conv_id, turn, role and text, one row per turn; other columns are
    ignored. Turns go by number, nulls first, then by role and text. A null role
    or text is empty; rows without conv_id form one conversation. Each turn
    counts for its first fault: blank; duplicate, if an earlier turn has its role
    and text; truncated, if it ends without a full stop, question or exclamation
    mark. `illegal` counts neighbours whose roles don't follow each other, `gaps`
    the missing numbers between the first and the last turn. `audit` has an initial
    for each edit, in order: Keep, Rerole, Delete, Insert; of equally cheap
    repairs it is the first by ASCII. `repaired_sha256` is of the repaired turns,
    `role:text`, joined by newlines. A task holds the steps of up to `chunk` turns.
    """
    filled = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")])
    # a window over equal turns, as one task can't remember all turns of a giant conversation
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    turns = filled.withColumn("again", again).withColumn("conv", F.col("conv_id").cast("string"))
    sorted_turns = turns.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text", "again")
    streamed = sorted_turns.select("conv", F.col("turn").cast("string"), "role", "text", "again").mapInPandas(partial(stream, chunk=chunk), STREAMED)
    back = streamed.repartition("conv").sortWithinPartitions("conv", F.desc("chunk"))
    kind = rows.schema["conv_id"].dataType
    return back.mapInPandas(walk_back, WALKED).select(F.col("conv").cast(kind).alias("conv_id"), *[x.split()[0] for x in WALKED.split(", ")[1:]])
