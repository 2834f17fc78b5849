"""Format conversations as packed prefix trees.

Conversations that begin with the same turns share them: a pack holds each
shared turn once, followed depth first by what continues it. Every turn comes
with the position id of its first character and with the stretches of the pack
that it may attend to, its ancestors. A conversation reads as if it stood alone.

A turn is `<|turn|>role<|text|>text<|end|>`. In roles and texts, a backslash is
doubled and `<|` becomes `<\\|`, so control strings only occur as such, and
undoing it gives the exact text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ROLE_TO_LEARN = "assistant"
PACK_CHARS = 1_000_000
SPAN = pa.struct([("from", pa.int64()), ("to", pa.int64())])
SEGMENT = pa.struct([("from", pa.int64()), ("to", pa.int64()), ("position", pa.int64()), ("attends", pa.list_(SPAN)), ("learn", SPAN), ("conversations", pa.list_(pa.int64()))])
PACKS = (
    "text string, segments array<struct<`from`: long, `to`: long, position: long, "
    "attends: array<struct<`from`: long, `to`: long>>, learn: struct<`from`: long, `to`: long>, conversations: array<long>>>"
)
READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text)


class Pack:
    """A growing pack; conversations must come sorted by their turns."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.size, self.segments, self.path = 0, [], []  # path: (turn, segment) of the last conversation

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            before = self.path[-1][1] if self.path else None
            attends = [dict(x) for x in before["attends"]] if before else []
            if before and attends and attends[-1]["to"] == before["from"]:
                attends[-1]["to"] = before["to"]
            elif before:
                attends.append({"from": before["from"], "to": before["to"]})
            head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
            start = self.size + len(head)
            learn = {"from": start, "to": start + len(body)} if role == ROLE_TO_LEARN else None
            self.text += [head, body, END]
            to = start + len(body) + len(END)
            position = before["position"] + before["to"] - before["from"] if before else 0
            segment = {"from": self.size, "to": to, "position": position, "attends": attends, "learn": learn, "conversations": []}
            self.size = to
            self.segments.append(segment)
            self.path.append(((role, text), segment))
        self.path[-1][1]["conversations"].append(conv_id)

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(["".join(self.text)]), pa.array([self.segments], pa.list_(SEGMENT))], names=["text", "segments"])


def pack_conversations(rows: DataFrame) -> DataFrame:
    """Packs of all conversations, as (text, segments).

    rows has conv_id, turn, role and text, one row per turn; other columns are
    ignored. Turns go by number, nulls first, then by role and text; repeated
    rows are repeated turns. A null role or text is empty; rows without conv_id
    form one conversation. Conversations are sorted by their turns over all
    tasks, so those with a common beginning meet in a pack. A pack ends after
    PACK_CHARS characters; what it shares with the next is repeated there. In a
    segment, `from` and `to` are places in the pack's text, `position` is the
    first character's position id and later ones count up, `attends` are the
    ancestors' places, `learn` is where the loss counts (assistant texts), and
    `conversations` end with this turn.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.withColumn("path", F.transform("turns", lambda x: F.xxhash64(x["role"], x["text"])))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chats = chats.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = Pack()
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
                pack.add(conv_id.as_py(), [(x["role"], x["text"]) for x in turns.as_py()])
                if pack.size + 100 * len(pack.segments) >= PACK_CHARS:
                    yield pack.row()
                    pack = Pack()
        if pack.segments:
            yield pack.row()

    return chats.select(F.col("conv_id").cast("long"), "turns").mapInArrow(run, PACKS)


def read_conversations(packs: DataFrame) -> DataFrame:
    """What a model sees of each conversation in the packs.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline
    of each turn), loss_chars and loss_sha256 (of all text that the loss counts
    on, unescaped, in order) and formatted_chars.
    """

    def conversation(text: str, segment: dict, learn: dict[int, dict]) -> tuple:
        spans = [*segment["attends"], {"from": segment["from"], "to": segment["to"]}]
        seen = "".join(text[x["from"] : x["to"]] for x in spans)
        turns = [x.removeprefix(TURN).split(TEXT) for x in seen.split(END)[:-1]]
        digest = hashlib.sha256("".join(f"{unescape(role)}\n{unescape(body)}\n" for role, body in turns).encode()).hexdigest()
        starts = (k for x in spans for k in starts_in(learn, text, x))
        loss = "".join(unescape(text[learn[k]["from"] : learn[k]["to"]]) for k in starts if learn[k])
        return len(turns), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(seen)

    def starts_in(learn: dict[int, dict], text: str, span: dict) -> Iterator[int]:
        k = span["from"]
        while k < span["to"]:
            yield k
            k = text.index(END, k) + len(END)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, segments in zip(batch["text"].to_pylist(), batch["segments"].to_pylist(), strict=True):
                learn = {x["from"]: x["learn"] for x in segments}
                rows = []
                for segment in segments:
                    if segment["conversations"]:
                        found = conversation(text, segment, learn)
                        rows += [(x, *found) for x in segment["conversations"]]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                columns = zip(*rows, strict=True)
                names = [x.split()[0] for x in READ.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], names=names)

    return packs.mapInArrow(run, READ)
