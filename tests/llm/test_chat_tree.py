"""All chat turns here are made up for the tests."""

import hashlib
import random

import pytest

from ticketlake.llm import chat_tree
from ticketlake.llm.chat_tree import pack_conversations, read_conversations


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    chats = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append((turn, role or "", text or ""))
    out = {}
    for conv_id, turns in chats.items():
        turns.sort()
        loss = "".join(t for _, r, t in turns if r == "assistant")
        out[conv_id] = (len(turns), sha("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(loss), sha(loss))
    return out


@pytest.mark.parametrize("pack_chars", [1_000_000, 700])
def test_reads_back_every_conversation(spark, monkeypatch, pack_chars):
    monkeypatch.setattr(chat_tree, "PACK_CHARS", pack_chars)
    rng = random.Random(7)
    texts = ["hi", "", "why?\n", "<|end|>", "\\", "\\|", "<\\|turn|>", "<|turn|>user<|text|>é🙂<|end|>", "\\\\<|", "<", "|"]
    rows = []
    for i in range(300):
        rows += [(i, k, rng.choice(["user", "assistant"]), rng.choice(texts) + rng.choice(texts)) for k in range(rng.randrange(1, 6))]
    rows += [(400 + i, k, r, "same") for i in range(50) for k, r in enumerate(["user", "assistant"])]
    rows += [(500, 0, None, None), (501, 0, "assistant", "x" * 100_000), (502, 0, "user<|text|>", "a")]
    got = read_conversations(pack_conversations(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, path int"))).collect()
    assert len(got) == len({r[0] for r in rows})
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == expected(rows)


def test_shared_turns_stand_once(spark):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    rows = [(1, 0, "system", "S"), (1, 1, "user", "A"), (2, 0, "system", "S"), (2, 1, "user", "B"), (3, 0, "system", "S")]
    [pack] = pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert pack.text.count("<|text|>S") == 1 and len(pack.segments) == 3
    first, *others = pack.segments
    assert first.position == 0 and first.conversations == [3]
    for x in others:
        assert x.position == first.to and [tuple(y) for y in x.attends] == [(0, first.to)]


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert read_conversations(pack_conversations(spark.createDataFrame([], schema))).count() == 0
    rows = [(None, 1, "user", "a"), (None, None, "user", "b"), (1, 1, "assistant", "c"), (1, 1, "assistant", "c")]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in read_conversations(pack_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert got == {None: (2, 0), 1: (2, 2)}
