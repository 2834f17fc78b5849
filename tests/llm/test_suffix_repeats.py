"""Compared with a direct search over every string of small made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from ticketlake.llm import rounds, suffix_repeats
from ticketlake.llm.suffix_repeats import EARLIEST, judge_seeds, remove_repeats, repeats


def expected(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(x for x, g in zip(data, gone) if not g)
        spans = bytes(gone).replace(b"\0", b" ").split()
        out[doc_id] = (len(data), sum(gone), len(spans), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize(("length", "most"), [(100, 2000), (48, 2000), (100, 3), (51, 0)])
def test_matches_direct_search(spark, monkeypatch, length, most):
    monkeypatch.setattr(suffix_repeats, "SEED_STRETCHES", most)
    monkeypatch.setattr(rounds, "PAGE_BYTES", 10_000)
    rng = random.Random(3)
    word = lambda: rng.choice(["an", "bé", "cord", "d", "entity", "\n", "\0"])
    passage = " ".join(word() for _ in range(200))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(120)))) for i in range(60)]
    for i in range(60):
        a = rng.randrange(500)
        edited = passage[a : a + rng.randrange(400)].replace("cord", "cOrd", rng.randrange(2))
        rows.append((100 + i, f"{i}{'q' * (i % 7)}{edited}{i} tail"))
    rows += [(300, None), (301, ""), (302, passage), (303, passage), (304, "ab" * 3000), (305, "ab" * 40), (-1, passage[50:450]), (306, "é" * 49 + "xy"), (307, "é" * 51)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs, length).collect()}
    assert got == expected(rows, length)


def test_no_suffix_array_for_all_stretches_of_a_frequent_line():
    n = 5000
    texts = np.arange(n, dtype="<u8")
    packs = rounds.table(list(rounds.pack(0, np.zeros(n, int), np.full(n, 7, "<u4"), np.arange(n), lambda a, b: texts[a:b].tobytes())), rounds.PACK_SCHEMA)
    assert (judge_seeds(packs, np.full(n, 7, "<u4")) == EARLIEST).sum() == 0


def test_maximal_repeats_with_all_places():
    pieces = [b"1abcdefgh2", b"3abcdefgh4", b"5abcdef6", b"abc"]
    found = {(n, tuple(sorted(at.tolist()))) for n, at in repeats(np.frombuffer(b"".join(pieces), np.uint8), np.array([len(x) for x in pieces]), 4)}
    assert found == {(8, (1, 11)), (6, (1, 11, 21))}


def test_odd_tables(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "0123456789" * 5 + "abcdefghij" * 6
    same = spark.createDataFrame([(None, text), (None, text), (7, text), (7, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(same).collect()) == [0, 110, 110, 110]
