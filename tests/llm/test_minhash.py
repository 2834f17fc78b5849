"""Made-up texts; the likeness is compared with the exact similarity of their shingle sets."""

import hashlib
import random

from ticketlake.llm.minhash import compare_with_edits, in_slices


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def similar(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def test_edits_and_likeness(spark):
    rng, rows = random.Random(8), {}
    for i in range(0, 400, 2):
        words = [f"wé{rng.randrange(10**6)}" for _ in range(rng.choice([1, 3, 8, 40, 300, 900]))]
        if i % 5 == 0 and i:
            words = rows[i - 2].split()
            for _ in range(len(words) // 60):
                words[rng.randrange(len(words))] = "x"
        rows[i] = rng.choice([" ", "\n", "  "]).join(words)
    rows |= {500: None, 501: "", 503: " \t", 700: "z " * 30_000, -9: "end"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, next string")
    got = {r.doc_id: r for r in compare_with_edits(docs).collect()}
    assert set(got) == set(rows)
    ids, errors = sorted(rows, reverse=True), []
    for k, i in enumerate(ids):
        text, after = rows[i] or "", rows[ids[(k + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [got[i].near_edited - similar(text, edited), got[i].near_next - similar(text, after)]
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert max(map(abs, errors)) < 0.25 and sum(map(abs, errors)) / len(errors) < 0.02
    assert got[500].fingerprint == got[501].fingerprint == got[503].fingerprint


def test_odd_rows(spark):
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = compare_with_edits(spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "c d"), (4, "c d"), (5, "e")], "doc_id long, text string")).collect()
    assert sorted(r.near_next for r in rows) == [0, 0, 0, 1, 1]


def test_far_off_ids(spark):
    ids = [*range(800), -(2**63), 2**63 - 1]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    assert max(r["count"] for r in in_slices(docs).groupBy("slice").count().collect()) < 200
    edited = {r.doc_id: r.edited_sha256 for r in compare_with_edits(docs).collect()}
    assert len(edited) == len(ids)
    assert edited[42] == hashlib.sha256(b"texttex").hexdigest()
