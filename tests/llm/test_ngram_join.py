"""Compared with a comparison of all pairs of small made-up texts."""

import random
import re

import pytest

from ticketlake.llm import ngram_join
from ticketlake.llm.ngram_join import link_similar


def shingles(text, n):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets, root = [shingles(t, n) for _, t in rows], list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return {doc_id: (len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows)}


@pytest.mark.parametrize("tree_sets", [8192, 9])
def test_matches_all_pairs(spark, monkeypatch, tree_sets):
    monkeypatch.setattr(ngram_join, "TREE_SETS", tree_sets)
    rng, rows = random.Random(4), []
    for family in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([6, 40, 150, 400]))]
        for _ in range(rng.randrange(1, 25)):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                words[rng.randrange(len(words))] = f"W{rng.randrange(300)}"
            words = words[rng.randrange(3) :]
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
    rows += [(2000, None), (2001, ""), (2002, " \t"), (2003, "Two words"), (2004, "two  WORDS\n"), (2005, "two"), (2006, "É a b c"), (2007, "é a b c"), (2008, "x " * 40_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert got == expected(rows, 4, 85)


def test_odd_tables(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    same = spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, None)], "doc_id long, text string")
    assert sorted((r.n_shingles, r.component_id or -1) for r in link_similar(same).collect()) == [(0, -1), (2, 3), (2, 3), (2, 3)]
