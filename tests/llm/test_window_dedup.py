"""Compared with a direct search over every window of small made-up texts."""

import hashlib
import random

import pytest

from ticketlake.llm.window_dedup import remove_repeated_windows


def expected(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("window,doublings", [(20, 1), (20, 2), (4, 1)])
def test_matches_direct_search(spark, window, doublings):
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, " ".join(rng.choice(["a", "b", "é", "dd"]) for _ in range(rng.randrange(60)))) for i in range(60)]
    rows += [(100 + i, f"x{i} {passage[i:]} \t\n y{i}") for i in range(20)]
    rows += [(200, None), (201, ""), (202, " \n "), (203, passage), (204, passage), (205, "z " * 50_000), (206, "  one word"), (-5, passage)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, page string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_windows(docs, window, doublings).collect()}
    assert got == expected(rows, window)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(empty).count() == 0
    same = spark.createDataFrame([(None, "w " * 30), (None, "w " * 30), (7, "w " * 30), (7, "w " * 30)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_windows(same).collect()) == [29, 30, 30, 30]
