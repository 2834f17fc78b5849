"""Compared with a direct search in small made-up texts."""

import hashlib
import pickle
import random
import re

import pytest

from ticketlake.llm import decontaminate
from ticketlake.llm.decontaminate import find_items


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(docs, items, window):
    out = {}
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            n = min(window, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc_id] = (len(own), len(hit), len(names), digest, bool(hit))
    return out


@pytest.mark.parametrize("pass_rows", [4_000_000, 250])
def test_matches_direct_search(spark, monkeypatch, pass_rows):
    monkeypatch.setattr(decontaminate, "PASS_ROWS", pass_rows)
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["the", "of", "Énd", "a-b", "x1", "lion", "Sea"]) for _ in range(n))
    items = [(i, text(rng.randrange(5, 40))) for i in range(30)] + [(40, None), (41, ""), (42, "Solo"), (43, "two words"), (44, "the solo lion"), (45, "solo")]
    docs = [(i, text(rng.randrange(80))) for i in range(80)]
    docs += [(100 + i, f"{text(5)} {x} {text(3)}".replace(" ", "\n", 2)) for i, (_, x) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "solo, TWO... words"), (203, "the of " * 30_000)]
    got = find_items(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, hit int"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got.collect()} == expected(docs, items, 10)


def test_broadcasts_little_for_each_window(spark, monkeypatch):
    rng, sizes, share = random.Random(4), [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sizes.append(len(pickle.dumps(value))) or share(self, value))
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(20_000))
    docs = spark.createDataFrame([(1, text), (2, "w1 w2")], "doc_id long, text string")
    got = find_items(docs, spark.createDataFrame([(7, text)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_hit for r in got] == [20_000, 0]
    assert max(sizes) < 32 * 20_000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in find_items(docs, none).collect()] == [False]
    assert find_items(docs.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
