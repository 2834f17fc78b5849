"""Made-up documents in which a few words mark the bad ones."""

import random

import pytest

from ticketlake.llm.resampling import resample, sample_labels

WORDS = "the of and for lion sea house walks sleeps under"


@pytest.fixture(scope="module")
def corpus(spark):
    rng, docs, labels = random.Random(6), [], []
    for i in range(1500):
        bad = i % 5 == 0
        words = [rng.choice(WORDS.split()) for _ in range(rng.randrange(20, 200))]
        for _ in range(bad * rng.randrange(3, 9)):
            words[rng.randrange(len(words))] = rng.choice(["grok", "zork"])
        docs.append((i, " ".join(words), "s", bad))
        if i % 2:
            labels.append((i, 1, int(bad)) if i % 3 else (i, int(not bad), 0))
    return spark.createDataFrame(docs, "doc_id long, text string, target string, bad boolean"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_keeps_good_documents(corpus):
    docs, labels = corpus
    kept = resample(docs, labels)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sum(not r.bad for r in rows) >= 0.98 * 1200
    assert sum(r.bad for r in rows) <= 0.05 * 300


def test_odd_rows(spark, corpus):
    docs, labels = corpus
    odd = spark.createDataFrame([(5000, None, None, False), (5001, "", "", False), (None, "the sea", None, False), (5002, f"{WORDS} " * 9_000, None, False)], docs.schema)
    repeated = labels.union(labels).union(spark.createDataFrame([(None, 1, 0), (7, None, None)], labels.schema))
    kept = {r.doc_id for r in resample(docs.union(odd).union(odd), repeated).collect()}
    assert {5000, 5001, 5002} <= kept
    assert resample(docs, labels.limit(0)).count() == docs.count()
    assert resample(docs.limit(0), labels).count() == 0


def test_few_labels_are_in_both_halves(spark):
    docs = spark.createDataFrame([(i, "text") for i in range(40)], "doc_id long, text string")
    for k in range(6):
        labels = spark.createDataFrame([(4 * k + i, int(i < 2), 0) for i in range(4)] + [(99, 1, 0)], "doc_id long, quality int, toxic int")
        halves = {(r.good, r.fit) for r in sample_labels(docs, labels, 1000).collect()}
        assert {(True, True), (True, False), (False, False)} <= halves
