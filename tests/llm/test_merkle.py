"""The manifest equals a tree built the plain way."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.llm.merkle import FIELDS, address, build_manifest, fold, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf int, proof string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings in order."""
    nodes, proofs = [([k], x) for k, x in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
        for run in runs:
            for one, other in (run, run[::-1]) if len(run) == 2 else ():
                for k in one[0]:
                    proofs[k].append(other[1])
        nodes = [(sum((x[0] for x in run), []), digest("".join(x[1] for x in run))) for run in runs]
    return nodes[0][1], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, digest of the proof) of each row."""
    trees = defaultdict(list)
    for row in rows:
        leaf = digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[: len(FIELDS)]))
        trees[row[2]].append((row[0], leaf))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    for x in trees.values():
        x.sort(key=lambda y: (y[0] is not None, y[0] or 0, y[1]))
    built = {x: plain_tree([leaf for _, leaf in trees[x]]) for x in order}
    root, upper = plain_tree([built[x][0] for x in order])
    return [
        (*leaf, built[x][0], root, digest("".join(proof + upper[k])))
        for k, x in enumerate(order)
        for leaf, proof in zip(trees[x], built[x][1], strict=True)
    ]


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_a_plain_tree(spark, height):
    rows = [(i * 3, f"s{i % 3}", ["de", "fr", "é", "", None][min(i % 9, 4)], i, f"text {i}\n" * (i % 5), 1, "clash") for i in range(300)]
    rows += [(7, None, "de", None, None, 1, ""), (None, None, None, None, None, 1, ""), (9, "s", "one of its kind", 5, "é" * 100_000, 1, "")]
    rows += [(5, "s", "fr", 1, "again", 1, "")] * 3 + [(5, "s", "fr", 1, "same id", 1, ""), (None, "s", "fr", 1, "no id", 1, "")]
    got = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), height=height)
    got = got.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), fold(F.col("leaf"), F.col("proof"))).collect()
    key = lambda x: tuple(map(str, x))
    assert sorted((tuple(x[:5]) for x in got), key=key) == sorted(expected(rows), key=key)
    assert all(x[5] == x.root for x in got)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.range(40).selectExpr("id doc_id", "'s' source", "'de' lang", "3 n_chars", "'text' text")
    manifest = build_manifest(docs, F.sha2(F.col("text"), 256).alias("other"))
    assert manifest.where(fold(F.col("other"), F.col("proof")) == F.col("root")).count() == 0


def test_few_rows(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    [row] = build_manifest(spark.createDataFrame([(1, "s", "de", 1, "x", 1, "")], SCHEMA)).collect()
    assert (row.leaf, row.proof) == (row.root, [])


def test_subtrees_lie_together():
    levels = 9
    places = [address(levels, k, np.arange(1 << k)) for k in range(levels)]
    assert sorted(np.concatenate(places)) == list(range((1 << levels) - 1))
    top = levels // 2
    for k in range(1 << top):  # below half the height, each subtree is one stretch
        inside = np.concatenate([places[top + d][k << d : (k + 1) << d] for d in range(levels - top)])
        assert inside.max() - inside.min() == len(inside) - 1
