"""Link documents whose word n-gram sets are nearly equal, with prefix trees.

Most documents have too many n-grams of their own to be like any other; one
count of n-grams over all documents shows which. The rest order their n-grams
from rare to frequent. Two similar sets share one of their first few, so
documents that share none of these need no comparison. Sets that do are put
into a prefix tree, frequent n-grams first. A search walks the tree once for
all sets with a common beginning, and leaves a branch when the n-grams still
to come can't reach the required similarity. What it finds leaves the tree:
members of one group are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm import rounds
from ticketlake.llm.hashing import BASE, WHITE_SPACE, buffers, byte_values, distinct, mix, ngrams, owners, whole, words
from ticketlake.operators.components import connected_components
from ticketlake.plans.storage import materialize

VALUES = byte_values(WHITE_SPACE, fold_case=True)
SETS = "doc_id long, row long, size long, set_key binary, grams binary, rare array<long>"
SETS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("size", pa.int64()), ("set_key", pa.binary()), ("grams", pa.binary()), ("rare", pa.list_(pa.int64()))])
#: Sets in one tree; larger groups are searched tree by tree.
TREE_SETS = 8192


class Page:
    """The distinct n-grams of each document of a page, and of the page."""

    def __init__(self, page: pa.Table, n: int, parts: int):
        hashes, offsets = words(*buffers(page["text"]), VALUES)
        grams = ngrams(hashes, n)
        at = np.flatnonzero(whole(offsets, n, len(grams)))
        grams, owner = grams[at], owners(offsets)[at]
        sizes = np.diff(offsets)
        short = np.flatnonzero((sizes > 0) & (sizes < n))
        if len(short):  # all words of a short text are its only n-gram
            only = [mix(ngrams(hashes[offsets[k] : offsets[k + 1]], int(sizes[k])) + np.uint64(sizes[k])) for k in short]
            grams, owner = np.concatenate([grams, *only]), np.concatenate([owner, short])
        _, first, _, _ = distinct(mix(grams + owner.astype(np.uint64) * np.uint64(BASE)))
        first = first[np.argsort(owner[first], kind="stable")]
        self.grams, self.owner, self.texts = grams[first], owner[first], len(sizes)
        self.keys, at, self.which, self.counts = distinct(self.grams)
        self.order, self.part = rounds.sending_order(self.keys, at, parts)


def gram_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """A row per document. Only where others share enough of them: a key of the set,
    the grams, and the `rare` ones, of which a similar set has at least one."""
    pages, parts = rounds.paged(docs)

    def ask(number: int, table: pa.Table) -> Iterator[dict]:
        page = Page(table, n, parts)
        yield from rounds.pack(number, page.part, page.keys[page.order].astype("<u4"))

    def finish(number: int, table: pa.Table, found: dict) -> pa.Table:
        page = Page(table, n, parts)
        seen = rounds.placed(page.order, found.get(0, np.zeros(0, np.uint8)))[page.which]
        alone = (seen < 2) & (page.counts[page.which] < 2)
        ends = np.cumsum(np.bincount(page.owner, minlength=page.texts))
        rows = []
        for k, (doc_id, a, b) in enumerate(zip(table["id"].to_pylist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=True)):
            row = {"doc_id": doc_id, "row": number << 32 | k, "size": b - a}
            own, required = int(alone[a:b].sum()), -(-(b - a) * percent // 100)
            if b > a and b - a - own >= required:
                grams = page.grams[a:b]
                ordered = grams[np.lexsort((grams, seen[a:b], ~alone[a:b]))]
                row["grams"] = ordered.astype("<u8").tobytes()
                row["rare"] = ordered[own : b - a - required + 1].astype(np.int64).tolist()
                row["set_key"] = np.array([grams.sum(), mix(grams).sum(), b - a], "<u8").tobytes()
            rows.append(row)
        return rounds.table(rows, SETS_SCHEMA)

    seen = rounds.answer(rounds.first_question(pages, ask), 0, rounds.times_seen, 4)
    return rounds.with_answers(pages, seen, finish, SETS)


class Node:
    """A run of n-grams that all sets below begin with, after those of the nodes above."""

    __slots__ = ("above", "depth", "grams", "least", "most", "live", "below", "sets")

    def __init__(self, above: Node | None, depth: int, grams: np.ndarray):
        self.above, self.depth, self.grams = above, depth, grams
        self.least, self.most, self.live, self.below, self.sets = 1 << 60, 0, 0, [], []


class PrefixTree:
    def __init__(self, sets: list[np.ndarray], percent: int):
        """sets: ascending numbers of n-grams, frequent ones first."""
        self.sets, self.percent, self.leaf = sets, percent, [None] * len(sets)
        self.root = Node(None, 0, np.zeros(0, np.int64))
        self.marked = np.zeros(1 + max((int(x[-1]) for x in sets), default=0), bool)
        last, path = np.zeros(0, np.int64), [self.root]
        for k in sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes()):
            own = sets[k]
            m = min(len(own), len(last))
            differ = np.flatnonzero(own[:m] != last[:m])
            shared = int(differ[0]) if len(differ) else m
            while path[-1].depth > shared:
                node = path.pop()
                if path[-1].depth < shared:  # the new set leaves this run half way
                    upper = Node(path[-1], shared, node.grams[: shared - path[-1].depth])
                    upper.below, node.grams, node.above = [node], node.grams[len(upper.grams) :], upper
                    path[-1].below[-1] = upper
                    path.append(upper)
            if len(own) > shared:
                path.append(Node(path[-1], len(own), own[shared:]))
                path[-2].below.append(path[-1])
            path[-1].sets.append(k)
            self.leaf[k], last = path[-1], own
        self._sum_up()

    def _sum_up(self) -> None:
        order = [self.root]
        for node in order:
            order += node.below
        for node in reversed(order):
            sizes = [node.depth] * bool(node.sets) + [x for y in node.below for x in (y.least, y.most)]
            node.least, node.most = min(sizes, default=0), max(sizes, default=0)
            node.live = len(node.sets) + sum(x.live for x in node.below)

    def remove(self, k: int) -> None:
        node = self.leaf[k]
        node.sets.remove(k)
        while node:
            node.live -= 1
            node = node.above

    def similar(self, k: int) -> list[int]:
        """Sets still in the tree that are similar enough to set k."""
        own, found, stack = self.sets[k], [], [(self.root, 0)]
        self.marked[own] = True
        while stack:
            node, shared = stack.pop()
            if not node.live:
                continue
            left = len(own)
            if len(node.grams):
                shared += int(np.count_nonzero(self.marked[node.grams]))
                left -= int(np.searchsorted(own, node.grams[-1], side="right"))
            best = min(max(node.depth + left, node.least), node.most)
            if (100 + self.percent) * (shared + min(best - node.depth, left)) < self.percent * (len(own) + best):
                continue
            if node.sets and (100 + self.percent) * shared >= self.percent * (len(own) + node.depth):
                found += node.sets
            stack += [(x, shared) for x in node.below]
        self.marked[own] = False
        return found


def join_sets(rows: list[int], grams: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets connected by similarity."""
    _, _, which, counts = distinct(np.concatenate(grams))
    number = np.empty(len(counts), np.int64)
    number[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    sets = [np.sort(x) for x in np.split(number[which], np.cumsum([len(x) for x in grams])[:-1])]
    tree, left = PrefixTree(sets, percent), set(range(len(sets)))
    while left:
        queue = [left.pop()]
        tree.remove(queue[0])
        while queue:
            k = queue.pop()
            for other in tree.similar(k):
                tree.remove(other)
                left.remove(other)
                queue.append(other)
                yield rows[k], rows[other]


def link_similar(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Group documents by chains of nearly equal sets of word n-grams.

    docs has doc_id and text; other columns are ignored. Words are separated by
    ASCII white space, A-Z count as a-z. A text with fewer than n words has
    them all as its only n-gram; a null, empty or blank text has none and links
    with nothing. Two documents link when their sets' intersection is at least
    `percent` of their union. Returns a row per input row: doc_id, n_shingles
    (the set's size) and component_id, the smallest doc_id that links reach,
    its own included (null if no row of the group has an id).
    """
    sets = materialize(gram_sets(docs, n, percent), "sets")
    some = sets.where("set_key is not null")
    kinds = materialize(some.groupBy("set_key").agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id")), "kinds")
    different = some.join(kinds.select("row"), "row")
    keys = different.select("row", F.explode("rare").alias("gram"))
    shared = keys.groupBy("gram").agg(F.min("row").alias("b"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(keys.join(shared, "gram").select(F.col("row").alias("a"), "b"))
    families = families.union(families.select("root", "root").distinct())

    trees = families.groupBy("root").agg(F.ceil(F.count("*") / F.lit(TREE_SETS)).alias("trees"))
    own = F.pmod(F.xxhash64("node"), F.col("trees"))
    members = families.join(trees, "root").select(F.col("node").alias("row"), "root", own.alias("own_tree"), F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
    members = members.select("row", "root", F.least("own_tree", "tree").alias("x"), F.greatest("own_tree", "tree").alias("y"))

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        links = join_sets(group["row"].to_pylist(), [np.frombuffer(x.as_py(), "<u8") for x in group["grams"]], percent)
        return pa.Table.from_pylist([{"a": a, "b": b} for a, b in links], pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    links = members.join(different.select("row", "grams"), "row").groupBy("root", "x", "y").applyInArrow(search, "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "row")
    kinds = kinds.join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    least = kinds.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = some.select("doc_id", "size", "set_key").join(kinds.join(least, "root").select("set_key", "component_id"), "set_key")
    rest = sets.where("set_key is null").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "size", "component_id").union(rest).withColumnRenamed("size", "n_shingles")
