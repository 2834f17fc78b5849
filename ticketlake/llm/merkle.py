"""A Merkle forest over a dataset, with a proof for each row.

Every language has a tree over its documents, and one more tree joins their
roots. A tree is cut into blocks, aligned subtrees of up to 4096 leaves, which
tasks build independently; the roots of blocks are the leaves of the next
round's blocks. A block keeps its digests in van Emde Boas order: a subtree of
half the height comes first, then each subtree below it, all split again in the
same way. The way from a leaf to the root thus stays within few short stretches.

A parent's digest is the SHA-256 of its children's, as lower-case hex text; a
last node without a neighbour is hashed alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.plans.storage import materialize

HEIGHT = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: of each field its length in bytes, a colon and its text, or `-` if it is null."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def address(levels: int, level: int, index: np.ndarray) -> np.ndarray:
    """Where nodes lie in a tree of `levels` levels: those of `level`, 0 being the root's, by their index in it."""
    at = np.zeros_like(index)
    while levels > 1:
        top = levels // 2
        if level < top:
            levels = top
            continue
        levels, level = levels - top, level - top
        at += (1 << top) - 1 + (index >> level) * ((1 << levels) - 1)
        index = index & ((1 << level) - 1)
    return at


def height_of(size: int, most: int) -> int:
    """Of a block in a tree with `size` leaves in this round."""
    return min(most, (size - 1).bit_length())


def layout(leaves: list[str], height: int) -> bytes:
    """All digests of a block."""
    nodes = np.zeros((2 << height) - 1, "V32")
    for level in range(height, -1, -1):
        nodes[address(height + 1, level, np.arange(len(leaves)))] = np.frombuffer(bytes.fromhex("".join(leaves)), "V32")
        leaves = [sha256("".join(leaves[k : k + 2]).encode()).hexdigest() for k in range(0, len(leaves), 2)]
    return nodes.tobytes()


def proofs(nodes: bytes, n: int, height: int) -> pa.Array:
    """Each leaf's siblings up to the block's root; where there is none, both sides are null."""
    stored = np.frombuffer(nodes.hex().encode(), "S64").astype("U64")
    at, left, right = (np.zeros((n, height), t) for t in (np.int64, bool, bool))
    for k in range(height):
        own = np.arange(n) >> k
        at[:, k] = address(height + 1, height - k, own ^ 1)
        left[:, k] = own & 1
        right[:, k] = ~left[:, k] & (own + 1 <= (n - 1) >> k)
    digests = pa.array(stored)
    sides = [digests.take(pa.array(at.ravel(), mask=~side.ravel())) for side in (left, right)]
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * height), pa.StructArray.from_arrays(sides, ["before", "after"]))


def placed(leaves: DataFrame) -> DataFrame:
    """leaves (tree, key, digest, row) with `place`, counted from 0 by key in each tree, and the tree's `size`.
    Sorted by ranges, so that a large tree spreads over all tasks; equal keys go by digest."""
    order = ["tree", "key", "digest", "id"]
    leaves = materialize(leaves.withColumn("id", F.monotonically_increasing_id()), "leaves")
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialize(ordered.select("tree", "digest", "row", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("nth")), "ordered")
    counts = ordered.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("nth").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    counts = counts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(counts, ["tree", "task"]).select("tree", "digest", "row", (F.col("nth") + F.col("shift")).alias("place"), "size")


def blocks(leaves: DataFrame, height: int) -> DataFrame:
    """One row per block of (tree, place, size, digest, row)."""
    row = leaves.schema["row"].dataType.simpleString()

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        nodes = layout(block["digest"].to_pylist(), height_of(size, height))
        rows = block["row"].combine_chunks()
        rows = rows if isinstance(rows, pa.Array) else pa.concat_arrays(rows.chunks)
        columns = [block["tree"][:1], block["block"][:1], pa.array([size]), pa.array([nodes]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)]
        return pa.Table.from_arrays(columns, names=["tree", "block", "size", "nodes", "rows"])

    numbered = leaves.withColumn("block", F.shiftright("place", height))
    return numbered.groupBy("tree", "block").applyInArrow(run, f"tree string, block long, size long, nodes binary, rows array<{row}>")


def opened(built: DataFrame, height: int) -> DataFrame:
    """The leaves of blocks: (tree, place, row, proof), the proofs followed by `above`."""
    row = built.schema["rows"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, size, first = batch["rows"][k].values, batch["size"][k].as_py(), batch["block"][k].as_py() << height
                found = proofs(batch["nodes"][k].as_py(), len(rows), height_of(size, height))
                repeated = [pa.repeat(batch[x][k], len(rows)) for x in ("tree", "above")]
                yield pa.RecordBatch.from_arrays([repeated[0], pa.array(np.arange(first, first + len(rows))), rows, found, repeated[1]], names=["tree", "place", "row", "proof", "above"])

    found = built.select("tree", "block", "size", "nodes", "rows", "above").mapInArrow(run, f"tree string, place long, row {row}, proof {PROOF}, above {PROOF}")
    return found.select("tree", "place", "row", F.concat("proof", "above").alias("proof"))


def forest(leaves: DataFrame, height: int = HEIGHT) -> tuple[DataFrame, DataFrame]:
    """Trees over leaves (tree, key, digest, row): the proofs of all leaves as (tree,
    row, proof), and the roots as (tree, root)."""
    nodes, rounds = placed(leaves), []
    root = F.lower(F.hex(F.substring("nodes", 1, 32)))
    while True:
        built = materialize(blocks(nodes, height), "blocks")
        rounds.append(built)
        higher = built.where(F.col("size") > 1 << height)
        if higher.isEmpty():
            break
        size = F.shiftright(F.col("size") - 1, height) + 1
        nodes = higher.select("tree", root.alias("digest"), F.struct("block").alias("row"), F.col("block").alias("place"), size.alias("size"))
    above = None
    for built in reversed(rounds):
        if above is not None:
            built = built.join(above, ["tree", "block"], "left")
        nothing = F.array().cast(PROOF)
        found = opened(built.withColumn("above", nothing if above is None else F.coalesce("above", nothing)), height)
        above = found.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"))
    roots = [x.where(F.col("size") <= 1 << height).select("tree", root.alias("root")) for x in rounds]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return found.drop("place"), roots[0]


def build_manifest(docs: DataFrame, *more: Column, height: int = HEIGHT) -> DataFrame:
    """Per document its leaf, the root of its language (subroot), the root of all, and its proof.

    docs has doc_id, source, lang, n_chars and text, which the leaf covers; other
    columns are ignored. Documents of a language go by doc_id, nulls first;
    those with the same id by their leaves, so repeated rows are leaves side by
    side. Documents without lang form a tree of their own, the first. Any field
    can be null; an empty table gives no rows. The columns `more` are worked out
    from docs and follow. A proof lists, from the leaf up to the root of all, the
    sibling before or after each node on the way; `fold` applies it.
    """
    leaf = row_digest(*[F.col(x) for x in FIELDS])
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))  # sorts before all that have one
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf.alias("digest"), F.struct("doc_id", leaf.alias("leaf"), *more).alias("row"))
    found, subroots = forest(leaves, height)
    subroots = materialize(subroots, "subroots")
    upper, top = forest(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.struct("tree", F.col("root").alias("subroot")).alias("row")))
    upper = materialize(upper.select("row.*", F.col("proof").alias("rest"), top.select("root").scalar().alias("root")), "roots")
    return found.join(upper, "tree").select("row.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    nothing = F.lit("")
    return F.aggregate(proof, leaf, lambda digest, x: F.sha2(F.concat(F.coalesce(x["before"], nothing), digest, F.coalesce(x["after"], nothing)), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda x: F.array(x["before"], x["after"]))), ""), 256)
