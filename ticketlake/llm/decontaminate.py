"""Find passages of benchmark items in documents by their rarest shingle.

A document that holds a window of an item's words holds all its shingles, so
the rarest of them is the only one it needs to be looked up by. How rare each
is, is counted over all documents. Where a document has that shingle, the
windows around it are hashed and looked up among those of the items. Windows
and shingles are tables; only sorted arrays of hashes are broadcast, a bounded
number at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.llm.hashing import NOT_ALPHANUMERIC, buffers, byte_values, in_pieces, ngrams, owners, whole, words
from ticketlake.llm.rounds import other_columns
from ticketlake.plans.storage import materialize

VALUES = byte_values(NOT_ALPHANUMERIC, fold_case=True)
SHINGLE = 3
#: About how many shingles or windows are broadcast for one pass over the documents.
PASS_ROWS = 4_000_000


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """A row for each window of each item: its number of words, their hash, and its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, 500_000):
            hashes, offsets = words(*buffers(batch["text"]), VALUES)
            ids, sizes = batch["item_id"].to_numpy(), np.minimum(np.diff(offsets), window)
            for size in np.unique(sizes[sizes > 0]).tolist():
                n, grams = min(SHINGLE, size), ngrams(hashes, size)
                owner = owners(offsets)[: len(grams)]
                at = np.flatnonzero(whole(offsets, size, len(grams)) & (sizes[owner] == size))
                shingles = ngrams(hashes, n)[at[:, None] + np.arange(size - n + 1)]
                ends = pa.array(np.arange(len(at) + 1) * shingles.shape[1], pa.int32())
                new = {"item": ids[owner[at]], "length": np.full(len(at), n), "size": np.full(len(at), size), "window": grams[at].view(np.int64)}
                lists = pa.ListArray.from_arrays(ends, pa.array(shingles.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, new.values()), lists], names=[*new, "shingles"])

    return items.mapInArrow(run, "item long, length long, size long, window long, shingles array<long>")


def in_passes(rows: DataFrame) -> Iterator[pa.Table]:
    """All rows, in parts of about PASS_ROWS."""
    passes = 1 + rows.count() // PASS_ROWS
    for k in range(passes):
        yield rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(passes)) == k).toArrow()


def hashes_of(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def places(hashes: np.ndarray, offsets: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts have one of the n-word keys, and which."""
    grams = ngrams(hashes, n)
    if not len(keys) or not len(grams):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    which = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
    at = np.flatnonzero((keys[which] == grams) & whole(offsets, n, len(grams)))
    return at, which[at]


def shingle_counts(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Occurrences in all documents of each of the distinct (length, shingle) that has any."""

    def count(some: pa.Table) -> DataFrame:
        length, keys = some["length"].to_numpy(), hashes_of(some["shingle"])
        shared = docs.sparkSession.sparkContext.broadcast({n: np.sort(keys[length == n]) for n in np.unique(length).tolist()})

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = {n: np.zeros(len(keys), np.int64) for n, keys in shared.value.items()}
            for batch in in_pieces(batches):
                hashes, offsets = words(*buffers(batch["text"]), VALUES)
                for n, total in sums.items():
                    which, seen = np.unique(places(hashes, offsets, shared.value[n], n)[1], return_counts=True)
                    total[which] += seen
            for n, total in sums.items():
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), n)), pa.array(shared.value[n][at].view(np.int64)), pa.array(total[at])], names=["length", "shingle", "seen"])

        return docs.select("text").mapInArrow(run, "length long, shingle long, seen long")

    return reduce(DataFrame.union, map(count, in_passes(shingles))).groupBy("length", "shingle").agg(F.sum("seen").alias("seen"))


def rarest_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The distinct (item, length, size, window) that documents may have, each with its rarest shingle."""
    single = windows.select("item", "length", "size", "window", F.explode("shingles").alias("shingle"))
    counts = shingle_counts(docs, materialize(single.select("length", "shingle").distinct(), "shingles"))
    seen = F.coalesce("seen", F.lit(0))
    best = single.join(counts, ["length", "shingle"], "left").groupBy("item", "length", "size", "window").agg(F.min(seen).alias("seen"), F.min_by("shingle", seen).alias("shingle"))
    return best.where("seen > 0").drop("seen")


def look_up(found: DataFrame, some: pa.Table) -> DataFrame:
    """Add the places and items of some windows to (row, text, hit, items)."""
    length, size, ids = (some[x].to_numpy() for x in ("length", "size", "item"))
    windows, shingles = hashes_of(some["window"]), hashes_of(some["shingle"])
    order = np.argsort(windows, kind="stable")
    index = {}  # by length of shingle: the shingles; by size: the windows in order, and the item of each
    for n in np.unique(length).tolist():
        by_size = {m: order[size[order] == m] for m in np.unique(size[length == n]).tolist()}
        index[n] = np.unique(shingles[length == n]), {m: (windows[at], ids[at]) for m, at in by_size.items()}
    shared = found.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            hashes, offsets = words(*buffers(batch["text"]), VALUES)
            hit = np.zeros(len(hashes), bool)
            items = [set(x or ()) for x in batch["items"].to_pylist()]
            for k, x in enumerate(batch["hit"].to_pylist()):
                if x is not None:
                    hit[offsets[k] : offsets[k + 1]] = np.frombuffer(x, bool)
            for n, (keys, by_size) in shared.value.items():
                at, _ = places(hashes, offsets, keys, n)
                for size, (windows, ids) in by_size.items() if len(at) else ():
                    grams = ngrams(hashes, size)
                    starts = np.unique(at[:, None] - np.arange(size - n + 1))
                    starts = starts[(starts >= 0) & (starts < len(grams))]
                    doc = np.searchsorted(offsets, starts, side="right") - 1
                    first, last = (np.searchsorted(windows, grams[starts], side=x) for x in ("left", "right"))
                    same = (first < last) & (starts + size <= offsets[doc + 1])
                    hit[starts[same][:, None] + np.arange(size)] = True
                    for k, a, b in np.unique(np.stack([doc[same], first[same], last[same]], 1), axis=0).tolist():
                        items[k].update(ids[a:b].tolist())
            hits = [hit[a:b].tobytes() if items[k] else None for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True))]
            new = {"n_words": pa.array(np.diff(offsets)), "hit": pa.array(hits, pa.binary()), "items": pa.array([sorted(x) for x in items], pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *new.values()], names=["row", "text", *new])

    schema = StructType(found.select("row", "text").schema.fields + StructType.fromDDL("n_words long, hit binary, items array<long>").fields)
    return found.select("row", "text", "hit", "items").mapInArrow(run, schema)


def find_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    docs has doc_id and text, items has item_id and text; other columns are
    ignored. Words are runs of ASCII letters and digits and of any characters
    beyond ASCII; A-Z count as a-z. A passage is `window` consecutive words of
    an item, or all words of a shorter one. Items without words or id are
    ignored; a null text has no words. Windows are looked up in passes of about
    PASS_ROWS, so any number of items will do. Returns a row per input row:
    doc_id, n_words, n_hit, n_items, items (ascending ids), items_sha256 (over
    the ids as sorted, comma-joined strings) and contaminated; also the text,
    as `row` the other columns of docs, and long_passage: whether more than half
    a `window` of hit words follow each other, be they of one item or of several
    short ones.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    found = docs.select(other_columns(docs), "text", F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<bigint>").alias("items"))
    windows = materialize(item_windows(items, window), "windows")
    for some in in_passes(materialize(rarest_shingles(docs, windows), "rarest")):
        found = look_up(found, some)
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    hit = F.coalesce(F.length(F.translate(F.hex("hit"), "0", "")), F.lit(0)).cast("long")
    long_passage = F.coalesce(F.hex("hit").contains("01" * (window // 2 + 1)), F.lit(False))
    return found.select(F.col("row.doc_id").cast("long").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items", F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "text", "row", long_passage.alias("long_passage"))
