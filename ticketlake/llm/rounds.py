"""Ask all other documents about a document's keys, a page of documents at a time.

Documents are dealt into pages of a few MB. A page sends its distinct 64-bit
keys, packed, to the range of the key space that each falls in. A range sees
every page's keys, and answers each page with one byte per key. Rows are
therefore packs of keys, and a key that is in every document costs one entry
per page. The texts are shuffled once: each step reads the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PAGE_BYTES = 4_000_000
PACKS = "part int, page long, n long, keys binary, ids binary, extra binary"
ANSWERS = "round int, page long, part int, found binary"


def paged(docs: DataFrame, carried: bool = False) -> tuple[DataFrame, int]:
    """(page, id, text) and the number of key ranges, both by the size of all texts.
    If `carried`, also `row`, all other columns of docs."""
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    pages = 1 + ((size or 0) + 64 * rows) // PAGE_BYTES
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.sha1(F.col("text").cast("binary"))))
    rest = [other_columns(docs)] if carried else []
    return docs.select(F.pmod(key, F.lit(pages)).alias("page"), F.col("doc_id").cast("long").alias("id"), "text", *rest), int(pages)


def other_columns(docs: DataFrame) -> Column:
    """All columns but the text, as the struct `row`."""
    return F.struct(*[docs[x] for x in docs.columns if x != "text"]).alias("row")


def with_row(schema: str, docs: DataFrame) -> StructType:
    return StructType.fromDDL(schema).add(docs.select(other_columns(docs)).schema["row"])


def in_order(page: pa.Table) -> pa.Table:
    """The page's documents by id, then text, nulls last: the same on every run."""
    return page.sort_by([("id", "ascending"), ("text", "ascending")])


def sending_order(keys: np.ndarray, first: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which a page sends its distinct keys, and so gets answers: by
    range, then by place in the page. Also the ranges, in that order."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    order = np.argsort(part << np.uint64(40) | first.astype(np.uint64))
    return order, part[order]


def placed(order: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Answers by key, not by sending order."""
    out = np.zeros(len(order), np.uint8)
    out[order] = found
    return out


def pack(page: int, part: np.ndarray, keys: np.ndarray, ids: np.ndarray | None = None, extra: Callable[[int, int], bytes] | None = None) -> Iterator[dict]:
    """Rows for keys in sending order. 32-bit keys will do where a rare false repeat does no harm."""
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
        if b > a:
            yield {
                "part": int(part[a]),
                "page": page,
                "n": int(b - a),
                "keys": keys[a:b].tobytes(),
                "ids": None if ids is None else ids[a:b].astype("<i8").tobytes(),
                "extra": None if extra is None else extra(a, b),
            }


def table(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=schema)


PACK_SCHEMA = pa.schema([("part", pa.int32()), ("page", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary()), ("extra", pa.binary())])
ANSWER_SCHEMA = pa.schema([("round", pa.int32()), ("page", pa.int64()), ("part", pa.int32()), ("found", pa.binary())])


def first_question(pages: DataFrame, ask: Callable[[int, pa.Table], Iterator[dict]]) -> DataFrame:
    def run(page: pa.Table) -> pa.Table:
        return table(list(ask(page["page"][0].as_py(), in_order(page))), PACK_SCHEMA)

    return pages.groupBy("page").applyInArrow(run, PACKS)


def next_question(pages: DataFrame, answers: DataFrame, ask: Callable[[int, pa.Table, dict], Iterator[dict]]) -> DataFrame:
    return with_answers(pages, answers, lambda number, page, found: table(list(ask(number, page, found)), PACK_SCHEMA), PACKS)


def with_answers(pages: DataFrame, answers: DataFrame, work: Callable[[int, pa.Table, dict], pa.Table], schema: str | StructType) -> DataFrame:
    """work gets a page and, by round, the answers in sending order."""

    def run(page: pa.Table, said: pa.Table) -> pa.Table:
        found: dict[int, list] = {}
        for x in said.sort_by("part").to_pylist():
            found.setdefault(x["round"], []).append(np.frombuffer(x["found"], np.uint8))
        return work(page["page"][0].as_py(), in_order(page), {k: np.concatenate(v) for k, v in found.items()})

    return pages.groupBy("page").cogroup(answers.groupBy("page")).applyInArrow(run, schema)


def answer(packs: DataFrame, number: int, judge: Callable[[pa.Table, np.ndarray], np.ndarray], width: int = 8) -> DataFrame:
    """judge gets the packs of a range and all their keys. It returns a byte for each key, or an array of bytes for each pack."""

    def run(packs: pa.Table) -> pa.Table:
        packs = packs.sort_by("page")
        keys = np.concatenate([np.frombuffer(x.as_py(), f"<u{width}") for x in packs["keys"]])
        found = judge(packs, keys)
        if isinstance(found, np.ndarray):
            found = np.split(found.astype(np.uint8), np.cumsum(packs["n"].to_numpy())[:-1])
        rows = zip(packs["page"].to_pylist(), packs["part"].to_pylist(), found, strict=True)
        return table([{"round": number, "page": p, "part": k, "found": x.tobytes()} for p, k, x in rows], ANSWER_SCHEMA)

    return packs.groupBy("part").applyInArrow(run, ANSWERS)


def times_seen(_: pa.Table, keys: np.ndarray) -> np.ndarray:
    """In how many packs each key is, up to 255."""
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, np.diff(keys[order]) != 0] if len(keys) else np.zeros(0, bool)
    counts = np.diff(np.r_[np.flatnonzero(new), len(keys)])
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(counts, counts)
    return np.minimum(out, 255)


def seen_earlier(packs: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Whether another page has the key in a document with a smaller id; equal ids count by page."""
    ids = np.concatenate([np.frombuffer(x.as_py(), "<i8") for x in packs["ids"]])
    order = np.lexsort((np.arange(len(keys)), ids, keys))  # packs come by page
    out = np.zeros(len(keys), bool)
    out[order[1:]] = np.diff(keys[order]) == 0
    return out
