"""Find and remove byte strings that repeat, with suffix arrays over repeated stretches.

Any string of `length` bytes picks one seed in it: the 24-byte gram with the
smallest hash. Equal strings pick equal seeds, so all places of a repeated
string meet at one seed. A text is cut into stretches, the strings that share
a seed. Most seeds occur once and drop out. The stretches of the others are
gathered by seed; there an enhanced suffix array over their string starts is
scanned with a stack for common-prefix intervals. An interval whose strings
follow different bytes is a maximal repeat, and all its places are known.
Identical stretches enter the array once, as the earliest.

A line in many documents, with other text around it, gives its seed a new
stretch in nearly each. The strings of such a crowded seed are dealt out by
hashes of their own instead, so that no task has to hold all its stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketlake.llm import rounds
from ticketlake.llm.hashing import BASE, INVERSE, POWERS, SLICE, buffers, byte_values, distinct, mix

GRAM = 24
VALUES = byte_values()
NO_ID = np.iinfo(np.int64).max
#: Different stretches of one seed that are put into one suffix array.
SEED_STRETCHES = 2000
UNIQUE, EARLIEST, COPY, CROWDED = 0, 1, 2, 3
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last string start of each stretch, its seed's hash and its text's hash."""
    out: list[tuple] = []
    short = np.zeros(len(data) + 1, np.int8)  # where no whole string starts
    filled = offsets[:-1] < offsets[1:]
    short[np.maximum(offsets[:-1], offsets[1:] - length + 1)[filled]] += 1
    short[offsets[1:][filled]] -= 1
    starts_here = np.cumsum(short, dtype=np.int8)[:-1] == 0
    wide = length - GRAM + 1
    for s in range(0, len(data) - length + 1, SLICE):
        sub = np.ascontiguousarray(data[s : s + SLICE + length - 1])
        eight = np.ndarray(len(sub) - 7, "<u8", sub, strides=(1,))
        n = len(sub) - GRAM + 1
        gram = np.zeros(n, np.uint64)
        for k in range(0, GRAM, 8):
            gram = (gram + eight[k : k + n]) * np.uint64(BASE + 2 * k)
            gram ^= gram >> np.uint64(31)
        least, span = gram & ~np.uint64((1 << 21) - 1) | np.arange(n, dtype=np.uint64), 1
        while 2 * span <= wide:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        m = len(sub) - length + 1
        seed = (np.minimum(least[:m], least[wide - span : wide - span + m]) & np.uint64((1 << 21) - 1)).astype(np.int64)
        at = np.flatnonzero(starts_here[s : s + m])
        if not len(at):
            continue
        new = np.r_[True, (np.diff(seed[at]) != 0) | (np.diff(at) != 1)]
        first = at[new]
        last = at[np.r_[new[1:], True]]
        summed = np.zeros(len(sub) + 1, np.uint64)
        np.cumsum(VALUES[sub] * POWERS[: len(sub)], out=summed[1:])
        text = (summed[last + length] - summed[first]) * INVERSE[first]
        out.append((first + s, last + s, mix(gram[seed[first]]), mix(text + (last - first).astype(np.uint64) * np.uint64(BASE))))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` bytes from each start on."""
    eight = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
    total = np.zeros(len(starts), np.uint64)
    for k in (*range(0, length - 8, 8), length - 8):
        total = mix(total + eight[starts + k] + np.uint64(BASE))
    return total


def suffix_array(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes from `starts` up to `ends`, and the bytes that each
    shares with the one before, 0 if under `length`. Suffixes that share less
    with any other are ordered by `length` bytes only."""
    view = np.ndarray(max(0, len(text) - length + 1), f"S{length}", text, strides=(1,))
    order = np.argsort(view[starts], kind="stable")
    common = np.zeros(len(order), np.int64)
    if len(order) < 2:
        return order, common
    same = np.r_[False, view[starts[order[1:]]] == view[starts[order[:-1]]]]
    shared = np.flatnonzero(same | np.r_[same[1:], False])
    run = np.cumsum(~same[shared])
    for a, b in blocks(run, 200_000):
        some = order[shared[a:b]]
        rest = ends[some] - starts[some] - length
        at = np.arange(max(1, rest.max()))
        inside = at < rest[:, None]
        tail = np.where(inside, text[np.where(inside, (starts[some] + length)[:, None] + at, 0)] + np.uint8(1), np.uint8(0))
        new = np.lexsort((np.ascontiguousarray(tail).view(f"S{len(at)}").ravel(), run[a:b]))
        order[shared[a:b]], tail, rest = some[new], tail[new], rest[new]
        differ = (tail[1:] != tail[:-1]) | (tail[1:] == 0)
        more = np.where(differ.any(1), differ.argmax(1), len(at))
        common[shared[a + 1 : b]] = length + more
    common[~same] = 0
    return order, common


def blocks(run: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of blocks of about `size` entries that don't cut a run."""
    a = 0
    while a < len(run):
        b = len(run) if a + size >= len(run) else int(np.searchsorted(run, run[a + size], side="right"))
        yield a, b
        a = b


def maximal_repeats(common: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(length, from, to) of each common-prefix interval whose suffixes follow
    different bytes. `before`: the byte before each suffix, or -1 if it may differ."""
    differs = np.r_[0, np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))]
    at = np.flatnonzero(common)
    stack: list[tuple[int, int]] = []  # (length, from) of the open intervals, longer ones on top
    last = -2
    for i, shared in zip(at.tolist(), common[at].tolist(), strict=True):
        start = i - 1
        if i != last + 1:
            while stack:
                n, a = stack.pop()
                if differs[last] > differs[a]:
                    yield n, a, last + 1
        while stack and stack[-1][0] > shared:
            n, start = stack.pop()
            if differs[i - 1] > differs[start]:
                yield n, start, i
        if not stack or stack[-1][0] < shared:
            stack.append((shared, start))
        last = i
    while stack:
        n, a = stack.pop()
        if differs[last] > differs[a]:
            yield n, a, last + 1


def repeats(text: np.ndarray, sizes: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, places) of the maximal repeats of at least `length` bytes in pieces of the given sizes."""
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(sizes)), counts)
    starts = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + (ends - sizes)[piece]
    order, common = suffix_array(text, starts, ends[piece], length)
    array, piece = starts[order], piece[order]
    before = np.where(array == (ends - sizes)[piece], -1, text[array - 1].astype(np.int64))
    for n, a, b in maximal_repeats(common, before):
        yield n, array[a:b]


def judge_seeds(packs: pa.Table, seeds: np.ndarray, most: int = SEED_STRETCHES) -> np.ndarray:
    """UNIQUE where no other stretch has the seed; of equal stretches one is EARLIEST,
    or CROWDED if the seed has more than `most` different ones."""
    text = np.concatenate([np.frombuffer(x.as_py(), "<u8") for x in packs["extra"]])
    out = np.where(rounds.times_seen(packs, seeds) > 1, EARLIEST, UNIQUE)
    out[rounds.seen_earlier(packs, text)] = COPY
    different = np.flatnonzero(out == EARLIEST)
    _, _, which, counts = distinct(seeds[different])
    out[different[counts[which] > most]] = CROWDED
    return out


def judge_texts(packs: pa.Table, sizes: np.ndarray, length: int) -> list[np.ndarray]:
    """Per string start of each stretch: whether the string also starts earlier."""
    text = np.frombuffer(b"".join(x.as_py() for x in packs["extra"]), np.uint8)
    sizes = sizes.astype(np.int64)
    ids = np.concatenate([np.frombuffer(x.as_py(), "<i8") for x in packs["ids"]])
    ends = np.cumsum(sizes)
    rank = np.empty(len(ids), np.int64)
    rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))  # packs come by page, stretches by place
    marks = np.zeros(len(text) + 1, np.int64)
    for n, places in repeats(text, sizes, length):
        later = np.delete(places, np.argmin(rank[np.searchsorted(ends, places, side="right")]))
        np.add.at(marks, later, 1)
        np.add.at(marks, later + n - length + 1, -1)
    again = np.cumsum(marks[:-1]) > 0
    cuts = ends[np.cumsum(packs["n"].to_numpy()) - 1]
    return [x.astype(np.uint8) for x in np.split(again, cuts[:-1])]


class Page:
    """A page's distinct stretches and what has been said about them."""

    def __init__(self, page: pa.Table, length: int, parts: int):
        self.length, self.parts = length, parts
        self.data, self.offsets = buffers(page["text"])
        self.ids = page["id"].fill_null(NO_ID).to_numpy()
        self.from_, self.to, self.seeds, texts = stretches(self.data, self.offsets, length)
        self.texts, self.first, self.which, _ = distinct(texts)
        self.order, self.part = rounds.sending_order(self.seeds[self.first], self.first, parts)

    def owner(self, at: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.offsets, at, side="right") - 1]

    def chosen(self, said: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches for the suffix arrays in sending order, and their ranges."""
        return self.first[self.order[said == EARLIEST]], self.part[said == EARLIEST]

    def crowded(self, said: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where the strings of crowded seeds start; their distinct hashes, where each
        is first among the starts, and the order and ranges in which they are sent."""
        some = np.sort(self.first[self.order[said == CROWDED]])
        n = self.to[some] - self.from_[some] + 1
        starts = np.arange(n.sum()) + np.repeat(self.from_[some] - (np.cumsum(n) - n), n)
        keys, first, _, _ = distinct(string_hashes(self.data, starts, self.length))
        return starts, keys, first, *rounds.sending_order(keys, first, self.parts)


def whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The marks, extended so that no UTF-8 character is cut."""
    character = np.cumsum(data & 0xC0 != 0x80)
    cut = np.zeros(len(data) + 1, bool)
    cut[character[gone]] = True
    return cut[character]


def remove_repeats(docs: DataFrame, length: int = 100, with_text: bool = True, as_rows: bool = False) -> DataFrame:
    """Remove each byte covered by a `length`-byte string that also starts earlier.

    docs has doc_id and text; other columns are ignored. Texts are taken as
    UTF-8, null as empty. Earlier means a smaller doc_id, or an earlier start
    in the same document; strings may overlap, never cross documents, and are
    judged on the input. Rows without id come last; rows that share an id are
    told apart by text or place. Returns a row per input row: doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept (the remaining bytes) and
    its kept_sha256. With `as_rows`, removal takes whole characters, so that
    `kept` is text, and `row` holds the other columns of docs.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    pages, parts = rounds.paged(docs, as_rows)
    most = SEED_STRETCHES

    def send_seeds(number: int, table: pa.Table) -> Iterator[dict]:
        page = Page(table, length, parts)
        first, texts = page.first[page.order], page.texts[page.order]
        yield from rounds.pack(number, page.part, page.seeds[first].astype("<u4"), page.owner(page.from_[first]), lambda a, b: texts[a:b].tobytes())

    def send_texts(number: int, table: pa.Table, found: dict) -> Iterator[dict]:
        page = Page(table, length, parts)
        if 0 in found:
            some, part = page.chosen(found[0])
            a, b = page.from_[some], page.to[some] + length
            yield from rounds.pack(number, part, (b - a).astype("<u4"), page.owner(a), lambda i, j: b"".join(page.data[x:y].tobytes() for x, y in zip(a[i:j].tolist(), b[i:j].tolist(), strict=True)))
            starts, keys, first, order, part = page.crowded(found[0])
            yield from rounds.pack(number, part + np.uint64(parts), keys[order], page.owner(starts[first[order]]))

    def judge(packs: pa.Table, numbers: np.ndarray) -> np.ndarray | list[np.ndarray]:
        if packs["part"][0].as_py() >= parts:  # strings of crowded seeds
            return rounds.seen_earlier(packs, numbers.view("<u8"))
        return judge_texts(packs, numbers, length)

    def finish(_: int, table: pa.Table, found: dict) -> pa.Table:
        page = Page(table, length, parts)
        marks = np.zeros(len(page.data) + 1, np.int32)
        if 0 in found:
            copy = np.ones(len(page.from_), bool)
            copy[page.first] = rounds.placed(page.order, found[0]) == COPY
            np.add.at(marks, page.from_[copy], 1)
            np.add.at(marks, page.to[copy] + length, -1)
        if 1 in found:
            some, _ = page.chosen(found[0])
            n = page.to[some] + length - page.from_[some]
            at = np.flatnonzero(found[1][: n.sum()])
            k = np.searchsorted(np.cumsum(n), at, side="right")
            at = at - (np.cumsum(n) - n)[k] + page.from_[some][k]
            np.add.at(marks, at, 1)
            np.add.at(marks, at + length, -1)
            starts, _, first, order, _ = page.crowded(found[0])
            again = np.ones(len(starts), bool)
            again[first] = rounds.placed(order, found[1][n.sum() :])
            np.add.at(marks, starts[again], 1)
            np.add.at(marks, starts[again] + length, -1)
        gone = np.cumsum(marks[:-1]) > 0
        gone = whole_characters(gone, page.data) if as_rows else gone
        rows: dict[str, list] = {k: [] for k in RESULT_SCHEMA.names}
        for a, b in zip(page.offsets[:-1].tolist(), page.offsets[1:].tolist(), strict=True):
            own = gone[a:b]
            kept = (page.data[a:b][~own] if own.any() else page.data[a:b]).tobytes()
            rows["n_bytes"].append(b - a)
            rows["n_removed"].append(b - a - len(kept))
            rows["n_spans"].append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
            rows["kept"].append(kept if with_text else None)
            rows["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
        rows["doc_id"] = table["id"].to_pylist()
        found = pa.Table.from_pydict(rows, RESULT_SCHEMA)
        return found.append_column("row", table["row"]) if as_rows else found

    seeds = rounds.answer(rounds.first_question(pages, send_seeds), 0, lambda packs, seeds: judge_seeds(packs, seeds, most), 4)
    texts = rounds.answer(rounds.next_question(pages, seeds, send_texts), 1, judge, 4)
    return rounds.with_answers(pages, seeds.union(texts), finish, rounds.with_row(RESULT, docs) if as_rows else RESULT)
