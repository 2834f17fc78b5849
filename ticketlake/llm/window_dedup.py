"""Remove long word passages that an earlier document, or place, already has.

A window of 20 words can only repeat if both its halves do. So windows of a
short length are counted first; only where two adjoining ones repeat is the
window of twice the length looked up, and so on up to the full length. Most
text is unique and leaves after the first, compact count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketlake.llm import rounds
from ticketlake.llm.hashing import WHITE_SPACE, buffers, byte_values, distinct, ngrams, whole, words

VALUES = byte_values(WHITE_SPACE)
RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
RESULT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("kept_sha256", pa.string())])
NO_ID = np.iinfo(np.int64).max


class Level:
    """The windows of one length that are still candidates in a page."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, length: int, parts: int):
        self.length, self.offsets, self.parts = length, offsets, parts
        self.hashes = ngrams(hashes, length)
        self.at = np.flatnonzero(whole(offsets, length, len(self.hashes)))
        self._look()

    def _look(self) -> None:
        self.keys, self.first, self.which, self.counts = distinct(self.hashes[self.at])
        self.order, self.part = rounds.sending_order(self.keys, self.first, self.parts)

    def doubled(self, seen: np.ndarray) -> None:
        """Go on to twice the length where two adjoining windows repeat."""
        repeats = np.zeros(len(self.hashes) + self.length, bool)
        repeats[self.at] = ((rounds.placed(self.order, seen) > 1) | (self.counts > 1))[self.which]
        n = max(0, len(self.hashes) - self.length)
        self.at = np.flatnonzero(repeats[:n] & repeats[self.length : self.length + n] & whole(self.offsets, 2 * self.length, n))
        self.hashes = ngrams_of_two(self.hashes, self.length)
        self.length *= 2
        self._look()


def ngrams_of_two(hashes: np.ndarray, apart: int) -> np.ndarray:
    if len(hashes) <= apart:
        return np.zeros(0, np.uint64)
    return ngrams(np.stack([hashes[:-apart], hashes[apart:]], 1).ravel(), 2)[::2]


def levels(page: pa.Table, found: dict, start: int, parts: int) -> tuple[Level, np.ndarray]:
    """The candidates left after the answers to all rounds but the last."""
    hashes, offsets = words(*buffers(page["text"]), VALUES)
    level = Level(hashes, offsets, start, parts)
    nothing = np.zeros(0, np.uint8)
    for k in range(len(found)):
        level.doubled(found.get(k, nothing))
    return level, offsets


def remove_repeated_windows(docs: DataFrame, window: int = 20, doublings: int = 1, with_text: bool = True) -> DataFrame:
    """Drop each word covered by a `window`-word sequence that also starts earlier.

    docs has doc_id and text; other columns are ignored. Earlier means a
    smaller doc_id, or an earlier start in the same document. Windows are
    judged on the input. Words are separated by ASCII white space. A null or
    empty text has no words; a text shorter than the window stays whole. Rows
    without id come last; rows that share an id are told apart by their text
    or place. Returns a row per input row: doc_id, n_words, n_removed,
    kept_text (the kept words joined by a space) and its kept_sha256.
    """
    if window % (1 << doublings):
        raise ValueError(f"{window} words can't be halved {doublings} times")
    start, last = window >> doublings, doublings
    pages, parts = rounds.paged(docs)

    def ask(number: int, page: pa.Table, found: dict, step: int) -> Iterator[dict]:
        found = {k: found.get(k, np.zeros(0, np.uint8)) for k in range(step)}
        level, offsets = levels(page, found, start, parts)
        ids = page["id"].fill_null(NO_ID).to_numpy()
        keys = level.keys[level.order]
        if step < last:
            yield from rounds.pack(number, level.part, keys.astype("<u4"))
        else:
            at = np.searchsorted(offsets, level.at[level.first[level.order]], side="right") - 1
            yield from rounds.pack(number, level.part, keys, ids[at])

    packs = rounds.first_question(pages, lambda n, page: ask(n, page, {}, 0))
    answers = None
    for step in range(doublings + 1):
        judge, width = (rounds.seen_earlier, 8) if step == last else (rounds.times_seen, 4)
        said = rounds.answer(packs, step, judge, width)
        answers = said if answers is None else answers.union(said)
        if step < last:
            packs = rounds.next_question(pages, answers, lambda n, page, found, step=step + 1: ask(n, page, found, step))

    def finish(_: int, page: pa.Table, found: dict) -> pa.Table:
        nothing = np.zeros(0, np.uint8)
        level, offsets = levels(page, {k: found.get(k, nothing) for k in range(last)}, start, parts)
        again = np.ones(len(level.at), bool)
        again[level.first] = rounds.placed(level.order, found.get(last, nothing)).astype(bool)
        cover = np.zeros(int(offsets[-1]) + 1, np.int32)
        np.add.at(cover, level.at[again], 1)
        np.add.at(cover, level.at[again] + window, -1)
        keep = np.cumsum(cover)[:-1] == 0
        rows: dict[str, list] = {k: [] for k in RESULT_SCHEMA.names}
        for k, text in enumerate(page["text"]):
            own, some = keep[offsets[k] : offsets[k + 1]], (text.as_py() or "").encode().split()
            kept = b" ".join(some if own.all() else compress(some, own.tolist()))
            rows["n_words"].append(len(some))
            rows["n_removed"].append(len(own) - int(own.sum()))
            rows["kept_text"].append(kept.decode() if with_text else None)
            rows["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
        rows["doc_id"] = page["id"].to_pylist()
        return pa.Table.from_pydict(rows, RESULT_SCHEMA)

    return rounds.with_answers(pages, answers, finish, RESULT)
