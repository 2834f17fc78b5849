"""Word and n-gram hashes of many texts at once, in numpy.

A table gives each byte a random 64-bit value; bytes outside words have the
value 0, and folding case means giving `A` the value of `a`. A word's hash is a
polynomial over its bytes, so one pass over a buffer hashes all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 & ~7 | 5
SLICE = 1 << 20

WHITE_SPACE = (0x20, *range(0x09, 0x0E))
#: ASCII characters other than digits and letters, once letters are lower case.
NOT_ALPHANUMERIC = (*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def byte_values(separators: tuple[int, ...] = (), fold_case: bool = False) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    values[[x for x in separators if not (fold_case and 0x41 <= x < 0x5B)]] = 0
    return values


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = powers(BASE, 2 * SLICE)
INVERSE = powers(pow(BASE, -1, 1 << 64), 2 * SLICE)


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of each text's words."""
    inside = (values != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        # a slice of whole words; a word longer than a slice is taken in parts
        to = max(k + 1, int(np.searchsorted(starts, starts[k] + SLICE)))
        end = int(starts[to]) if to < len(starts) else len(data)
        if end - starts[k] <= 2 * SLICE:
            at = starts[k:to] - starts[k]
            summed = np.add.reduceat(values[data[starts[k] : end]] * POWERS[: end - starts[k]], at)
            out[k:to] = summed * INVERSE[at]
        else:
            for i in range(k, to):
                stop = int(starts[i + 1]) if i + 1 < len(starts) else len(data)
                total, scale = 0, 1
                for s in range(int(starts[i]), stop, SLICE):
                    part = values[data[s : min(stop, s + SLICE)]]
                    total += int((part * POWERS[: len(part)]).sum(dtype=np.uint64)) * scale
                    scale = scale * int(POWERS[SLICE]) % (1 << 64)
                out[i] = total % (1 << 64)
        k = to
    return mix(out), np.searchsorted(starts, offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each word on; the last n - 1 words have none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mix(total)


def whole(offsets: np.ndarray, n: int, count: int) -> np.ndarray:
    """For each of `count` n-grams: whether it lies within one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    return np.arange(count) + n <= ends


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ascending distinct keys; where each is first; which one each key is; their counts."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, starts) if len(keys) else order
    return ordered[starts], first, which, np.diff(np.r_[starts, len(keys)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def in_pieces(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take about `size` bytes; a longer text comes alone."""
    for batch in batches:
        done = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) + np.arange(batch.num_rows) * 64
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(done, (done[a - 1] if a else 0) + size)))
            yield batch.slice(a, b - a)
            a = b
