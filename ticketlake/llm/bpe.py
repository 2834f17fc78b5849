"""Byte-level BPE encoding and decoding with a rank queue.

Merging always takes the pair of the lowest rank, leftmost first. The queue
keeps a bucket of positions for each rank, and bitmaps in two levels whose
lowest set bits lead to the lowest rank that has any. Positions are places in
a linked list of tokens; entries of pairs that have changed since are skipped.
So a text piece of n bytes takes a number of steps in proportion to n, also
where the split pattern leaves a very long one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ticketlake.llm.hashing import in_pieces

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces whose ids a Python worker remembers before it starts anew.
REMEMBERED = 800_000
RESULT = "doc_id long, n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string"


class Encoder(dict):
    """Token ids, packed as little-endian 32-bit integers, by text piece."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        self.filled = [0] * (len(self.tokens) // 256 + 1)  # a bit for each rank that has positions
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        rank_of, filled, longest = self.ranks.get, self.filled, self.longest
        if (whole := rank_of(piece)) is not None:
            return [whole]
        n, groups = len(piece), 0  # groups: a bit for each number in `filled` that isn't 0
        after, before = list(range(1, n + 1)), list(range(-1, n))
        pairs = [rank_of(piece[i : i + 2], -1) for i in range(n - 1)]
        pairs.append(-1)
        buckets: dict[int, list[int]] = {}
        for i, rank in enumerate(pairs):
            if rank in buckets:
                buckets[rank].append(i)
            elif rank >= 0:
                buckets[rank] = [i]
                filled[rank >> 8] |= 1 << (rank & 255)
                groups |= 1 << (rank >> 8)
        while groups:
            group = (groups & -groups).bit_length() - 1
            bits = filled[group]
            rank = group << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                filled[group] = bits = bits & (bits - 1)
                if not bits:
                    groups &= groups - 1
            if pairs[i] != rank:
                continue  # one of the pair's tokens has been merged since
            j = after[i]
            end = after[i] = after[j]
            before[end] = i
            pairs[j] = -1
            for k, to in ((i, after[end] if end < n else 0), (before[i], end)):
                if k < 0:
                    continue
                pairs[k] = rank = rank_of(piece[k:to], -1) if 0 < to - k <= longest else -1
                if rank in buckets:
                    heappush(buckets[rank], k)
                elif rank >= 0:
                    buckets[rank] = [k]
                    filled[rank >> 8] |= 1 << (rank & 255)
                    groups |= 1 << (rank >> 8)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i : after[i]]))
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def encoder_of(rank_file: bytes) -> Encoder:
    """The worker's encoder, with what earlier tasks have left in it."""
    return Encoder(rank_file)


def encode_texts(docs: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """Token ids of each text, and digests of the ids and of what they decode to.

    docs has doc_id and text; other columns are ignored. rank_file is a
    vocabulary in tiktoken's format that the driver can open; special tokens
    are plain text. A null text counts as empty and has no tokens. Returns a
    row per input row: doc_id, n_tokens, ids, ids_sha256 (over little-endian
    32-bit integers) and decoded_sha256 (over the decoded bytes, equal to the
    text's own digest).
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks.value)
        for batch in in_pieces(batches):
            packed = [encoder.encode(x or "") for x in batch["text"].to_pylist()]
            counts = np.array([len(x) // 4 for x in packed], np.int64)
            ids = [np.frombuffer(x, "<u4") for x in packed]
            listed = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array(counts),
                    listed if with_ids else pa.nulls(len(ids), pa.list_(pa.int32())),
                    pa.array([hashlib.sha256(x).hexdigest() for x in packed]),
                    pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids]),
                ],
                names=["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)
