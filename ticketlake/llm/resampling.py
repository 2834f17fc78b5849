"""Choose documents like a target by importance resampling.

Two generative models over hashed words, one of the documents labelled good,
one of all documents, give each text a log ratio of its probabilities, here per word, so
that long texts don't weigh more. Adding
Gumbel noise to it and taking the largest sums draws documents without
replacement by their importance. How many are taken follows from documents
with labels that the target model hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.hashing import WHITE_SPACE, buffers, byte_values, in_pieces, ngrams, whole, words
from ticketlake.plans.storage import materialize

VALUES = byte_values((*WHITE_SPACE, ord(","), ord(".")))
BITS = 18
SMOOTHING = 2.0
#: Log ratios this near to that of ordinary words are taken as equal to it.
INDIFFERENT = 0.5
#: Words without meaning that are added to each text, so that short ones need more evidence.
PADDING = 20
#: Ratios are counted in steps of 1 / STEPS, up to LARGEST either way.
STEPS, LARGEST = 500, 8


def features(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-gram numbers for n up to `longest`, and the offsets of each text's."""
    hashes, offsets = words(*buffers(texts), VALUES)
    for n in range(1, longest + 1):
        grams = hashes if n == 1 else ngrams(hashes, n)
        inside = whole(offsets, n, len(grams))
        yield (grams[inside] >> np.uint64(64 - BITS)).astype(np.int64), np.r_[0, np.cumsum(inside)][np.minimum(offsets, len(grams))]


def sample_labels(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(doc_id, good, fit) of about `most` labelled documents at most, by a hash of their ids.
    Both halves have good ones if there are two, and the one not to fit has a bad one if there is any."""
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    known = known.groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    known = materialize(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels")
    share = min(1.0, most / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30))
    known = known.where(draw < int(share * (1 << 30)))
    ends = known.groupBy("good").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    fit = F.when(F.col("good") & (F.col("doc_id") == F.col("first")), True).when(F.col("doc_id") == F.col("last"), False).otherwise(draw % 2 == 0)
    return known.join(F.broadcast(ends), "good").select("doc_id", "good", fit.alias("fit"))


def learn_ratio(docs: DataFrame, known: DataFrame, longest: int) -> np.ndarray:
    """log(target / all) for each hashed n-gram, less that of ordinary ones; all documents are counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
        for batch in in_pieces(batches):
            chosen = batch["target"].fill_null(False).to_numpy(zero_copy_only=False)
            for grams, offsets in features(batch["text"], longest):
                raw += np.bincount(grams, minlength=1 << BITS)
                target += np.bincount(grams[np.repeat(chosen, np.diff(offsets))], minlength=1 << BITS)
        some = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(raw[some]), pa.array(target[some])], names=["gram", "raw", "target"])

    marked = docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id", (F.col("good") & F.col("fit")).alias("target"))), "doc_id", "left")
    rows = marked.select("text", "target").mapInArrow(run, "gram long, raw long, target long")
    rows = rows.groupBy("gram").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()  # 2 ** BITS rows at most
    raw, target = np.zeros(1 << BITS), np.zeros(1 << BITS)
    raw[rows["gram"].to_numpy(int)], target[rows["gram"].to_numpy(int)] = rows["raw"], rows["target"]
    likely = raw * (target.sum() / max(1, raw.sum()))
    weights = np.log((target + SMOOTHING) / (likely + SMOOTHING))
    order = np.argsort(weights)
    weights -= weights[order[np.searchsorted(np.cumsum(raw[order]), raw.sum() / 2)]]
    return np.where(np.abs(weights) < INDIFFERENT, 0, weights)


def log_ratio(text: Column, weights: np.ndarray, longest: int, docs: DataFrame) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for piece in in_pieces(iter([pa.RecordBatch.from_arrays([texts], names=["text"])])):
            total, size = np.zeros(piece.num_rows), PADDING
            for grams, offsets in features(piece["text"], longest):
                size = size + np.diff(offsets)
                filled = offsets[:-1] < offsets[1:]
                if filled.any():
                    total[filled] += np.add.reduceat(shared.value[grams], offsets[:-1][filled])
            out.append(total / size)
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def resample(docs: DataFrame, labels: DataFrame, temperature: float = 0.002, most_labels: int = 200_000, longest: int = 1, loss: int = 2, seed: int = 1) -> DataFrame:
    """The rows of docs that importance resampling towards good documents draws.

    docs has doc_id and text, and keeps all its columns. labels has doc_id,
    quality and toxic (0 or 1); a document is good if each of its labels says
    quality 1 and toxic 0, and rows with nulls are ignored. At most about
    `most_labels` of them are used. Half of these teach the target model; the
    other half set the number drawn: that of the documents whose ratio passes
    the bound that parts good from bad best, where losing a good document
    counts as much as keeping `loss` bad ones. The number is met to within the
    documents of one step of the sums. `temperature` scales the noise: 1 draws
    in proportion to importance, 0 takes the largest ratios. A null or empty
    text has ratio 0. The noise depends on the doc_id only, so repeated rows
    are drawn together. All rows stay if fewer than two of the documents are
    labelled good, or none bad, as nothing then tells how many to draw.
    """
    known = sample_labels(docs, labels, most_labels)
    weights = learn_ratio(docs, known, longest)
    ratio = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), log_ratio(F.col("text"), weights, longest, docs)))
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    noisy = F.floor((ratio - F.log(-F.log(draw)) * temperature) * STEPS)

    scored = docs.select("doc_id", F.floor(ratio * STEPS).alias("ratio"), noisy.alias("sum"))
    scored = scored.join(F.broadcast(known.where("not fit").select("doc_id", "good")), "doc_id", "left")
    counts = scored.groupBy("ratio", "sum", "good").agg(F.count("*").alias("n")).toPandas()  # as many rows as steps allow
    by_ratio = [counts[counts["good"] == x].groupby("ratio")["n"].sum() for x in (True, False)]
    if not all(map(len, by_ratio)):
        return docs
    bounds = np.arange(-LARGEST * STEPS, LARGEST * STEPS + 1)
    lost, left_out = (np.cumsum(x.reindex(bounds - 1, fill_value=0).to_numpy()) for x in by_ratio)
    bound = bounds[np.argmin(loss * lost - left_out)]
    wanted = counts["n"][counts["ratio"] >= bound].sum()
    by_sum = counts.groupby("sum")["n"].sum().sort_index(ascending=False)
    least = int(by_sum.index[np.argmin(np.abs(by_sum.cumsum().to_numpy() - wanted))])
    return docs.where(noisy >= least)
