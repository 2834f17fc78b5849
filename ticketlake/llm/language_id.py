"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.hashing import BASE, in_pieces

LONGEST, BITS, SMOOTHING = 3, 14, 0.5
UNDETERMINED = "und"
RESULT = "doc_id long, lang_pred string, score double"


def letters(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """n-gram numbers, n by n, of lower-cased texts, and where each text's begin."""
    spaces = " " * (LONGEST - 1)  # so that n-grams across two texts are the same for any neighbour
    points = [np.frombuffer((spaces + (x or "").lower() + " ").encode("utf-32-le", "replace"), "<u4") for x in [*texts, None]]
    starts = np.cumsum([0] + [len(x) for x in points[:-1]])
    points, total = np.concatenate(points).astype(np.uint64), np.uint64(0)
    for n in range(LONGEST):
        total = (total[: len(points) - n] if n else total) * np.uint64(BASE) + points[n:] + np.uint64(1)
        own = total[: starts[-1]]
        yield (own * np.uint64(0xA0761D6478BD642F) >> np.uint64(64 - BITS)).astype(np.int64), starts[:-1]


def count_ngrams(docs: DataFrame, label: str) -> DataFrame:
    """(lang, gram, count, docs): sums for each language; gram -1 counts its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in in_pieces(batches):
            langs = np.array(batch[label].to_pylist(), object)
            texts = np.array(batch["text"].to_pylist(), object)
            for lang in set(langs.tolist()):
                own = texts[langs == lang]
                total = sums.setdefault(lang, np.zeros((1 << BITS) + 1, np.int64))
                total[-1] += len(own)
                for grams, _ in letters(own.tolist()):
                    total[:-1] += np.bincount(grams, minlength=1 << BITS)
        for lang, total in sums.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(total[some])], names=["lang", "gram", "n"])

    counted = docs.select("text", label).mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, label: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log-probabilities by n-gram and language, and log shares of documents.

    Only rows with a text and a label count. What reaches the driver is one
    count per language and n-gram number, at most 16,385 for a language.
    """
    rows = count_ngrams(docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()), label).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.zeros(((1 << BITS) + 1, len(langs)))
    counts[rows["gram"].to_numpy(int), np.searchsorted(langs, rows["lang"].to_numpy(str)) if langs else []] = rows["n"]
    grams = counts[:-1] + SMOOTHING
    return langs, np.log(grams / grams.sum(0)).astype(np.float32), np.log(counts[-1] / max(1, counts[-1].sum()))


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """The most probable language of each text.

    docs has doc_id and text; only the text is looked at. A null text, one
    without letters, and any text when no language was learned give `und` with
    score 0. Ties go to the first language by name. Returns a row per input
    row: doc_id, lang_pred and score, the language's posterior probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, weights, prior = shared.value
        columns = [np.ascontiguousarray(x) for x in weights.T]
        for batch in in_pieces(batches):
            texts = batch["text"].to_pylist()
            known = np.array([bool(langs) and any(map(str.isalpha, x or "")) for x in texts])
            total = np.tile(prior, (len(texts), 1))
            if langs:
                for grams, starts in letters(texts):
                    for k, column in enumerate(columns):
                        total[:, k] += np.add.reduceat(column[grams], starts, dtype=np.float64)
                best = total.argmax(1)
                score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
            names = [langs[best[k]] if x else UNDETERMINED for k, x in enumerate(known)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(names, pa.string()), pa.array(np.where(known, score if langs else 0.0, 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)
