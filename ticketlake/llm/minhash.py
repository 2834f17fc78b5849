"""Document fingerprints by one-permutation MinHash, in Spark's own expressions.

Each shingle is hashed once. The high bits of the hash choose a bin, which
keeps its smallest hash. An empty bin takes the value of another, tried in an
order that is random but the same for all documents. The fingerprint packs the
low bits of all bins. Two bins agree by chance once in 2 ** LOW_BITS, for which
the likeness is corrected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS, LOW_BITS = 7, 8
BINS = 1 << BIN_BITS
SHINGLE = 5


def let(value: Column, body) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """Hexadecimal fingerprint of a text's sets of `shingle` words.

    Words are separated by ASCII white space. A text with fewer words has all
    of them as its only shingle; null, empty and blank texts are the same text
    with no words.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    words = F.transform(F.split(trimmed, r"[\x09-\x0D\x20]+"), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        last = F.greatest(F.size(w) - shingle, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle)]))

    def smallest(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (F.shiftright(x, 64 - BIN_BITS) != F.shiftright(F.get(h, i - 1), 64 - BIN_BITS)))

    def by_bin(m: Column) -> Column:
        return let(F.map_from_arrays(F.transform(m, lambda x: F.shiftright(x, 64 - BIN_BITS).cast("int") + BINS // 2), m), lambda found: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.element_at(found, b)))

    def filled(bins: Column) -> Column:
        def borrowed(b: Column) -> Column:
            start = F.pmod(F.xxhash64(b), F.lit(BINS)).cast("int")
            step = F.pmod(F.xxhash64(b, F.lit(1)), F.lit(BINS // 2)).cast("int") * 2 + 1  # odd, so it leads to every bin
            tries = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda t: F.get(bins, (start + t * step) % BINS))
            first = [F.get(bins, (start + t * step) % BINS) for t in range(6)]  # mostly enough
            return F.coalesce(*first, F.get(F.filter(tries, lambda x: x.isNotNull()), F.lit(0)))

        return F.transform(bins, lambda x, b: F.coalesce(x, borrowed(b)))

    def packed(values: Column) -> Column:
        return F.array_join(F.transform(values, lambda x: F.lpad(F.lower(F.hex(x.bitwiseAND((1 << LOW_BITS) - 1))), LOW_BITS // 4, "0")), "")

    return let(words, lambda w: let(F.sort_array(shingles(w)), lambda h: let(by_bin(smallest(h)), lambda b: packed(filled(b)))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingle sets, 0 to 1."""
    width, chance = LOW_BITS // 4, 1 / (1 << LOW_BITS)
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substr(a, i * width + 1, F.lit(width)) == F.substr(b, i * width + 1, F.lit(width))))
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def in_slices(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) into slices of about equally many rows by id, the largest ids first.

    The first row of each filled slice is also lent to the one before, and the
    very first to the last, so that each row finds the next in its own slice
    and no task orders all rows. Rows without id are the last slice.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [k / slices for k in range(slices)], max(10_000, 20 * slices))).first()[0]
    bounds = F.array(*[F.lit(x) for x in sorted(set(bounds or []))]).cast("array<bigint>")
    above = F.size(F.filter(bounds, lambda x: x > F.col("doc_id")))
    docs = docs.withColumn("slice", F.when(F.col("doc_id").isNull(), slices).otherwise(above))
    heads = docs.groupBy("slice").agg(F.max("doc_id").alias("doc_id")).orderBy("slice").collect()  # a row per slice
    lent = [(h.slice, h.doc_id, heads[k - 1].slice) for k, h in enumerate(heads)]
    lent = F.broadcast(spark.createDataFrame(lent, "_own int, _id long, _slice int"))
    first = docs.join(lent, (F.col("slice") == F.col("_own")) & F.col("doc_id").eqNullSafe(F.col("_id"))).groupBy("doc_id", "_slice").agg(F.min("text").alias("text"))
    first = first.select("doc_id", "text", F.col("_slice").alias("slice"), F.lit(True).alias("lent"))
    return docs.select("doc_id", "text", "slice", F.lit(False).alias("lent")).union(first)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, whose second half is the next document's beginning.

    docs has doc_id and text; other columns are ignored. Null texts count as
    empty. For n code points, the last n // 2 are replaced by the first as many
    (or all) of the document with the next smaller doc_id; the last document is
    followed by the first; rows with equal ids go by text. Returns a row per input row: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, and near_edited and
    near_next, the likeness to the edited text and to the next document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    own = F.struct("text", fingerprint(F.col("text")).alias("print")).alias("own")
    order = Window.partitionBy("slice").orderBy("lent", F.desc_nulls_last("doc_id"), "own.text")
    texts = in_slices(texts).select("doc_id", "slice", "lent", own).withColumn("next", F.lead("own").over(order)).where("not lent")
    half = F.floor(F.length("own.text") / 2).cast("int")
    edited = F.concat(F.substr("own.text", F.lit(1), F.length("own.text") - half), F.substr("next.text", F.lit(1), half))
    found = texts.select("doc_id", F.length("own.text").cast("long").alias("n_chars"), F.col("own.print").alias("fingerprint"), F.col("next.print").alias("next"), edited.alias("edited"))
    found = found.select("*", fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
