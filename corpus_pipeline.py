"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept, as a table with
the columns of documents, and the folder of the exported tables. The last
returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.bpe import encode_texts
from ticketlake.llm.decontaminate import find_items
from ticketlake.llm.ngram_join import link_similar
from ticketlake.llm.resampling import resample
from ticketlake.llm.suffix_repeats import remove_repeats
from ticketlake.plans.storage import materialize
from ticketlake.sources.tables import read_table


def choose_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good; one without text counts as an ordinary one."""
    return resample(docs, read_table(spark, root, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of nearly equal texts, the first row by doc_id; rows without id come last,
    those with the same id go by a hash of the text. Rows without text stay."""
    # sorting by texts would send some of them to the driver, which sets the bounds of the sort
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    ordered = materialize(ordered.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "ordered")
    links = link_similar(ordered.select(F.col("row").alias("doc_id"), "doc.text"), n=5, percent=80)
    copies = links.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return ordered.join(copies, "row", "left_anti").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without 100-byte strings that an earlier document has. Where docs has n_chars, it
    is that of the text left. A document of which nothing but white space is left goes; one
    without text stays, with an empty one."""
    found = remove_repeats(docs, as_rows=True).withColumn("left", F.col("kept").cast("string"))
    cut = F.col("n_removed") > 0
    found = found.where(~cut | (F.btrim("left", F.lit(" \t\r\n")) != ""))
    n_chars = lambda kind: F.when(cut, F.length("left")).otherwise(F.col("row.n_chars")).cast(kind)
    columns = {"text": F.col("left"), **({"n_chars": n_chars(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})}
    return found.select(*[columns.get(x, F.col("row").getField(x)).alias(x) for x in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items; those without text stay. An item of up to
    five words, such as an answer, is in many texts by chance: it counts only as part of a longer passage."""
    found = find_items(docs, read_table(spark, root, "benchmark"))
    return found.where("not long_passage").select("row.*", "text").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with digests that prove the way back; none for one without text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", choose_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents, each written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), "stage")
    return STAGES[-1][1](spark, docs, root)
