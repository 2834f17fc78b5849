"""One job per operator over the exported corpus tables below a root folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.bpe import encode_texts
from ticketlake.llm.chat_tree import pack_conversations, read_conversations
from ticketlake.llm.decontaminate import find_items
from ticketlake.llm.html_text import extract_text
from ticketlake.llm.language_id import identify, learn
from ticketlake.llm.merkle import FIELDS, build_manifest, fold, proof_digest, row_digest
from ticketlake.llm.minhash import compare_with_edits
from ticketlake.llm.ngram_join import link_similar
from ticketlake.llm.resampling import resample
from ticketlake.llm.suffix_repeats import remove_repeats
from ticketlake.llm.turn_repair import COUNTS, repair_conversations
from ticketlake.llm.warc import read_archives, write_archives
from ticketlake.llm.window_dedup import remove_repeated_windows
from ticketlake.plans.storage import materialize, shared_dir
from ticketlake.sources.tables import read_table


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn by their likeness to those labelled good."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives written of all pages say about each page."""
    folder = f"{shared_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    archives = materialize(write_archives(read_table(spark, root, "pages"), folder), "archives")
    return read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def link_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of nearly equal texts."""
    return link_similar(read_table(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_texts(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), with_ids=False).drop("ids")


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen earlier."""
    return remove_repeats(read_table(spark, root, "documents"), with_text=False).drop("kept")


def format_chats(conversations: DataFrame) -> DataFrame:
    """What the packed prefix trees of all conversations say about each."""
    return read_conversations(pack_conversations(conversations))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from three quarters of those that state one."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 20-word passages seen earlier."""
    return remove_repeated_windows(read_table(spark, root, "documents"), with_text=False).drop("kept_text")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy."""
    return compare_with_edits(read_table(spark, root, "documents"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is text of benchmark items."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("items", "text", "row", "long_passage")


def audit_copy(docs: DataFrame) -> DataFrame:
    """Prove each document's `copy`, a struct of the hashed fields as they came back, against the manifest."""
    manifest = build_manifest(docs, row_digest(*[F.col(f"copy.{x}") for x in FIELDS]).alias("copy_leaf"))
    folded = manifest.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), fold(F.col("copy_leaf"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of all conversations named in the second table, also those without rows."""
    found = repair_conversations(rows).withColumnRenamed("conv_id", "found")
    named = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left")
    zeros = [F.coalesce(x, F.lit(0)).alias(x) for x in COUNTS]
    return named.select("conv_id", *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages and its length."""
    found = extract_text(read_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "template_chars")
