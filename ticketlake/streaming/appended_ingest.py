"""Ingest of complaint files that still grow after they were first read.

A streaming file source reads each file once, so it misses what an exporter
appends later. Here a table notes how long each file was when it was read and how
many of its lines are in bronze. A run opens only files that are new or have
another length, and appends the lines beyond those it has. Earlier rows are
never rewritten.

The lines of a run count as soon as they are written. Should the run stop before it
has noted them, the next one takes the notes from the lines themselves, so none
is lost or added twice.

Files have to grow by whole lines at their end. A file that became shorter adds
nothing until it has more lines than were read.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ticketlake.plans.entries import append_entries, next_batch, read_entries
from ticketlake.plans.storage import completed_attempts, few_listing_tasks, write_attempt
from ticketlake.sources import landing as L
from ticketlake.streaming.ingest import BRONZE_SCHEMA, to_bronze

NOTES = "source_file string, length long, last_line int"
SCHEMA = f"{BRONZE_SCHEMA}, line_no int"


def changed_files(spark: SparkSession, folder: str, notes: str) -> list[Row]:
    """(path, length, source_file, last_line) of the files in ``folder`` that are new or
    have another length than when they were read; the header is line 1."""
    found = L.found_files(spark.read, folder).select("path", "length", F.col("_metadata.file_path").alias("source_file"))
    known = read_entries(spark, notes, ["source_file"], NOTES).withColumnRenamed("length", "read_length")
    changed = found.join(known, "source_file", "left").where("not length <=> read_length")
    return changed.select("path", "length", "source_file", F.coalesce("last_line", F.lit(1)).alias("last_line")).collect()


def note_lines(lines: DataFrame, files: DataFrame, notes: str, batch: int) -> None:
    """Note the last line and the length of ``files``, whose new lines are ``lines``."""
    last = lines.groupBy("source_file").agg(F.max("line_no").alias("new_line"))
    noted = files.join(last, "source_file", "left").select("source_file", "length", F.coalesce("new_line", "last_line").alias("last_line"))
    append_entries(noted, notes, batch, ["source_file"])


def ingest_appended(spark: SparkSession, folder: str, bronze: str, notes: str, run_ts: dt.datetime) -> None:
    """Append every line of the files in ``folder`` that isn't in ``bronze`` yet. One run at a time."""
    batch = next_batch(spark, notes)
    stopped = completed_attempts(spark, bronze, f"batch={batch}")
    if stopped:
        lines = spark.read.schema(SCHEMA).parquet(*stopped)
        # how long the files were isn't known any more, so they are opened once more
        files = lines.select("source_file", F.lit(-1).cast("long").alias("length"), F.lit(1).alias("last_line")).distinct()
        note_lines(lines, files, notes, batch)
        batch += 1
    changed = changed_files(spark, folder, notes)
    if not changed:
        return
    names = ["source_file", "length", "last_line"]
    files = spark.createDataFrame(pa.table({x: [file[x] for file in changed] for x in names}), NOTES)
    with few_listing_tasks(spark):
        found = L.lines_of(spark, changed)
    lines = found.join(F.broadcast(files.select("source_file", "last_line")), "source_file")
    path = write_attempt(to_bronze(lines.where("line_no > last_line"), run_ts, "line_no"), f"{bronze}/batch={batch}")
    note_lines(spark.read.schema(SCHEMA).parquet(path), files, notes, batch)


def read_appended(spark: SparkSession, bronze: str) -> DataFrame:
    """The bronze table so far, with each row's line number in its file."""
    paths = completed_attempts(spark, bronze, "batch=")
    return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)
