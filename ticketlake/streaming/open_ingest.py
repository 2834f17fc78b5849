"""Incremental ingest of CSV files whose columns aren't known beforehand.

Every column that a file's header names becomes a column of the bronze table. A
micro-batch is written with the columns of its own files, and the table is read
with those of all batches, so it gains a column when one first appears, and the
rows before hold NULL there. Values are kept as text, exactly as in the file
but for CSV quoting: what an exporter adds has no known type, and leading zeros
or unparseable times must not get lost.

Column names are told apart by letter case, so the work runs in a session of its
own that does so too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.columns import wall_clock
from ticketlake.plans.storage import completed_attempts, few_listing_tasks, write_attempt
from ticketlake.sources import landing as L
from ticketlake.streaming.ingest import MAX_FILE_AGE

# Columns that the ingest adds. Names in a header can't clash with them, as no name has a line end.
SOURCE_FILE, INGESTION_TIME = "source_file\n", "ingestion_time\n"


def exact_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` in which `Site` and `site` are different columns."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact


def header_names(spark: SparkSession, found: DataFrame) -> list[str]:
    """All different column names in the headers of found files, also of those without data lines."""
    named = L.headers_of(spark, found).select(F.explode("names").alias("name")).where("name != ''").distinct()
    return sorted(x.name for x in named.collect())


def to_columns(lines: DataFrame, names: list[str], run_ts: dt.datetime) -> DataFrame:
    """One column per name; a field pairs with its own file's header by position, and
    what is empty, missing or beyond the header is NULL or dropped."""
    fields = lines.select("source_file", "names", L.csv_fields(F.col("line")).alias("fields"))
    value = lambda name: F.nullif(F.get("fields", F.array_position("names", F.lit(name)) - 1), F.lit(""))
    return fields.select(F.col("source_file").alias(SOURCE_FILE), wall_clock(run_ts).alias(INGESTION_TIME), *[value(x).alias(x) for x in names])


def ingest_open(spark: SparkSession, folder: str, bronze: str, checkpoint: str, run_ts: dt.datetime, max_files_per_trigger: int | None = None) -> None:
    """Append the lines of the files in ``folder`` that weren't read before to ``bronze``."""
    exact = exact_session(spark)
    reader = exact.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(found: DataFrame, batch_id: int) -> None:
        spark = found.sparkSession
        write_attempt(to_columns(L.lines_of(spark, found), header_names(spark, found), run_ts), f"{bronze}/batch={batch_id}")

    query = L.found_files(reader, folder).writeStream.foreachBatch(write)
    with few_listing_tasks(exact):
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_open(spark: SparkSession, bronze: str) -> DataFrame:
    """The table so far: every column that any header named, as text, and the two that the ingest adds."""
    exact, paths = exact_session(spark), completed_attempts(spark, bronze, "batch=")
    if not paths:
        return exact.createDataFrame([], f"`{SOURCE_FILE}` string, `{INGESTION_TIME}` timestamp_ntz")
    return exact.read.option("mergeSchema", True).parquet(*paths)


def filled_fields(table: DataFrame) -> DataFrame:
    """Each row's file and its fields that aren't empty, as sorted `column=text`."""
    names = [x for x in table.columns if x not in (SOURCE_FILE, INGESTION_TIME)]
    exact = lambda name: F.col(f"`{name.replace('`', '``')}`")
    fields = F.array(*[F.concat(F.lit(f"{x}="), exact(x)) for x in names]).cast("array<string>")
    return table.select(exact(SOURCE_FILE).alias("source_file"), F.array_sort(F.array_compact(fields)).alias("fields"))
