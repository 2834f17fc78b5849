"""Incremental ingest of landed complaint CSV files into the bronze table.

``readStream`` over the landing folder finds files not read before (the
checkpoint records them) and hands the names of each micro-batch's files to
``foreachBatch``. A batch's lines are parsed by header name and written to a new
``<bronze>/batch=<id>/attempt=<n>`` folder. Nothing is ever replaced: a batch
retried after a failure or restart writes another attempt with the same
content, and readers take one completed attempt per batch, so retries neither
lose nor duplicate rows. Malformed lines are kept in bronze (their bad
fields NULL) and, when asked, also written to a quarantine table.

A file is read once, as it is at that moment; lines appended to it later
are not read again (the file source tracks files by path).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.columns import norm_text, wall_clock
from ticketlake.plans.storage import completed_attempts, few_listing_tasks, write_attempt
from ticketlake.sources import landing as L
from ticketlake.sources.schemas import COMPLAINT_FIELDS, EMPLOYEE_FIELDS


# The file source skips files older than this, seen from the newest; no file
# is to be skipped, so it is longer than any file system's time range.
MAX_FILE_AGE = "3650000d"


def landing_file_of(source_file: str | Column) -> Column:
    """Path below the landing root: the folder and file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"([^/]+/[^/]+)$", 1)


def to_bronze(lines: DataFrame, run_ts, *more: str) -> DataFrame:
    """Bronze rows from numbered lines: typed complaint columns, load time, file,
    whatever other columns the file has, and ``more`` columns of ``lines``."""
    parsed = L.split_fields(lines, list(COMPLAINT_FIELDS)).withColumn("ingestion_time", wall_clock(run_ts))
    return parsed.selectExpr(*L.typed(COMPLAINT_FIELDS), "ingestion_time", "source_file", "other_columns", *more)


def without_customers(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Lines but those of the customers in ``erased``, whose names are trimmed and in lower case."""
    named = L.split_fields(lines, ["CompanyName"]).withColumn("customer", norm_text("_f.CompanyName"))
    return named.join(erased, "customer", "left_anti").select(lines.columns)


_TIMES = [L.invalid(name) for name, kind in COMPLAINT_FIELDS.items() if kind == "timestamp"]
REASON = f"""case when n_fields != size(names) then 'field_count'
    when {L.invalid("TaskListItemID")} then 'bad_id'
    when {" or ".join(_TIMES)} then 'bad_timestamp' end as reason"""
# Columns that note a malformed line next to its bronze row; NULL for all others.
NOTED = REASON, "if(reason is null, null, struct(line_no, line as raw_line)) as bad_line"


def noted_lines(rows: DataFrame) -> DataFrame:
    """The malformed lines among rows with the columns of ``NOTED``."""
    return rows.where("reason is not null").select(
        landing_file_of("source_file").alias("landing_file"), "bad_line.line_no", "reason", "bad_line.raw_line"
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that do not parse cleanly under their header, with the first reason:
    'field_count', 'bad_id' or 'bad_timestamp'."""
    parsed = L.split_fields(lines, list(COMPLAINT_FIELDS))
    return noted_lines(parsed.selectExpr("source_file", *L.typed(COMPLAINT_FIELDS), *NOTED))


BRONZE_SCHEMA = (
    ", ".join(f"{n} {'timestamp_ntz' if t == 'timestamp' else t}" for n, t in COMPLAINT_FIELDS.items())
    + ", ingestion_time timestamp_ntz, source_file string, other_columns map<string, string>"
)
QUARANTINE_SCHEMA = "landing_file string, line_no int, reason string, raw_line string"


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    paths = completed_attempts(spark, path, "batch=")
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table written so far (empty when nothing was ingested)."""
    return _read_batches(spark, bronze_path, BRONZE_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The malformed lines written so far."""
    return _read_batches(spark, path, QUARANTINE_SCHEMA)


def ingest_complaints(
    spark: SparkSession,
    folder: str,
    bronze_path: str,
    checkpoint: str,
    run_ts: dt.datetime,
    quarantine_path: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    erased: DataFrame | None = None,
) -> int:
    """Ingest the files of ``folder`` not read before; returns the number of
    data lines this call added (retried batches count once). Lines of ``erased``
    customers are left out of bronze and quarantine.

    ``stop_after_batches`` stops the query after that many micro-batches
    (an interrupted run); calling again with the same checkpoint resumes.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    added: dict[int, int] = {}

    def write_batch(found: DataFrame, batch_id: int) -> None:
        lines = L.lines_of(found.sparkSession, found)
        if erased is not None:
            lines = without_customers(lines, erased)
        obs = Observation(f"bronze-{batch_id}")
        # malformed lines are noted in the same pass, as finding them means parsing every line
        rows = to_bronze(lines, run_ts, *(NOTED if quarantine_path is not None else ()))
        path = write_attempt(rows.observe(obs, F.count(F.lit(1)).alias("rows")), f"{bronze_path}/batch={batch_id}")
        if quarantine_path is not None:
            write_attempt(noted_lines(found.sparkSession.read.schema(rows.schema).parquet(path)), f"{quarantine_path}/batch={batch_id}")
        added[batch_id] = int(obs.get["rows"])

    stream = L.found_files(reader, folder).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    with few_listing_tasks(spark):
        query = stream.trigger(availableNow=True).start()
        if stop_after_batches is None:
            query.awaitTermination()
        else:
            while query.isActive and len(added) < stop_after_batches:
                query.awaitTermination(0.2)
            query.stop()
    return sum(added.values())


def to_directory(lines: DataFrame, run_ts) -> DataFrame:
    """Directory rows from numbered lines, stamped with the load time; nothing
    deduplicated or trimmed."""
    parsed = L.split_fields(lines, list(EMPLOYEE_FIELDS)).withColumn("ingestion_time", wall_clock(run_ts))
    return parsed.selectExpr(*L.typed(EMPLOYEE_FIELDS), "ingestion_time", "other_columns")


def load_employees(spark: SparkSession, folder: str, run_ts, table: str) -> DataFrame:
    """Write every line of every directory file in ``folder`` as a new version
    of the directory table below ``table``, and return that version."""
    loaded = to_directory(L.read_lines(spark, folder), run_ts)
    return spark.read.parquet(write_attempt(loaded, table))


def file_audit(bronze: DataFrame, manifest: DataFrame, run_ts) -> DataFrame:
    """Per complaint file landed by ``run_ts``: its bronze rows and the rows
    whose id, creation time or assignee parsed to NULL (zeros for a file
    without data lines)."""
    per = bronze.groupBy(landing_file_of("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("TaskListItemID").isNull()).alias("null_id_rows"),
        F.count_if(F.col("TaskListItemCreated").isNull()).alias("null_created_rows"),
        F.count_if(F.col("AssignedUserName").isNull()).alias("null_assignee_rows"),
    )
    files = manifest.where(
        (F.col("folder") == "complaints") & (F.col("landed_at") <= wall_clock(run_ts))
    ).select("file_name", "landed_at")
    z = F.lit(0).cast("bigint")
    return files.join(per, "file_name", "left").select(
        "file_name",
        "landed_at",
        *[F.coalesce(c, z).alias(c) for c in ("rows", "null_id_rows", "null_created_rows", "null_assignee_rows")],
    )
