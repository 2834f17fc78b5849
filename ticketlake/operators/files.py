"""Checks over the landing-folder manifest: headers, schema drift and
files appended to after they were first read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.operators.runs import first_run_at_or_after

EXPECTED_LEADING = (
    "TaskListItemID",
    "CompanyName",
    "TaskListItemCreated",
    "LastUpdateDateTime",
    "AssignedUserName",
)


def _complaint_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("folder") == "complaints")


def header_order(files: DataFrame, expected=EXPECTED_LEADING) -> DataFrame:
    """Complaint files whose first header names are not the expected list."""
    exp = F.array(*[F.lit(c) for c in expected])
    names = F.split("header_line", ",", -1)
    return (
        _complaint_files(files)
        .withColumn("_names", names)
        .where(F.slice("_names", 1, len(expected)) != exp)
        .select(
            "file_name",
            "header_line",
            F.filter(exp, lambda x: ~F.array_contains(F.col("_names"), x)).alias("missing_columns"),
            F.filter(F.col("_names"), lambda x: ~F.array_contains(exp, x)).alias("extra_columns"),
        )
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Files whose column set differs from the file landed just before.

    The window runs over the manifest (one row per file), not over data."""
    cols = F.array_sort(F.array_distinct(F.split("header_line", ",", -1)))
    w = Window.orderBy("landed_at", "file_name")
    seq = _complaint_files(files).select("file_name", "landed_at", cols.alias("_set"))
    seq = seq.withColumn("_prev", F.lag("_set").over(w))
    return seq.where(F.col("_prev").isNotNull() & (F.col("_set") != F.col("_prev"))).select(
        "file_name",
        "landed_at",
        F.array_sort(F.array_except("_set", "_prev")).alias("added_columns"),
        F.array_sort(F.array_except("_prev", "_set")).alias("removed_columns"),
    )


def appended_files(files: DataFrame, runs: DataFrame, data_lines: DataFrame) -> DataFrame:
    """Complaint files changed after their first incremental read (or never
    read), with the lines that read missed and the full refresh that
    recovers them. ``data_lines`` holds (landing_file, line_no) of every
    data line."""
    f = _complaint_files(files).select("file_name", "landed_at", "last_modified_at", "lines_at_landing")
    f = first_run_at_or_after(f, "landed_at", runs, "first")
    f = first_run_at_or_after(f, "last_modified_at", runs.where("full_refresh"), "rec")
    flagged = f.where(
        F.col("first_run_id").isNull() | (F.col("last_modified_at") > F.col("first_run_ts"))
    )
    missed = (
        data_lines.join(
            flagged.select(F.col("file_name").alias("landing_file"), "lines_at_landing"), "landing_file"
        )
        .where(F.col("line_no") > F.col("lines_at_landing"))
        .groupBy("landing_file")
        .agg(F.count(F.lit(1)).alias("missed_lines"))
    )
    return flagged.join(missed, flagged["file_name"] == missed["landing_file"], "left").select(
        "file_name",
        F.col("first_run_id").alias("first_read_run_id"),
        "last_modified_at",
        F.coalesce("missed_lines", F.lit(0).cast("bigint")).alias("missed_lines"),
        F.col("rec_run_id").alias("recovered_by_run_id"),
    )
