"""Readers for the exported input tables.

Each table is one Parquet dataset below a root folder. Readers return the
lazy scan; Catalyst prunes columns and pushes filters into it, so callers
select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def complaints(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed ticket lines with their landing file and line number."""
    return read_table(spark, root, "complaints")


def employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee directory lines with their landing file and line number."""
    return read_table(spark, root, "employees")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of files in the landing folders."""
    return read_table(spark, root, "landing_files")


def bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw text of ticket lines that were not exported as rows."""
    return read_table(spark, root, "complaint_bad_lines")


def refresh_runs(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of scheduled refreshes."""
    return read_table(spark, root, "refresh_runs")


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Status log of the ticketing system."""
    return read_table(spark, root, "ticket_status_changes")


def latest_run_ts(spark: SparkSession, root: str) -> Column:
    """Scalar subquery: start time of the latest scheduled run."""
    return refresh_runs(spark, root).agg(F.max("run_ts")).scalar()
