"""Ticket identity: repeated deliveries and the current state per ticket id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.functions import columns as C
from ticketlake.plans import entries
from ticketlake.plans.storage import write_attempt

CONTENT_COLUMNS = (
    "CompanyName",
    "TaskListItemCreated",
    "LastUpdateDateTime",
    "AssignedUserName",
    "Channel",
    "ComplaintSummary",
)


def duplicate_ids(complaints: DataFrame) -> DataFrame:
    """Ticket ids on two or more rows, telling exact copies from changed versions."""
    version = F.struct(*CONTENT_COLUMNS)
    return (
        complaints.where(F.col("TaskListItemID").isNotNull())
        .groupBy("TaskListItemID")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("distinct_versions"),
            F.count_distinct("landing_file").alias("files"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "TaskListItemID",
            "copies",
            "distinct_versions",
            (F.col("copies") - F.col("distinct_versions")).alias("exact_copies"),
            "files",
        )
    )


def _winner_key() -> F.Column:
    """Order of versions: newest update first (NULL lowest), then landing order."""
    u = F.col("LastUpdateDateTime")
    return F.struct(
        u.isNotNull().alias("has_update"),
        u.alias("updated"),
        F.col("landed_at"),
        F.col("landing_file"),
        F.col("line_no"),
    )


def versions(complaints: DataFrame, files: DataFrame) -> DataFrame:
    """Ticket versions with an id, as state rows ready to merge.

    State rows hold the winning content, its ordering key, the number of
    versions and the first and last landing times.
    """
    landed = complaints.join(
        files.select(F.col("file_name").alias("landing_file"), "landed_at"), "landing_file"
    ).where(F.col("TaskListItemID").isNotNull())
    return landed.select(
        "TaskListItemID",
        F.struct(*CONTENT_COLUMNS).alias("content"),
        _winner_key().alias("key"),
        F.lit(1).cast("bigint").alias("versions"),
        F.col("landed_at").alias("first_landed_at"),
        F.col("landed_at").alias("last_landed_at"),
    )


def merged(states: DataFrame) -> DataFrame:
    """One state row per ticket id, the version with the greatest key winning.

    The reduction is associative, so merging in any number of batches (in landing
    order) gives the same table; rows of one id are combined map-side before the
    shuffle."""
    winner = F.max(F.struct("key", "content"))
    rows = states.groupBy("TaskListItemID").agg(
        winner.alias("_winner"),
        F.sum("versions").alias("versions"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return rows.select("TaskListItemID", "_winner.content", "_winner.key", "versions", "first_landed_at", "last_landed_at")


def _parts(table: str) -> str:
    return f"{table}/parts"


def _stored(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """State rows as the merges stored them: those of one id are still to be merged."""
    paths = entries.latest_paths(spark, _parts(table))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_landed(complaints: DataFrame, files: DataFrame, table: str, until: dt.datetime | None = None) -> None:
    """Merge the versions that landed since the last merge, up to ``until``, into the stored table.

    A merge stores one state row per id with new versions, made from those alone, and
    readers combine them with the earlier ones; so earlier rows don't move again. Every
    few merges all are combined in storage, which bounds what a reader has to go
    through. The table knows how far it got, so a merge that failed or found nothing
    new can simply be run again."""
    spark, incoming = complaints.sparkSession, versions(complaints, files)
    if until is not None:
        incoming = incoming.where(F.col("last_landed_at") <= C.wall_clock(until))
    done = _stored(spark, table, incoming.schema).agg(F.max("last_landed_at")).first()[0]
    if done is not None:
        incoming = incoming.where(F.col("last_landed_at") > C.wall_clock(done))
    batch = entries.next_batch(spark, _parts(table))
    write_attempt(merged(incoming), f"{_parts(table)}/batch={batch}")
    if (batch + 1) % entries.BATCHES_PER_SNAPSHOT == 0:
        write_attempt(read_state(spark, table, incoming.schema), f"{_parts(table)}/snapshot={batch}")


def read_state(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return merged(_stored(spark, table, schema))


def current_state(state: DataFrame) -> DataFrame:
    """Flatten merged state rows to the published current-state columns."""
    return state.select(
        "TaskListItemID",
        *[F.col(f"content.{c}").alias(c) for c in CONTENT_COLUMNS],
        "versions",
        "first_landed_at",
        "last_landed_at",
    )
