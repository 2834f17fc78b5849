"""The refresh calendar: which scheduled run first sees a file or a row.

A run sees everything that landed at or before its ``run_ts``. Looking up
"the first run at or after time t" is a range join; it is done as an
equi-join on the calendar day plus a filter, against a table with one
row per (run, day it covers). That table's size is bounded by the
calendar (runs times days between runs), not by the data; Spark
broadcasts it when its real size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def ordered_runs(runs: DataFrame) -> DataFrame:
    """Runs with ``idx`` 1..R in run_ts order and the previous run's fields."""
    w = Window.orderBy("run_ts", "run_id")
    return (
        runs.select("run_id", "run_ts", "as_of", "full_refresh")
        .withColumn("idx", F.row_number().over(w))
        .withColumn("prev_run_id", F.lag("run_id").over(w))
        .withColumn("prev_run_ts", F.lag("run_ts").over(w))
        .withColumn("prev_as_of", F.lag("as_of").over(w))
    )


def _run_days(runs: DataFrame) -> DataFrame:
    """One row per (run, calendar day of its interval (prev run_ts, run_ts])."""
    w = Window.orderBy("run_ts", "run_id")
    r = runs.select("run_id", "run_ts", "as_of").withColumn("_lo", F.lag("run_ts").over(w))
    first_day = F.coalesce(F.col("_lo"), F.col("run_ts")).cast("date")
    return r.select(
        "run_id",
        "run_ts",
        "as_of",
        "_lo",
        F.explode(F.sequence(first_day, F.col("run_ts").cast("date"))).alias("_day"),
    )


def first_run_at_or_after(
    df: DataFrame, ts: str | Column, runs: DataFrame, prefix: str
) -> DataFrame:
    """Add ``{prefix}_run_id``, ``{prefix}_run_ts`` and ``{prefix}_as_of``:
    the earliest run of ``runs`` with run_ts >= ts (NULL when none or ts NULL)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = _run_days(runs).select(
        F.col("_day").alias("_d_day"),
        F.col("_lo").alias("_d_lo"),
        F.col("run_id").alias(f"{prefix}_run_id"),
        F.col("run_ts").alias(f"{prefix}_run_ts"),
        F.col("as_of").alias(f"{prefix}_as_of"),
    )
    first_day = runs.agg(F.min(F.col("run_ts").cast("date"))).scalar()
    left = df.withColumn("_t", t).withColumn("_day", F.greatest(F.col("_t").cast("date"), first_day))
    joined = left.join(
        days,
        (F.col("_day") == F.col("_d_day"))
        & (F.col(f"{prefix}_run_ts") >= F.col("_t"))
        & (F.col("_d_lo").isNull() | (F.col("_d_lo") < F.col("_t"))),
        "left",
    )
    return joined.drop("_t", "_day", "_d_day", "_d_lo")
