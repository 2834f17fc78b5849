"""Intake, ageing and update-lag reports over complaint rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.operators.stats import exact_quantiles


def weekday_profile(metrics: DataFrame) -> DataFrame:
    """Intake per day of week (1 = Sunday), average per calendar day and
    mean update lag; NULL dates form one row."""
    return metrics.groupBy("created_day_of_week").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_distinct("created_date").alias("distinct_dates"),
        F.try_divide(F.count(F.lit(1)), F.count_distinct("created_date")).alias("avg_per_day"),
        F.avg("days_to_last_update").alias("avg_days_to_last_update"),
    )


def by_hour_and_channel(complaints: DataFrame) -> DataFrame:
    """Rows and distinct customers per (hour of creation, channel)."""
    return complaints.groupBy(
        F.hour("TaskListItemCreated").alias("hour"), "Channel"
    ).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_distinct("CompanyName").alias("distinct_customers"),
    )


def rolling_intake(complaints: DataFrame, days: int = 7) -> DataFrame:
    """Daily intake with trailing ``days``-day totals, mean and distinct
    customers over every calendar day from the first to the last date.

    Daily counts are aggregated first; the calendar and the trailing sums
    run over one row per day. Distinct customers per window come from the
    distinct (day, customer) pairs, each spread over the ``days`` windows
    that contain it, so no window gathers raw rows.
    """
    dated = complaints.where(F.col("TaskListItemCreated").isNotNull()).select(
        C.to_date("TaskListItemCreated").alias("created_date"), "CompanyName"
    )
    daily = dated.groupBy("created_date").agg(F.count(F.lit(1)).alias("opened"))
    bounds = dated.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("created_date"))
    days_df = calendar.join(daily, "created_date", "left").fillna(0, ["opened"])
    w = Window.orderBy("created_date").rowsBetween(-(days - 1), 0)
    totals = days_df.withColumn("opened_7d", F.sum("opened").over(w))
    pairs = dated.where(F.col("CompanyName").isNotNull()).select("created_date", "CompanyName").distinct()
    spread = pairs.select(
        F.explode(
            F.sequence(F.col("created_date"), F.date_add(F.col("created_date"), days - 1))
        ).alias("created_date"),
        "CompanyName",
    )
    distinct7 = spread.groupBy("created_date").agg(
        F.count_distinct("CompanyName").alias("distinct_customers_7d")
    )
    return (
        totals.join(distinct7, "created_date", "left")
        .select(
            "created_date",
            F.col("opened").cast("bigint").alias("opened"),
            F.col("opened_7d").cast("bigint").alias("opened_7d"),
            (F.col("opened_7d") / F.lit(float(days))).alias("avg_7d"),
            F.coalesce("distinct_customers_7d", F.lit(0).cast("bigint")).alias("distinct_customers_7d"),
        )
    )


def ingestion_latency(complaints: DataFrame, files: DataFrame) -> DataFrame:
    """Hours from creation to the file's landing, per landing date, with
    exact median, p95 and maximum (see :mod:`ticketlake.operators.stats`)."""
    joined = complaints.join(
        files.select(F.col("file_name").alias("landing_file"), "landed_at"), "landing_file"
    )
    lat = joined.select(
        C.to_date("landed_at").alias("landing_date"),
        (
            F.timestamp_diff("MICROSECOND", F.col("TaskListItemCreated"), F.col("landed_at"))
            / 3.6e9
        ).alias("latency_hours"),
    )
    base = lat.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("latency_hours").alias("with_created"),
        F.count_if(F.col("latency_hours") < 0).alias("negative"),
        F.max("latency_hours").alias("max_hours"),
    )
    q = exact_quantiles(lat, ["landing_date"], "latency_hours", {"median_hours": 0.5, "p95_hours": 0.95})
    return base.join(q.drop("m"), "landing_date", "left").select(
        "landing_date", "rows", "with_created", "negative", "median_hours", "p95_hours", "max_hours"
    )


def update_lag_profile(rows: DataFrame) -> DataFrame:
    """Days from opening to last update per age bucket: counts and exact
    median, p90 and maximum. Needs ``age_category`` and ``days_to_last_update``."""
    base = rows.groupBy("age_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("days_to_last_update").alias("with_lag"),
        F.count_if(F.col("days_to_last_update") < 0).alias("negative_lag"),
        F.max("days_to_last_update").alias("max_lag"),
    )
    q = exact_quantiles(
        rows, ["age_category"], "days_to_last_update", {"median_lag": 0.5, "p90_lag": 0.9}
    )
    return base.join(q.drop("m"), "age_category", "left").select(
        "age_category",
        "rows",
        "with_lag",
        "negative_lag",
        F.col("median_lag").cast("int").alias("median_lag"),
        F.col("p90_lag").cast("int").alias("p90_lag"),
        F.col("max_lag").cast("int").alias("max_lag"),
    )


def negative_update_lag(complaints: DataFrame) -> DataFrame:
    """Rows whose last update precedes their creation, with the lag in seconds."""
    c, u = F.col("TaskListItemCreated"), F.col("LastUpdateDateTime")
    return complaints.where(u < c).select(
        "landing_file",
        "line_no",
        "TaskListItemID",
        "TaskListItemCreated",
        "LastUpdateDateTime",
        F.timestamp_diff("SECOND", c, u).alias("lag_seconds"),
    )


def future_dated(complaints: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Rows created after ``as_of``, with their (negative) age in days."""
    created = C.to_date("TaskListItemCreated")
    return complaints.where(created > C.date_lit(as_of)).select(
        "landing_file",
        "line_no",
        "TaskListItemID",
        "CompanyName",
        "TaskListItemCreated",
        C.days_open("TaskListItemCreated", as_of).alias("days_open"),
    )


def oldest_open_top_k(categorized: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` longest-open rows, ranked 1..k (a per-task top-k, then one
    small final sort)."""
    order = [
        F.col("days_open").desc(),
        F.col("TaskListItemID").asc_nulls_last(),
        F.col("CompanyName").asc_nulls_last(),
        F.col("AssignedUserName").asc_nulls_last(),
        F.col("TaskListItemCreated"),
    ]
    top = categorized.where(F.col("days_open").isNotNull()).orderBy(*order).limit(k)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        .select("rank", "TaskListItemID", "CompanyName", "TaskListItemCreated", "AssignedUserName", "days_open")
        .orderBy("rank")
    )


def approx_daily_distinct(complaints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per creation date with a HyperLogLog++ estimate of distinct customers."""
    return complaints.groupBy(C.to_date("TaskListItemCreated").alias("created_date")).agg(
        F.count(F.lit(1)).alias("complaints_opened"),
        F.approx_count_distinct("CompanyName", rsd).alias("unique_customers_estimate"),
    )
