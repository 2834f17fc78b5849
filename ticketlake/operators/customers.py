"""Per-customer reports. Customer names are compared exactly unless a
report says otherwise; NULL is one customer where the report keeps it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.plans.storage import materialize


def department_spread(categorized: DataFrame, enriched: DataFrame) -> DataFrame:
    """Customers whose owner-matched rows carry two or more owner departments.

    Complaints are counted per customer and username, and directory rows per username
    and department, before they meet, so employees who share a username multiply
    counts, not rows."""
    complaints = (
        categorized.where(F.col("CompanyName").isNotNull())
        .groupBy("CompanyName", C.local_part("AssignedUserName").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_complaints"))
    )
    department = F.coalesce("department_standardized", F.lit(C.UNASSIGNED_DEPARTMENT))
    directory = enriched.groupBy("username", department.alias("_department")).agg(F.count(F.lit(1)).alias("_employees"))
    matched = complaints.join(directory, F.col("_key") == F.col("username"), "left").select(
        F.col("CompanyName").alias("customer"),
        F.coalesce("_department", F.lit(C.UNASSIGNED_DEPARTMENT)).alias("owner_department"),
        (F.col("_complaints") * F.coalesce("_employees", F.lit(1))).alias("_rows"),
    )
    unassigned = F.when(F.col("owner_department") == C.UNASSIGNED_DEPARTMENT, F.col("_rows")).otherwise(0)
    return (
        matched.groupBy("customer")
        .agg(
            F.count_distinct("owner_department").alias("departments"),
            F.array_sort(F.collect_set("owner_department")).alias("department_list"),
            F.sum("_rows").alias("rows"),
            F.sum(unassigned).alias("unassigned_rows"),
        )
        .where(F.col("departments") >= 2)
    )


def bucket_pivot(categorized: DataFrame) -> DataFrame:
    """Counts per age bucket side by side, one row per customer."""
    label = F.col("age_category")
    return categorized.groupBy(F.col("CompanyName").alias("customer")).agg(
        F.count_if(label == C.NEW).alias("new_count"),
        F.count_if(label == C.ACTIVE).alias("active_count"),
        F.count_if(label == C.AGING).alias("aging_count"),
        F.count_if(label == C.CRITICAL).alias("critical_count"),
        F.count(F.lit(1)).alias("total"),
        F.sum("is_critical").cast("bigint").alias("flagged_critical"),
    )


def complaint_span(complaints: DataFrame) -> DataFrame:
    """First and last creation time, counts and mean gap in hours per customer."""
    first, last = F.min("TaskListItemCreated"), F.max("TaskListItemCreated")
    per = (
        complaints.where(F.col("TaskListItemCreated").isNotNull())
        .groupBy(F.col("CompanyName").alias("customer"))
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            F.count_distinct("TaskListItemID").alias("distinct_ids"),
            first.alias("first_created"),
            last.alias("last_created"),
        )
    )
    span_hours = F.timestamp_diff("MICROSECOND", F.col("first_created"), F.col("last_created")) / 3.6e9
    return per.select(
        "customer",
        "complaints",
        "distinct_ids",
        "first_created",
        "last_created",
        C.days_between(C.to_date("first_created"), C.to_date("last_created")).alias("active_days"),
        F.when(F.col("complaints") > 1, span_hours / (F.col("complaints") - 1)).alias("mean_gap_hours"),
    )


def repeat_complaints(complaints: DataFrame, window_days: int = 7) -> DataFrame:
    """Tickets opened within ``window_days`` of the same customer's previous
    ticket, with the repeat rate and the longest run of repeats.

    Tickets are distinct (customer, id) pairs timed by their earliest
    creation. Ordering runs per (customer, month), so one customer's tickets
    spread over many tasks: the first ticket of a month takes its previous
    ticket from a small per-(customer, month) table of last tickets, and
    runs of repeats that cross month boundaries are joined from per-month
    prefix, suffix and inner run lengths.
    """
    tickets = (
        complaints.where(
            F.col("CompanyName").isNotNull()
            & F.col("TaskListItemID").isNotNull()
            & F.col("TaskListItemCreated").isNotNull()
        )
        .groupBy(F.col("CompanyName").alias("customer"), F.col("TaskListItemID").alias("id"))
        .agg(F.min("TaskListItemCreated").alias("t"))
        .withColumn("m", F.date_trunc("month", "t"))
    )
    in_month = Window.partitionBy("customer", "m").orderBy("t", "id")
    per_month = Window.partitionBy("customer").orderBy("m")
    last_of_month = tickets.groupBy("customer", "m").agg(F.max("t").alias("_last_t"))
    bridge = last_of_month.select(
        "customer", "m", F.lag("_last_t").over(per_month).alias("_prev_month_t")
    )
    prev_t = F.coalesce(F.lag("t").over(in_month), F.col("_prev_month_t"))
    gap = F.timestamp_diff("MICROSECOND", prev_t, F.col("t"))
    flagged = (
        tickets.join(bridge, ["customer", "m"])
        .withColumn("rep", F.coalesce(gap <= F.lit(window_days * 86_400_000_000), F.lit(False)))
        .withColumn(
            "_breaks", F.sum(F.when(F.col("rep"), 0).otherwise(1)).over(in_month.rowsBetween(Window.unboundedPreceding, 0))
        )
    )
    # Runs of repeats inside a month: the repeats after each non-repeat
    # (island 0 is the month's leading run, continuing the previous month).
    islands = flagged.groupBy("customer", "m", "_breaks").agg(F.count_if("rep").alias("_r"))
    # Every island after the first starts with one non-repeat, so a month's
    # tickets are its repeats plus its number of non-repeats.
    seg = islands.groupBy("customer", "m").agg(
        F.max("_r").alias("inner"),
        F.max("_breaks").alias("_last_island"),
        F.sum(F.when(F.col("_breaks") == 0, F.col("_r")).otherwise(0)).alias("prefix"),
        F.max_by("_r", "_breaks").alias("suffix"),
        F.sum("_r").alias("repeats"),
    ).withColumn("n", F.col("repeats") + F.col("_last_island")).withColumn("breaking", F.col("_last_island") > 0)
    seg = seg.withColumn(
        "_chain", F.sum(F.col("breaking").cast("int")).over(per_month.rowsBetween(Window.unboundedPreceding, 0))
    )
    # One row per customer and month, read by four steps below: write it once.
    seg = materialize(seg, "repeat-months")
    # A run crossing months: the suffix of a breaking month, every month
    # after it made only of repeats, and the prefix of the next breaking month.
    chain = seg.groupBy("customer", "_chain").agg(
        F.sum(F.when(F.col("breaking"), F.col("suffix")).otherwise(F.col("n"))).alias("_body"),
        F.min("m").alias("_first_m"),
    )
    nxt = seg.where("breaking").select("customer", F.col("_chain").alias("_next_chain"), F.col("prefix").alias("_tail"))
    crossing = chain.join(
        nxt, (chain["customer"] == nxt["customer"]) & (nxt["_next_chain"] == chain["_chain"] + 1), "left"
    ).select(chain["customer"], (F.col("_body") + F.coalesce("_tail", F.lit(0))).alias("_run"))
    longest = seg.select("customer", F.col("inner").alias("_run")).unionByName(crossing).groupBy("customer").agg(
        F.max("_run").cast("int").alias("max_streak")
    )
    totals = seg.groupBy("customer").agg(F.sum("n").alias("tickets"), F.sum("repeats").alias("repeats"))
    return (
        totals.where(F.col("tickets") >= 2)
        .join(longest, "customer")
        .select(
            "customer",
            F.col("tickets").cast("long").alias("tickets"),
            F.col("repeats").cast("long").alias("repeats"),
            (F.col("repeats") / (F.col("tickets") - 1)).alias("repeat_rate"),
            "max_streak",
        )
    )


def name_variants(complaints: DataFrame) -> DataFrame:
    """Customer spellings that differ only by case or surrounding white space."""
    norm = C.norm_text("CompanyName")
    return (
        complaints.select("CompanyName", norm.alias("normalized_name"))
        .where(F.col("normalized_name").isNotNull() & (F.col("normalized_name") != ""))
        .groupBy("normalized_name")
        .agg(
            F.count_distinct("CompanyName").alias("variants"),
            F.array_sort(F.collect_set("CompanyName")).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("variants") >= 2)
    )


def heavy_hitters(complaints: DataFrame, support: float = 0.01, tracked: int = 16_384) -> DataFrame:
    """Customers holding at least ``support`` of all rows.

    One pass with a frequent-items sketch of at most ``tracked`` customers per
    task, in the same aggregate as the row count. At most 1 / ``support``
    customers can qualify; twice as many are asked for, so none is cut.
    """
    top = F.expr(f"approx_top_k(CompanyName, {int(2 / support)}, {tracked})")
    found = complaints.select("CompanyName").agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select("total", F.inline("top"))
        .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(support) * F.col("total")))
        .select(F.col("item").alias("customer"), F.col("count").alias("estimated_rows"))
    )
