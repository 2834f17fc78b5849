"""What really happened to each ticket, from the ticket exports and the status log.

A ticket starts open. `resolved` closes an open one, `reopened` opens a closed one,
and anything else has no effect. Whatever a row says, the ticket is in that state
afterwards, so a row has an effect exactly when it differs from the one before.
That needs no loop, only the row before in time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.operators import silver

RESOLVED, REOPENED = "resolved", "reopened"


def status_steps(complaints: DataFrame, changes: DataFrame) -> DataFrame:
    """The closings and reopenings of every ticket: (TaskListItemID, opened_at, status, changed_at, first).

    `first` marks one row of each ticket, which stays with a NULL status if it has
    no effect. Rows without a time or from before the opening don't count, nor do
    those of tickets that were never exported. Everything after the two shuffles
    by ticket id stays in place."""
    opened = complaints.where("TaskListItemID is not null").groupBy("TaskListItemID").agg(F.min("TaskListItemCreated").alias("opened_at"))
    known = changes.select(F.col("TaskListItemID").alias("_id"), C.norm_text("new_status").alias("status"), "changed_at")
    known = known.where(F.col("status").isin(RESOLVED, REOPENED) & F.col("changed_at").isNotNull())
    counts = (F.col("TaskListItemID") == F.col("_id")) & (F.col("opened_at").isNull() | (F.col("changed_at") >= F.col("opened_at")))
    rows = opened.join(known, counts, "left").drop("_id")
    # at equal times, `resolved` comes first
    in_order = Window.partitionBy("TaskListItemID").orderBy("changed_at", F.desc("status"))
    steps = rows.withColumn("_before", F.lag("status", 1, REOPENED).over(in_order)).withColumn("first", F.row_number().over(in_order) == 1)
    has_effect = F.coalesce(F.col("status") != F.col("_before"), F.lit(False))
    only = lambda x: F.when(has_effect, F.col(x)).alias(x)
    return steps.where(has_effect | F.col("first")).select("TaskListItemID", "opened_at", only("status"), only("changed_at"), "first")


def _at(status: str) -> Column:
    return F.when(F.col("status") == status, F.col("changed_at"))


def ticket_lifecycle(steps: DataFrame) -> DataFrame:
    """One row per ticket: its opening, first resolution, reopenings and latest closing if it is closed."""
    closed = F.count(_at(RESOLVED)) > F.count(_at(REOPENED))
    return steps.groupBy("TaskListItemID").agg(
        F.first("opened_at").alias("opened_at"),
        F.min(_at(RESOLVED)).alias("first_resolved_at"),
        F.count(_at(REOPENED)).alias("reopen_count"),
        F.when(closed, F.max(_at(RESOLVED))).alias("closed_at"),
    )


def ticket_departments(complaints: DataFrame, employees: DataFrame) -> DataFrame:
    """Every (TaskListItemID, owner_department) that the owner match gives to any row of a ticket."""
    assigned = complaints.where("TaskListItemID is not null").select("TaskListItemID", "AssignedUserName").distinct()
    directory = silver.enrich_employees(employees).select("username", "department_standardized").distinct()
    department = F.coalesce("department_standardized", F.lit(C.UNASSIGNED_DEPARTMENT)).alias("owner_department")
    return silver.match_directory(assigned, directory).select("TaskListItemID", department).distinct()


def open_backlog(steps: DataFrame, departments: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Per department and calendar day, the tickets opened, resolved and reopened, and those open at its end."""
    end = C.date_lit(as_of)
    opening = F.when(F.col("first"), F.struct(C.to_date("opened_at").alias("day"), F.lit("opened").alias("status")))
    move = F.when(F.col("status").isNotNull(), F.struct(C.to_date("changed_at").alias("day"), "status"))
    moves = steps.where("opened_at is not null").select("TaskListItemID", F.inline(F.array_compact(F.array(opening, move))))
    moves = moves.join(departments, "TaskListItemID")
    total = lambda status: F.count_if(F.col("status") == status)
    changed = moves.where(F.col("day") < end).groupBy("owner_department", "day").agg(total("opened").alias("opened"), total(RESOLVED).alias("resolved"), total(REOPENED).alias("reopened"))
    calendar = changed.groupBy("owner_department").agg(F.min("day").alias("first")).select("owner_department", F.explode(F.sequence("first", F.date_sub(end, 1))).alias("day"))
    counts = calendar.join(changed, ["owner_department", "day"], "left").na.fill(0, ["opened", "resolved", "reopened"])
    upto = Window.partitionBy("owner_department").orderBy("day")
    return counts.withColumn("open_at_end", F.sum(F.col("opened") + F.col("reopened") - F.col("resolved")).over(upto))


def resolution_curve(lifecycle: DataFrame, departments: DataFrame, as_of=C.DEFAULT_AS_OF) -> DataFrame:
    """Share of a department's tickets still unresolved after each number of days.

    The product-limit estimate: a ticket that is still open counts among those at
    risk for as long as it was watched, and drops out then."""
    end = C.date_lit(as_of)
    resolved = F.coalesce(F.col("first_resolved_at") < end, F.lit(False))
    watched = lifecycle.where(F.col("opened_at") < end).select(
        "TaskListItemID", resolved.alias("done"), C.days_between(C.to_date("opened_at"), F.when(resolved, C.to_date("first_resolved_at")).otherwise(end)).alias("days")
    )
    counts = watched.join(departments, "TaskListItemID").groupBy("owner_department", "days").agg(F.count("*").alias("n"), F.count_if("done").alias("resolved"))
    department = Window.partitionBy("owner_department")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(department.orderBy(F.desc("days")))).where("resolved > 0")
    share = F.product(1 - F.col("resolved") / F.col("at_risk")).over(department.orderBy("days"))
    return at_risk.select("owner_department", "days", "at_risk", "resolved", share.alias("share_unresolved"))
