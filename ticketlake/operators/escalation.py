"""Which open complaints are likely to become critically old.

A logistic regression over what is known when a ticket is opened: its words, the
channel, the assignee, the owner's department and the day of the week. It learns
from tickets that are old enough to know how they went.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import columns as C
from ticketlake.operators.phrases import pairs, words

CRITICAL_AFTER = C.AGING_MAX_DAYS + 1
FEATURES = 1 << 14


def opened_tickets(complaints: DataFrame, lifecycle: DataFrame, departments: DataFrame) -> DataFrame:
    """(TaskListItemID, opened_at, first_resolved_at, closed_at, facts): the earliest version of each
    ticket as a list of facts. Tickets without a time of opening are left out."""
    version = F.struct("Channel", "AssignedUserName", "ComplaintSummary")
    order = F.struct(F.coalesce("LastUpdateDateTime", "TaskListItemCreated"), "landing_file", "line_no")
    first = complaints.where("TaskListItemID is not null").groupBy("TaskListItemID").agg(F.min_by(version, order).alias("v"))
    owners = departments.groupBy("TaskListItemID").agg(F.collect_set(F.concat(F.lit("department "), "owner_department")).alias("owners"))
    known = lifecycle.where("opened_at is not null").join(first, "TaskListItemID").join(owners, "TaskListItemID")
    said = known.withColumn("words", F.coalesce(words("v.ComplaintSummary"), F.array().cast("array<string>")))
    named = [F.concat(F.lit(f"{name} "), F.coalesce(value, F.lit("?"))) for name, value in (("channel", F.col("v.Channel")), ("assignee", C.norm_text(C.local_part("v.AssignedUserName"))), ("weekday", F.date_format("opened_at", "E")))]
    return said.select("TaskListItemID", "opened_at", "first_resolved_at", "closed_at", F.array_distinct(F.concat("words", pairs("words"), "owners", F.array(*named))).alias("facts"))


def labelled(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Tickets whose fate is known by ``as_of``; label 1 if they became critical before they were resolved."""
    critical = F.date_add(C.to_date("opened_at"), CRITICAL_AFTER)
    late = F.col("first_resolved_at").isNull() | (C.to_date("first_resolved_at") >= critical)
    return tickets.where(critical <= C.date_lit(as_of)).withColumn("label", late.cast("double"))


def learn_risk(tickets: DataFrame, as_of: dt.date) -> PipelineModel:
    """Learn from all tickets whose fate is known by ``as_of``."""
    steps = [HashingTF(inputCol="facts", outputCol="features", numFeatures=FEATURES, binary=True), LogisticRegression(regParam=0.02, maxIter=50, standardization=False)]
    return Pipeline(stages=steps).fit(labelled(tickets, as_of))


def with_risk(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    return model.transform(tickets).withColumn("risk", vector_to_array("probability")[1])


def risk_of_open_tickets(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """The tickets that are open and not yet critical as of a date, each with its risk of becoming so."""
    end = C.date_lit(as_of)
    young = (F.col("opened_at") < end) & (F.date_add(C.to_date("opened_at"), CRITICAL_AFTER) > end)
    still_open = F.col("first_resolved_at").isNull() | (F.col("first_resolved_at") >= end)
    return with_risk(learn_risk(tickets, as_of), tickets.where(young & still_open)).select("TaskListItemID", "opened_at", "risk")
