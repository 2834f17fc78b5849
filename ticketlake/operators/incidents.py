"""Tickets that belong to one incident, as they name the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.components import connected_components
from ticketlake.plans.storage import materialize, small_partitions

# An order or invoice number: seven digits after PO-, not part of a longer word or number.
REFERENCE = r"(?i)(?<![\p{L}\p{N}])PO-[0-9]{7}(?![\p{L}\p{N}])"


def linked_tickets(complaints: DataFrame) -> DataFrame:
    """Each ticket whose incident has others too, with the incident's smallest id and size and its own references.

    A reference links its tickets to the smallest of them, not to each other, so one
    that very many tickets name adds one link for each."""
    found = F.regexp_extract_all("ComplaintSummary", F.lit(REFERENCE), F.lit(0))
    named = complaints.where("TaskListItemID is not null").select("TaskListItemID", F.explode(F.transform(found, F.upper)).alias("reference")).distinct()
    named = materialize(named, "references")  # texts are searched once, not again for each use
    with small_partitions(complaints.sparkSession):
        return materialize(_incidents(named), "incidents")


def _incidents(named: DataFrame) -> DataFrame:
    """The incidents of tickets from their different references."""
    least = named.groupBy("reference").agg(F.min("TaskListItemID").alias("first"))
    links = connected_components(named.join(least, "reference").select(F.col("TaskListItemID").alias("a"), F.col("first").alias("b")))
    members = links.union(links.select("root", "root").distinct()).toDF("TaskListItemID", "incident_id")
    sizes = members.groupBy("incident_id").agg(F.count("*").alias("incident_tickets"))
    own = named.groupBy("TaskListItemID").agg(F.array_sort(F.collect_set("reference")).alias("order_references"))
    return members.join(sizes, "incident_id").join(own, "TaskListItemID").select("TaskListItemID", "incident_id", "incident_tickets", "order_references")
