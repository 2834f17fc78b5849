"""Which two-word phrases customers use, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import columns as C


def words(text: str) -> Column:
    """The longest runs of letters of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)


def pairs(found: str) -> Column:
    """Each two successive words, once."""
    word = F.col(found)
    return F.array_distinct(F.transform(F.slice(word, 1, F.greatest(F.size(word) - 1, F.lit(0))), lambda x, k: F.concat(x, F.lit(" "), F.get(word, k + 1))))


def phrase_trends(complaints: DataFrame) -> DataFrame:
    """Share of a month's complaints that hold a phrase, beside its share in the month before.

    Phrases are counted before they are shuffled, and none is left out. The share
    before is 0 where the phrase is new and NULL where that month has no complaints."""
    rows = complaints.where("TaskListItemCreated is not null and ComplaintSummary is not null")
    rows = rows.select(C.year_month("TaskListItemCreated").alias("month"), words("ComplaintSummary").alias("words"))
    held = rows.select("month", F.explode(pairs("words")).alias("phrase")).groupBy("month", "phrase").agg(F.count("*").alias("complaints"))
    totals = complaints.where("TaskListItemCreated is not null and ComplaintSummary is not null").groupBy(C.year_month("TaskListItemCreated").alias("month")).agg(F.count("*").alias("rows"))
    before = C.year_month(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1))
    known = totals.select(F.col("month").alias("last_month"), F.col("rows").alias("last_rows"))
    months = totals.withColumn("last_month", before).join(known, "last_month", "left")
    phrase = Window.partitionBy("phrase").orderBy("month")
    then = F.when(F.lag("month").over(phrase) == F.col("last_month"), F.lag("complaints").over(phrase))
    return held.join(months, "month").select(
        F.col("month").alias("created_year_month"),
        "phrase",
        "complaints",
        (F.col("complaints") / F.col("rows")).alias("share"),
        F.when(F.col("last_rows").isNotNull(), F.coalesce(then, F.lit(0)) / F.col("last_rows")).alias("previous_share"),
    )
