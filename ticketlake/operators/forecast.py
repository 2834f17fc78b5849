"""How many complaints each department can expect per day.

The model is a department's recent level times a factor for the day of the week.
Both are means over several weeks: one week alone, as in "like last Tuesday",
carries all of that day's chance into the forecast. Factors are drawn towards 1
where a department has few complaints to tell them from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import columns as C

WEEKS = 8
#: Complaints that speak for a factor of 1.
PRIOR = 50


def daily_intake(with_owners: DataFrame) -> DataFrame:
    """(owner_department, day, complaints) from owner-matched complaints with their time of creation."""
    return with_owners.where("TaskListItemCreated is not null").groupBy("owner_department", C.to_date("TaskListItemCreated").alias("day")).agg(F.count("*").alias("complaints"))


def forecast_intake(daily: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """Expected complaints per department for ``days`` days from ``first_day``, with the range
    that about four of five days fall in. Learns from the WEEKS whole weeks before
    ``first_day`` only; departments without complaints in them are left out."""
    start = C.date_lit(first_day)
    known = daily.where((F.col("day") < start) & (F.col("day") >= F.date_sub(start, 7 * WEEKS)))
    weekday = known.groupBy("owner_department", F.dayofweek("day").alias("weekday")).agg(F.sum("complaints").alias("seen"))
    level = known.groupBy("owner_department").agg((F.sum("complaints") / (7 * WEEKS)).alias("level"), F.sum(F.col("complaints") * F.col("complaints")).alias("squares"))
    ahead = level.select("*", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day")).withColumn("weekday", F.dayofweek("day"))
    usual = F.col("level") * WEEKS
    expected = F.col("level") * (F.coalesce("seen", F.lit(0)) + PRIOR) / (usual + PRIOR)
    spread = F.greatest(F.col("squares") / (7 * WEEKS) - F.col("level") * F.col("level"), F.col("level"))  # at least that of chance
    width = 1.28 * F.sqrt(spread)
    return ahead.join(weekday, ["owner_department", "weekday"], "left").select(
        "owner_department", "day", expected.alias("expected"), F.greatest(F.lit(0.0), expected - width).alias("low"), (expected + width).alias("high")
    )


def last_week_again(daily: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """The plain forecast to measure against: each day as the same weekday in the last known week."""
    start = C.date_lit(first_day)
    week = daily.where((F.col("day") < start) & (F.col("day") >= F.date_sub(start, 7)))
    offsets = F.explode(F.sequence(F.lit(1), F.lit(-(-days // 7))))
    return week.select("owner_department", F.expr("day"), F.col("complaints").alias("expected"), offsets.alias("week")).select(
        "owner_department", F.expr("date_add(day, 7 * week)").alias("day"), "expected"
    )


def mean_error(forecast: DataFrame, daily: DataFrame, first_day: dt.date, days: int = 28) -> float:
    """Mean absolute error per department and day over ``days`` known days; days without complaints count as 0."""
    start = C.date_lit(first_day)
    departments = daily.where(F.col("day") < start).select("owner_department").distinct()
    calendar = departments.select("owner_department", F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day"))
    both = calendar.join(daily, ["owner_department", "day"], "left").join(forecast.select("owner_department", "day", "expected"), ["owner_department", "day"], "left")
    return both.agg(F.avg(F.abs(F.coalesce("complaints", F.lit(0)) - F.coalesce("expected", F.lit(0))))).first()[0]
