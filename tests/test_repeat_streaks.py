"""Repeat-complaint streaks that cross month boundaries, against the
reference SQL over made-up tickets."""

import datetime as dt
import random

import duckdb
import pandas as pd

from oracle import diff, norm, rows_of_spark, same
from ticketlake import sqlref
from ticketlake.operators import customers


def test_streaks_cross_months(spark):
    rnd = random.Random(11)
    rows = []
    t = dt.datetime(2025, 1, 1)
    for i in range(1500):
        # mostly short gaps (long runs across months), sometimes a long pause
        t += dt.timedelta(hours=rnd.choice([2, 30, 70, 150, 170, 200, 400]))
        rows.append((i, "Hot Co", t, rnd.choice(["Hot Co", None])))
    for i in range(1500, 1700):
        rows.append((i % 1550, f"Cust {i % 7}", dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randint(0, 9000)), None))
    pdf = pd.DataFrame(
        [(i, c, ts, ts, "x@example.com", None, None, "f", 1) for i, c, ts, _ in rows],
        columns=["TaskListItemID", "CompanyName", "TaskListItemCreated", "LastUpdateDateTime",
                 "AssignedUserName", "Channel", "ComplaintSummary", "landing_file", "line_no"],
    )
    df = spark.createDataFrame(pdf[["TaskListItemID", "CompanyName", "TaskListItemCreated"]])
    df = df.withColumn("TaskListItemCreated", df["TaskListItemCreated"].cast("timestamp_ntz"))
    got = rows_of_spark(customers.repeat_complaints(df))
    con = duckdb.connect()
    con.register("complaints", pdf)
    want = [tuple(norm(x) for x in r) for r in con.execute(sqlref.reference_sql("customer_repeat_complaints")).fetchall()]
    assert same(got, want), diff(got, want)
