"""A made-up customer is erased from the refreshed tables and stays away."""

import datetime as dt
from ticketlake.streaming.ingest import ingest_complaints, read_bronze, read_quarantine

HEADER = "TaskListItemID,CompanyName,TaskListItemCreated,AssignedUserName,ComplaintSummary\n"
DAY, FIRST = dt.timedelta(days=1), dt.datetime(2026, 3, 1, 2)


def test_quarantine_leaves_erased_customers_out(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(HEADER + "x,Acme\nx,Bolt\nx\n")
    place = lambda name: str(tmp_path / name)
    erased = spark.createDataFrame([("acme",)], "customer string")
    assert ingest_complaints(spark, place("in"), place("bronze"), place("checkpoint"), FIRST, place("quarantine"), erased=erased) == 2
    assert {r.raw_line for r in read_quarantine(spark, place("quarantine")).collect()} == {"x,Bolt", "x"}
