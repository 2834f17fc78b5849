"""The first run at or after a time, on a small made-up calendar."""

import datetime as dt

from ticketlake.operators.runs import first_run_at_or_after

D = dt.datetime


def test_first_run_at_or_after(spark):
    runs = spark.createDataFrame(
        [
            (1, D(2026, 1, 1, 2, 0), dt.date(2026, 1, 1), False),
            (2, D(2026, 1, 2, 2, 0), dt.date(2026, 1, 2), False),
            (3, D(2026, 1, 2, 5, 0), dt.date(2026, 1, 2), False),
            (4, D(2026, 1, 5, 2, 0), dt.date(2026, 1, 5), True),
        ],
        "run_id long, run_ts timestamp_ntz, as_of date, full_refresh boolean",
    )
    points = spark.createDataFrame(
        [
            ("long before", D(2025, 6, 1, 0, 0)),
            ("at run 1", D(2026, 1, 1, 2, 0)),
            ("just after run 1", D(2026, 1, 1, 2, 1)),
            ("between 2 and 3", D(2026, 1, 2, 3, 0)),
            ("gap days", D(2026, 1, 3, 12, 0)),
            ("after last", D(2026, 1, 6, 0, 0)),
            ("null", None),
        ],
        "label string, t timestamp_ntz",
    )
    got = {r.label: r.first_run_id for r in first_run_at_or_after(points, "t", runs, "first").collect()}
    assert got == {
        "long before": 1,
        "at run 1": 1,
        "just after run 1": 2,
        "between 2 and 3": 3,
        "gap days": 4,
        "after last": None,
        "null": None,
    }
    fr = {r.label: r.fr_run_id for r in first_run_at_or_after(points, "t", runs.where("full_refresh"), "fr").collect()}
    assert fr["long before"] == 4 and fr["gap days"] == 4 and fr["after last"] is None
