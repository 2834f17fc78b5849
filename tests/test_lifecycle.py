"""Laws of the status-log reports, on made-up tickets."""

import datetime as dt
import random

import pytest

from oracle import rows_of_spark, same
from ticketlake.operators import lifecycle as L
from ticketlake.operators.phrases import phrase_trends

TICKETS = "TaskListItemID long, TaskListItemCreated timestamp_ntz, AssignedUserName string"
CHANGES = "TaskListItemID long, new_status string, changed_at timestamp_ntz"
DIRECTORY = "EMP_ID long, EMP_SORT_NAME string, EMP_EMAIL_ADR string, EMP_CLASS_7 string"


def day(n, hour=0):
    return dt.datetime(2026, 1, 1, hour) + dt.timedelta(days=n)


def state_machine(opened, log):
    """first_resolved_at, reopen_count, closed_at, step by step."""
    is_open, first, reopened, closed = True, None, 0, None
    for at, status in sorted(log, key=lambda x: (x[0], x[1] == "reopened")):
        if opened is not None and at < opened:
            continue
        if status == "resolved" and is_open:
            is_open, first, closed = False, first or at, at
        elif status == "reopened" and not is_open:
            is_open, reopened, closed = True, reopened + 1, None
    return first, reopened, closed


def test_any_order_and_repeats_give_the_same_states(spark):
    rng = random.Random(2)
    opened = {i: None if i % 9 == 0 else day(rng.randrange(5)) for i in range(200)}
    log = {i: [(day(rng.randrange(12)), rng.choice(["resolved", "reopened"])) for _ in range(rng.randrange(7))] for i in opened}
    tickets = [(i, x, "") for i, x in opened.items()] + [(i, x and x + dt.timedelta(days=3), "") for i, x in opened.items() if i % 3] + [(None, day(1), "")]
    spelled = lambda x: rng.choice([x, x.upper(), f" {x} "])
    changes = [(i, spelled(x), at) for i, rows in log.items() for at, x in rows for _ in range(rng.choice([1, 2]))]
    changes += [(7, "on hold", day(3)), (7, None, day(3)), (7, "resolved", None), (999, "resolved", day(3)), (None, "resolved", day(3))]
    rng.shuffle(changes)
    steps = L.status_steps(spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(changes, CHANGES))
    got = {r.TaskListItemID: tuple(r)[1:] for r in L.ticket_lifecycle(steps).collect()}
    assert got == {i: (opened[i], *state_machine(opened[i], log[i])) for i in opened}


@pytest.fixture
def desk(spark):
    """Two departments; ticket 5 belongs to both."""
    directory = spark.createDataFrame([(1, "A", "ann@x", "north"), (2, "B", "bob@x", "south"), (3, "B", "bob@y", "south")], DIRECTORY)
    tickets = [(i, day(i % 2, 9), "ann@z") for i in range(1, 6)] + [(5, day(1, 9), "bob@z"), (6, day(4), "bob"), (7, day(-9), None)]
    changes = [(1, "resolved", day(3)), (2, "resolved", day(2)), (2, "reopened", day(4)), (3, "resolved", day(9)), (5, "resolved", day(4)), (5, "resolved", day(5))]
    tickets, changes = spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(changes, CHANGES)
    return L.status_steps(tickets, changes), L.ticket_departments(tickets, directory)


def test_resolution_curve_by_hand(desk):
    """As of day 6, three northern tickets were resolved after 2, 2 and 3 days, and two watched for 5 and 6."""
    steps, departments = desk
    got = L.resolution_curve(L.ticket_lifecycle(steps), departments, day(6).date()).where("owner_department = 'NORTH'").orderBy("days").collect()
    assert [tuple(r)[1:4] for r in got] == [(2, 5, 2), (3, 3, 1)]
    assert [r.share_unresolved for r in got] == pytest.approx([3 / 5, 3 / 5 * 2 / 3])


def test_backlog_balances_on_every_day(desk):
    steps, departments = desk
    rows = L.open_backlog(steps, departments, day(6).date()).orderBy("owner_department", "day").collect()
    north = [tuple(r)[2:] for r in rows if r.owner_department == "NORTH"]
    assert north == [(2, 0, 0, 2), (3, 0, 0, 5), (0, 1, 0, 4), (0, 1, 0, 3), (0, 1, 1, 3), (0, 0, 0, 3)]
    assert [r.open_at_end for r in rows if r.owner_department == "UNASSIGNED"] == [1] * 9 + [1] * 4 + [2] * 2
    for a, b in zip(rows, rows[1:]):
        if a.owner_department == b.owner_department:
            assert b.day - a.day == dt.timedelta(days=1)
            assert b.open_at_end == a.open_at_end + b.opened + b.reopened - b.resolved


def test_phrases_and_the_month_before(spark):
    texts = [("2026-01-05", "Late DELIVERY, late-delivery 2 Überweisung"), ("2026-01-06", "late"), ("2026-02-01", "late/delivery"), ("2026-04-01", "Late delivery"), (None, "a b"), ("2026-04-02", None), ("2026-02-03", "delivery late")]
    rows = spark.createDataFrame(texts, "d string, ComplaintSummary string").selectExpr("cast(d as timestamp_ntz) TaskListItemCreated", "ComplaintSummary")
    got = rows_of_spark(phrase_trends(rows))
    assert same(got, [
        ("2026-01", "late delivery", 1, 0.5, None), ("2026-01", "delivery late", 1, 0.5, None), ("2026-01", "delivery überweisung", 1, 0.5, None),
        ("2026-02", "late delivery", 1, 0.5, 0.5), ("2026-02", "delivery late", 1, 0.5, 0.5), ("2026-04", "late delivery", 1, 1.0, None),
    ])
