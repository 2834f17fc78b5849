"""Reports per owner stay small where many employees and complaints share a username.

All rows are made up: assignees and addresses without an '@' have the empty username."""

import datetime as dt

import pytest

from ticketlake import jobs
from ticketlake.operators import history

MANY = 300
COMPLAINT = "TaskListItemID long, CompanyName string, TaskListItemCreated timestamp_ntz, AssignedUserName string"
EMPLOYEE = "EMP_ID long, EMP_SORT_NAME string, EMP_EMAIL_ADR string, EMP_CLASS_7 string"


def largest_step(df) -> int:
    """Most rows that a step of the query, which is run for it, gave out."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()

    def most(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return most(node.executedPlan())
        below = [node.plan()] if kind.endswith("QueryStageExec") else [node.children().apply(i) for i in range(node.children().size())]
        rows = node.metrics().get("numOutputRows")
        return max([rows.get().value() if rows.isDefined() else 0, *map(most, below)])

    return most(execution.executedPlan())


@pytest.fixture(scope="module")
def shared(spark, tmp_path_factory):
    root, day = tmp_path_factory.mktemp("shared"), dt.datetime(2026, 1, 5)
    complaints = [(i, f"C{i % 7}", day, "nobody") for i in range(MANY)]
    complaints += [(1001, "C1", day, "ann@x"), (1002, "D", day, "ann@x"), (1003, None, day, "ann@x"), (1004, "E", day, None), (1005, "D", day, "gone@x")]
    employees = [(i, f"N{i:03d}", "no address", "north" if i % 2 else "south") for i in range(MANY)]
    employees += [(1, "N001", "ann@y", "north"), (None, None, "ann@z", None)]
    spark.createDataFrame(complaints, COMPLAINT).write.parquet(str(root / "complaints.parquet"))
    spark.createDataFrame(employees, EMPLOYEE).write.parquet(str(root / "employees.parquet"))
    return str(root)


def test_critical_complaints_per_owner(spark, shared):
    report = jobs.critical_complaints_by_owner_month(spark, shared)
    assert largest_step(report) < 10 * MANY
    got = {(r.owner_name, r.owner_department): (r.created_year_month, r.critical_count, r.distinct_customers) for r in report.collect()}
    assert len(got) == MANY + 1
    assert got["N000", "SOUTH"] == ("2026-01", MANY, 7)
    assert got["N001", "NORTH"] == ("2026-01", MANY + 3, 8)
    assert got["Unassigned", "UNASSIGNED"] == ("2026-01", 5, 3)


def test_workload_per_employee(spark, shared):
    report = jobs.owner_workload(spark, shared)
    assert largest_step(report) < 10 * MANY
    got = {r.EMP_ID: tuple(r)[1:] for r in report.collect()}
    assert len(got) == MANY + 1
    assert got[0] == ("N000", "SOUTH", MANY, MANY, 177.0, 7)
    assert got[1] == ("N001", "NORTH", MANY + 3, MANY + 3, 177.0, 8)
    assert got[None] == ("Unassigned", "UNASSIGNED", 3, 3, 177.0, 2)


def test_longest_open_complaint(spark, shared):
    report = jobs.longest_open_complaint_per_customer(spark, shared)
    assert largest_step(report) < 10 * MANY
    got = {r.customer: (r.latest_complaint_id, r.owner_name) for r in report.collect()}
    assert got["C1"] == (1, "N000") and got["D"] == (1002, "N001") and got["E"] == (1004, "Unassigned")


def test_departments_per_customer(spark, shared):
    report = jobs.customer_department_spread(spark, shared)
    assert largest_step(report) < 10 * MANY
    got = {r.customer: tuple(r)[1:] for r in report.collect()}
    assert got["C0"] == (2, ["NORTH", "SOUTH"], 43 * MANY, 0)
    assert got["C1"] == (3, ["NORTH", "SOUTH", "UNASSIGNED"], 43 * MANY + 2, 1)
    assert got["D"] == (2, ["NORTH", "UNASSIGNED"], 3, 2)


def test_owner_versions_of_the_history(spark):
    people = spark.createDataFrame([(i, "no address", "north", 1) for i in range(MANY)], "EMP_ID long, EMP_EMAIL_ADR string, EMP_CLASS_7 string, e_pos int")
    groups = spark.createDataFrame([("", 2, dt.date(2026, 1, 5), f"C{i}", 1) for i in range(MANY)], "_key string, arrival_pos int, created_date date, customer string, n long")
    versions = history.owner_versions(groups, history._employee_keys(people))
    assert versions.count() == MANY
    assert {(r.owner_department, r.start_pos, r.n) for r in versions.collect()} == {("NORTH", 2, MANY)}
