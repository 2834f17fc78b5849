"""Edge cases of the silver and gold tables on a small hand-made directory
and ticket set (all names and addresses are made up for the test).

as_of is 2024-03-31, a Sunday in a leap year."""

import datetime as dt

import pytest

from ticketlake.functions import columns as C
from ticketlake.operators import  silver

AS_OF = dt.date(2024, 3, 31)


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def employees(spark):
    rows = [
        (1, "Ames, Ada", "ada@example.com", "Billing"),
        (2, "Bell, Bo", "bo@example.com", "support"),
        (3, "Bly, Bo", "bo@example.org", "Support"),
        (4, "Cole, Cy", "cy.example.com", "Legal"),
        (5, "Dunn, Di", "di@example.com", None),
        (6, "Egan, Ed", None, "Billing"),
    ]
    return spark.createDataFrame(rows, "EMP_ID long, EMP_SORT_NAME string, EMP_EMAIL_ADR string, EMP_CLASS_7 string")


@pytest.fixture(scope="module")
def complaints(spark):
    rows = [
        (1, "Acme", "2024-03-31 09:00:00", "2024-03-31 10:00:00", "ada@example.com"),
        (2, "Acme", "2024-03-24 23:59:59", "2024-03-25 00:00:01", "ada@example.net"),
        (3, "Acme", "2024-03-23 08:00:00", "2024-03-22 08:00:00", "ADA@example.com"),
        (4, "Birch", "2024-03-01 08:00:00", "2024-03-11 08:00:00", "bo@example.com"),
        (5, "Birch", "2024-02-29 08:00:00", None, "nobody"),
        (6, "Cedar", "2024-01-31 08:00:00", "2024-03-01 08:00:00", "di@example.com"),
        (7, "Cedar", "2024-01-30 18:00:00", "2024-02-01 08:00:00", "zed@example.com"),
        (8, "Cedar", "2024-01-30 06:00:00", "2024-01-30 07:00:00", None),
        (9, "Dune", "2024-04-02 08:00:00", "2024-04-02 09:00:00", "di@example.com"),
        (10, "Elm", None, "2024-03-01 08:00:00", "ada@example.com"),
        (11, None, "2023-01-01 08:00:00", "2024-01-01 08:00:00", "ada@example.com"),
    ]
    rows = [(a, b, ts(c), ts(d), e) for a, b, c, d, e in rows]
    return spark.createDataFrame(
        rows,
        "TaskListItemID long, CompanyName string, TaskListItemCreated timestamp_ntz, "
        "LastUpdateDateTime timestamp_ntz, AssignedUserName string",
    )


@pytest.fixture(scope="module")
def owners(complaints, employees):
    return silver.attach_owners(
        silver.categorize_complaints(complaints, AS_OF), silver.enrich_employees(employees)
    )


def test_enriched_directory(employees):
    got = {r.EMP_ID: r for r in silver.enrich_employees(employees).collect()}
    assert (got[1].username, got[1].email_domain, got[1].display_name) == ("ada", "example.com", "Ames, Ada (Billing)")
    assert got[2].department_standardized == "SUPPORT" and got[2].display_name == "Bell, Bo (support)"
    assert (got[4].username, got[4].email_domain) == ("", "cy.example.com")
    assert got[5].display_name is None and got[5].department_standardized is None
    assert got[6].username is None and got[6].email_domain is None


def test_ages_buckets_and_flags(complaints):
    got = {r.TaskListItemID: r for r in silver.categorize_complaints(complaints, AS_OF).collect()}
    expect = {
        1: (0, C.NEW, 0), 2: (7, C.NEW, 0), 3: (8, C.ACTIVE, 0), 4: (30, C.ACTIVE, 0),
        5: (31, C.AGING, 0), 6: (60, C.AGING, 0), 7: (61, C.CRITICAL, 1), 8: (61, C.CRITICAL, 1),
        9: (-2, C.NEW, 0), 10: (None, C.CRITICAL, 0), 11: (455, C.CRITICAL, 1),
    }
    for k, (days, bucket, flag) in expect.items():
        assert (got[k].days_open, got[k].age_category, got[k].is_critical) == (days, bucket, flag), k


def test_owner_match_rules(owners):
    rows = owners.collect()
    assert len(rows) == 12
    by = {}
    for r in rows:
        by.setdefault(r.complaint_id, []).append((r.owner_name, r.owner_department))
    assert by[2] == [("Ames, Ada", "BILLING")]
    assert by[3] == [("Unassigned", "UNASSIGNED")]
    assert sorted(by[4]) == [("Bell, Bo", "SUPPORT"), ("Bly, Bo", "SUPPORT")]
    assert by[5] == [("Cole, Cy", "LEGAL")]
    assert by[6] == [("Dunn, Di", "UNASSIGNED")]
    assert by[8] == [("Unassigned", "UNASSIGNED")]
    assert [r.full_description for r in rows if r.complaint_id == 11] == [None]


def test_time_metrics(complaints):
    got = {r.TaskListItemID: r for r in silver.time_metrics(complaints, AS_OF).collect()}
    assert got[2].days_to_last_update == 1 and got[3].days_to_last_update == -1
    assert got[1].created_day_of_week == 1 and got[3].created_day_of_week == 7
    assert got[10].created_day_of_week is None and got[5].days_to_last_update is None
    assert got[11].created_year_month == "2023-01"
