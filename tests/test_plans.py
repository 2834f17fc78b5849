"""Physical plans keep the intended shape: no Python in core tables, the
per-customer top-1 is limited before its shuffle, the global top-k limits
before ranking, and scans read only the columns they need."""

import pytest

from ticketlake import jobs

CORE = [
    "complaints_categorized",
    "complaints_with_owners",
    "department_bucket_summary",
    "daily_complaint_trend",
    "top_customers_by_complaints",
    "executive_dashboard",
    "longest_open_complaint_per_customer",
    "expectation_report",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_tables(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p


def test_top1_per_customer_limited_before_shuffle(spark, sf001):
    p = plan(jobs.longest_open_complaint_per_customer(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_customers_limit_before_rank(spark, sf001):
    p = plan(jobs.top_customers_by_complaints(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(jobs.department_bucket_summary(spark, sf001))
    scan = [line for line in p.split("\n") if "complaints.parquet" in line][0]
    assert "ComplaintSummary" not in scan and "LastUpdateDateTime" not in scan


def test_date_filter_pushed_to_scan(spark, sf001):
    p = plan(jobs.future_dated_complaints(spark, sf001))
    scan = [line for line in p.split("\n") if "complaints.parquet" in line][0]
    assert "TaskListItemCreated" in scan.split("DataFilters")[1].split("Format")[0]
