"""Tables that grow batch by batch hold the same as if all had come at once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import diff, rows_of_spark, same
from ticketlake import jobs
from ticketlake.operators import directory, history, tickets
from ticketlake.sources import tables as T

SCHEMA = "id long, value string"


@pytest.fixture
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def stored_files(table):
    return {os.path.join(folder, x): os.path.getmtime(os.path.join(folder, x)) for folder, _, files in os.walk(table) for x in files}


def test_any_number_of_merges_gives_the_same_tickets(spark, odd, tmp_path):
    once = rows_of_spark(jobs.complaint_current_state_merge(spark, odd, merges=1))
    table = str(tmp_path / "tickets")
    often = rows_of_spark(jobs.complaint_current_state_merge(spark, odd, table, merges=5))
    assert same(once, often), diff(once, often)
    again = rows_of_spark(jobs.complaint_current_state_merge(spark, odd, table, merges=1))
    assert same(once, again), diff(once, again)


def test_the_directory_history_goes_on(spark, odd, tmp_path):
    table, people, files = str(tmp_path / "directory"), T.employees(spark, odd), T.landing_files(spark, odd)
    first = files.where("folder = 'employees'").agg(F.min("landed_at")).scalar()
    directory.merge_extracts(people, files.where(F.col("landed_at") <= first), table)
    early = stored_files(table)
    got = rows_of_spark(jobs.directory_history_scd2(spark, odd, table))
    want = rows_of_spark(jobs.directory_history_scd2(spark, odd))
    assert same(got, want), diff(got, want)
    assert early.items() <= stored_files(table).items()


def test_snapshots_of_earlier_runs_stay(spark, odd, tmp_path):
    table = str(tmp_path / "snapshots")
    inputs = T.complaints(spark, odd), T.employees(spark, odd), T.landing_files(spark, odd)
    runs = T.refresh_runs(spark, odd)
    history.append_snapshots(*inputs, runs.where("run_id <= 150"), table)
    early = stored_files(table)
    got = rows_of_spark(jobs.backlog_snapshot_history(spark, odd, table))
    want = rows_of_spark(jobs.backlog_snapshot_history(spark, odd))
    assert same(got, want), diff(got, want)
    assert early and early.items() <= stored_files(table).items()
