"""Lines appended to made-up complaint files reach bronze once, whenever a run stops."""

import datetime as dt
from urllib.parse import unquote

import pytest
from ticketlake.streaming import appended_ingest as A

HEADER = "TaskListItemID,CompanyName\n"
DAY = dt.timedelta(days=1)
FIRST = dt.datetime(2026, 3, 1, 2)


def rows_of(spark, bronze):
    rows = A.read_appended(spark, bronze).collect()
    return sorted((unquote(r.source_file.rsplit("/", 1)[1]), r.line_no, r.TaskListItemID, r.CompanyName, (r.ingestion_time - FIRST).days) for r in rows)


@pytest.fixture
def places(tmp_path):
    folder = tmp_path / "in put"
    folder.mkdir()
    return folder, str(tmp_path / "bronze"), str(tmp_path / "notes")


@pytest.mark.parametrize("stop", ["write_attempt", "note_lines"])
def test_a_run_that_stopped(spark, places, monkeypatch, stop):
    folder, bronze, notes = places
    run = lambda day: A.ingest_appended(spark, str(folder), bronze, notes, FIRST + day * DAY)
    (folder / "a.csv").write_text(HEADER + "1,x\n")
    run(0)

    def fail(*_):
        raise InterruptedError

    with open(folder / "a.csv", "a") as file:
        file.write("2,x\n")
    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(A, stop, fail)
        run(1)
    with open(folder / "a.csv", "a") as file:  # the file grows before the run is started again
        file.write("3,x\n")
    run(1)
    run(2)
    assert rows_of(spark, bronze) == [("a.csv", 2, 1, "x", 0), ("a.csv", 3, 2, "x", 1), ("a.csv", 4, 3, "x", 1)]
