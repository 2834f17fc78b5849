"""Bronze gains the columns that made-up complaint files add."""

import datetime as dt
from ticketlake.streaming.open_ingest import SOURCE_FILE, filled_fields, ingest_open, read_open

RUN = dt.datetime(2026, 3, 1, 2)


def test_a_column_that_appears_later(spark, tmp_path):
    folder, bronze, checkpoint = tmp_path / "in", str(tmp_path / "bronze"), str(tmp_path / "checkpoint")
    folder.mkdir()
    assert read_open(spark, bronze).count() == 0
    (folder / "a.csv").write_text('id,text\r\n007,"a ""b"", c"\r\n,\n8, x \n')
    ingest_open(spark, str(folder), bronze, checkpoint, RUN)
    assert [x for x in read_open(spark, bronze).columns if "\n" not in x] == ["id", "text"]
    (folder / "b.csv").write_text("text,Site,id,site,source_file\nt,01,9,2,f,surplus\nshort\n")
    (folder / "c.csv").write_text("id")
    ingest_open(spark, str(folder), bronze, checkpoint, RUN)
    ingest_open(spark, str(folder), bronze, checkpoint, RUN)  # nothing new

    table = read_open(spark, bronze)
    assert {x for x in table.columns if "\n" not in x} == {"id", "text", "Site", "site", "source_file"}
    early = table.where(table[f"`{SOURCE_FILE}`"].endswith("a.csv"))
    assert early.where("Site is not null or site is not null").count() == 0 and early.count() == 3
    got = sorted((r.source_file.rsplit("/", 1)[1], r.fields) for r in filled_fields(table).collect())
    assert got == [
        ("a.csv", []),
        ("a.csv", ["id=007", 'text=a "b", c']),
        ("a.csv", ["id=8", "text= x "]),
        ("b.csv", ["Site=01", "id=9", "site=2", "source_file=f", "text=t"]),
        ("b.csv", ["text=short"]),
    ]
