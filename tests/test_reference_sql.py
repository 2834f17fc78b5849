"""Each job that ships reference SQL returns the same rows as that SQL."""

import pytest

from oracle import diff, duck, rows_of_duck, rows_of_spark, same
from ticketlake import sqlref
from ticketlake import jobs


@pytest.mark.parametrize("name", sqlref.names())
def test_matches_reference_sql(spark, table_dir, name):
    job = getattr(jobs, name)
    got = rows_of_spark(job(spark, table_dir))
    want = rows_of_duck(duck(table_dir), sqlref.reference_sql(name))
    assert same(got, want), diff(got, want)
