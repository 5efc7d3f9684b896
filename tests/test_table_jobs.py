"""Every table job against its plain-SQL statement, row for row."""

import os

import pytest

from rowcompare import assert_same_rows, data_dir
from tributary.plans import oracle, table_jobs, write_jobs

SCALES = ["sf0.01", "odd"]


def _scales():
    out = []
    for s in SCALES:
        if os.path.isdir(data_dir(s)):
            out.append(s)
    return out


@pytest.mark.parametrize("scale", _scales())
@pytest.mark.parametrize("name", oracle.available())
def test_job_matches_sql(spark, duck_for, name, scale):
    root = data_dir(scale)
    job = getattr(table_jobs, name, None) or getattr(write_jobs, name)
    got = job(spark, root)
    want = duck_for(root).execute(oracle.result_sql(name))
    assert_same_rows(got, want)
