"""Every deterministic job equals its independent SQL statement, on the
regular test tables and on the small tables with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import pytest

from parcelcap import jobs
from parcelcap.plans.expected_sql import expected_sql, expected_sql_names

from conftest import assert_same_rows, duck_for, source_dir

NAMES = expected_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, name, scale):
    path = source_dir(scale)
    got = getattr(jobs, name)(spark, path).toPandas()
    expected = duck_for(path).execute(expected_sql(name)).df()
    assert_same_rows(got, expected)
