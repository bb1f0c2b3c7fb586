"""Every job that ships reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from dealerlens import jobs
from dealerlens.plans import reports as R
from dealerlens.sql import reference_sql, reference_sql_names
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

NAMES = [n for n in reference_sql_names() if n not in R.REPORTS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, name, folder, request):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    expected = duck_rows(duck(tables_dir), reference_sql(name))
    assert_same_rows(spark_rows(df), expected)
