"""Monthly reports against their reference SQL, where they have one."""

from __future__ import annotations

import pytest

from dealerlens.plans import reports as R
from dealerlens.sources.tables import load_tables
from dealerlens.sql import reference_sql
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", [n for n in R.REPORTS if reference_sql(n)])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_reference_sql(spark, name, folder, request):
    tables_dir = request.getfixturevalue(folder)
    tables = load_tables(spark, tables_dir)
    df = R.build_report(name, tables)
    expected = duck_rows(duck(tables_dir), reference_sql(name))
    assert_same_rows(spark_rows(df), expected)
