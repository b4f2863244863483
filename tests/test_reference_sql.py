"""Every query that has reference SQL returns the same rows as that SQL run
by DuckDB over the same tables: the small sample and a copy full of nulls,
repeated rows and repeated keys."""

import pytest

from orderlens.operators.sql import reference_sql, reference_sql_names
from orderlens.plans import jobs

from tests.helpers import duck_rows, duck_views, rows, same_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck(data_dir):
    return {f: duck_views(f"{data_dir}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, duck, folder, name):
    expected_cols, expected = duck_rows(duck[folder], reference_sql(name))
    df = getattr(jobs, name)(spark, f"{data_dir}/{folder}")
    assert df.columns == expected_cols
    ok, why = same_rows(expected, rows(df.collect()))
    assert ok, why
