"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

import pytest

from fleetalloc.plans import queries
from fleetalloc.plans.reference import jobs_with_reference_sql, reference_sql
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = jobs_with_reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sql(spark, data_root, job, scale):
    data_dir = f"{data_root}/{scale}"
    df = getattr(queries, job)(spark, data_dir)
    expected = rows_of_duck(duck(data_dir), reference_sql(job), df.columns)
    assert_same_rows(rows_of_spark(df), expected)
