"""Every job with reference SQL returns the same rows as that SQL on DuckDB.

Run on the regular tables and on the small set with NULLs, repeated rows and
repeated keys.
"""

import pytest

from tests.support import assert_matches_sql
from tradeflow import jobs
from tradeflow.plans import reference_sql, reference_sql_names

ORDERED = {"reconciliation_report", "forecast_report"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, tables, name, scale):
    root = tables(scale)
    df = getattr(jobs, name)(spark, root)
    assert_matches_sql(df, reference_sql(name), root, ordered=False)
