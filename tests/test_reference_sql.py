"""Every report with a reference statement must return the same rows as DuckDB
running that statement over the same Parquet tables, on regular and odd data."""

import pytest

from larder.jobs import stock_build
from larder.operators import  reference_sql


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_stock_balance_build(spark, oracle, same_rows, request, base):
    path = request.getfixturevalue(base)
    built = stock_build.run_stock_balance_build(spark, path)
    same_rows(built, oracle(path, reference_sql("stock_balance_build", "larder.jobs")), ["site_id", "business_date", "item_id"])
    assert stock_build.run_stock_balance_build(spark, path).exceptAll(built).isEmpty()
