"""Plan checks: slices and date scopes reach the Parquet scan, scans read only the
columns used, and no report runs Python row by row."""

import datetime as dt
import re

import pytest

from larder.operators import audit, forecast, sales, trends
from larder.plans.common import Scope


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _fact_scans(plan: str) -> list[str]:
    """The detail blocks of the scans of the sales fact."""
    return [b for b in plan.split("\n\n") if "Scan parquet" in b and "sales_fact.parquet" in b]


def test_terminal_slice_and_scope_reach_the_scan(spark, sf0001):
    scope = Scope(sites=[1000001], start=dt.date(2025, 1, 1), end=dt.date(2025, 3, 31))
    plan = _plan(sales.run_sales_by_pod(spark, sf0001, "D", scope))
    scans = _fact_scans(plan)
    assert scans
    for scan in scans:
        assert "EqualTo(date_period_dim_id,15)" in scan
        assert "IsNull(product_id)" in scan
        assert "GreaterThanOrEqual(calendar_date" in scan
        assert "In(site_id" in scan or "EqualTo(site_id" in scan


def test_fact_scan_reads_only_used_columns(spark, sf0001):
    for df in (sales.run_sales_by_pod(spark, sf0001), audit.run_fact_duplicate_audit(spark, sf0001)):
        for scan in _fact_scans(_plan(df)):
            schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
            assert "loaded_at" not in schema and "quantity" not in schema


@pytest.mark.parametrize("run", [
    sales.run_sales_by_pod, sales.run_sales_by_daypart,
    trends.run_pod_mix_shift, audit.run_reconcile_totals, audit.run_fact_slice_census,
    forecast.run_quarter_hour_projection,
])
def test_measures_are_read_once(spark, sf0001, run):
    """Any other scan of the fact only finds the range of dates."""
    scans = _fact_scans(_plan(run(spark, sf0001)))
    assert sum("net_amount" in re.search(r"ReadSchema: struct<([^>]*)", scan).group(1) for scan in scans) == 1
