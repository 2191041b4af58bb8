import pytest

from larder.operators import reference_sql, sales


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_sales_by_pod_matches_sql(spark, oracle, same_rows, base, request):
    path = request.getfixturevalue(base)
    got = sales.run_sales_by_pod(spark, path, "D")
    same_rows(got, oracle(path, reference_sql("sales_by_pod")), ["calendar_date", "site_id", "pod"])


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_sales_by_daypart_matches_sql(spark, oracle, same_rows, base, request):
    path = request.getfixturevalue(base)
    got = sales.run_sales_by_daypart(spark, path, "D")
    same_rows(got, oracle(path, reference_sql("sales_by_daypart")), ["calendar_date", "site_id", "day_part"])


@pytest.mark.parametrize("view", ["G", "A"])
def test_sales_by_pod_other_views_keep_the_grid(spark, sf0001, view):
    d = sales.run_sales_by_pod(spark, sf0001, "D").select("calendar_date", "site_id", "pod")
    other = sales.run_sales_by_pod(spark, sf0001, view).select("calendar_date", "site_id", "pod")
    assert sorted(d.collect(), key=repr) == sorted(other.collect(), key=repr)
