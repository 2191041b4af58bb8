"""Quality, trend and forecast reports: DuckDB statements where the result is exact,
brute-force checks for the approximate sketches."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.functions import slices
from larder.operators import audit, forecast, trends


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_keep_first_is_idempotent(spark, request, base):
    from larder.sources.tables import Tables
    dt = Tables(spark, request.getfixturevalue(base)).drawer_tender
    kept = audit.dedup_keep_first(dt).filter("keep").select("drawer_tender_id")
    again = audit.dedup_keep_first(dt.join(kept, "drawer_tender_id", "left_semi"))
    assert again.filter(~F.col("keep")).count() == 0


def test_keep_first_on_made_up_rows(spark):
    # Made-up drawer tender records: a repeated key, a unique key and a NULL key.
    df = spark.createDataFrame(
        [(5, 1, 10), (3, 1, 10), (9, 1, 10), (4, 2, 10), (7, None, 10), (8, None, 10)],
        "drawer_tender_id long, drawer_id long, tender_type_id long")
    got = {r[0]: r[1] for r in audit.dedup_keep_first(df).select("drawer_tender_id", "keep").collect()}
    assert got == {3: True, 5: False, 9: False, 4: True, 7: True, 8: True}
    groups = audit.duplicate_key_groups(df).collect()
    assert [(g.drawer_id, g.duplicate_count, g.keep_id, g.all_ids) for g in groups] == [(1, 3, 3, "3,5,9")]


def _exact_quantile_bounds(values, q, slack=0.01):
    s = sorted(values)
    n = len(s)

    def at(rank):
        i = min(max(int(rank * n + 0.999999) - 1, 0), n - 1)
        return s[i]
    return at(max(q - slack, 0.0)), at(min(q + slack, 1.0))


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_check_size_quantiles_within_rank_error(spark, request, base):
    path = request.getfixturevalue(base)
    got = trends.run_check_size_quantiles(spark, path).toPandas()
    from larder.sources.tables import Tables
    rows = Tables(spark, path).sales_fact.filter(slices.terminal() & (F.col("transaction_count") > 0)).select(
        "id", "site_id", "pod", "net_amount", "transaction_count").dropDuplicates(["id"]).toPandas()
    rows["check"] = rows["net_amount"].astype(float) / rows["transaction_count"]
    exact = rows.groupby(["site_id", "pod"])["check"].apply(list)
    assert len(got) == len(exact)
    for r in got.itertuples():
        values = exact[(r.site_id, r.pod)]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = _exact_quantile_bounds(values, q)
            assert lo - 1e-9 <= v <= hi + 1e-9, (r.site_id, r.pod, q, v, lo, hi)


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_distinct_products_within_five_percent(spark, oracle, request, base):
    path = request.getfixturevalue(base)
    got = trends.run_distinct_products_monthly(spark, path).toPandas()
    exact = oracle(path, """
        SELECT site_id, CAST(date_trunc('month', calendar_date) AS DATE) AS month,
               count(DISTINCT product_id) AS products, count(DISTINCT id) AS rows
        FROM sales_fact WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY ALL""")
    exact["month"] = pd.to_datetime(exact["month"]).dt.date
    got["month"] = pd.to_datetime(got["month"]).dt.date
    m = got.merge(exact, on=["site_id", "month"], suffixes=("", "_exact"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["rows"] == m["rows_exact"]).all()
    assert ((m["products"] - m["products_exact"]).abs() <= 0.05 * m["products_exact"]).all()
