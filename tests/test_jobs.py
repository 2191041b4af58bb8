"""Table-maintaining jobs: the daily sales summary upsert and the stock balance rebuild."""

import datetime as dt
import tempfile

import pytest

from larder.jobs import daily_sales
from larder.operators import reference_sql
from larder.sources.tables import Tables

KEY = ["site_id", "calendar_date", "pod"]


def _dir():
    return tempfile.mkdtemp(prefix="jobs-")


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_upsert_matches_whole_feed(spark, oracle, same_rows, request, base):
    path = request.getfixturevalue(base)
    got = daily_sales.run_daily_sales_upsert(spark, path, _dir(), batches=3)
    same_rows(got, oracle(path, reference_sql("daily_sales_upsert", "larder.jobs")), KEY)


def test_upsert_is_independent_of_batch_split_and_reruns(spark, odd):
    feed = Tables(spark, odd).sales_fact
    one = daily_sales.daily_sales_upsert(feed, _dir(), batches=1).orderBy(*KEY).collect()
    table_dir = _dir()
    five = daily_sales.daily_sales_upsert(feed, table_dir, batches=5).orderBy(*KEY).collect()
    assert one == five
    summary = daily_sales.DailySalesSummary(spark, table_dir)
    ends = daily_sales.batch_ends(feed, 5)
    # Rerun the third batch as if it had been stopped before it committed.
    summary.merge_batch(feed, ends[2], after=ends[1])
    assert summary.table().orderBy(*KEY).collect() == five
    # A restart resumes after the last merged point and merges nothing new.
    assert summary.last_merged() == ends[-1]
    again = daily_sales.daily_sales_upsert(feed, table_dir, batches=5).orderBy(*KEY).collect()
    assert again == five


def test_upsert_counts_a_late_resend_once(spark):
    # Made-up feed: a terminal row, then the same id re-sent in a later batch and a late new row.
    cols = ("id long, site_id long, period_id long, fact_type_id long, date_period_dim_id long, calendar_date date, "
            "date_time timestamp_ntz, pos_id long, pod string, product_sale_type_id long, product_id long, "
            "tender_type_id long, operation_id long, operation_kind_id long, cash_drawer_id long, sale_type_id long, "
            "net_amount decimal(18,4), tax_amount decimal(18,4), quantity decimal(18,4), transaction_count int, "
            "loaded_at timestamp_ntz")
    d = dt.date(2025, 3, 1)
    t = dt.datetime(2025, 3, 1, 1, 0)

    def row(i, net, loaded):
        return (i, 7, None, 1, 15, d, t, 2, "FC", 1, None, None, None, None, None, None, net, None, None, 3, loaded)
    from decimal import Decimal
    feed = spark.createDataFrame([
        row(1, Decimal("10"), dt.datetime(2025, 3, 1, 2)),
        row(1, Decimal("10"), dt.datetime(2025, 3, 1, 2)),
        row(2, Decimal("5"), dt.datetime(2025, 3, 9, 2)),
    ], cols)
    table_dir = _dir()
    summary = daily_sales.DailySalesSummary(spark, table_dir)
    summary.merge_batch(feed, dt.datetime(2025, 3, 2))
    first = summary.table().collect()
    assert [(r.net_amount, r.transaction_count, r.row_count) for r in first] == [(Decimal("10.0000"), 3, 1)]
    summary.merge_batch(feed, dt.datetime(2025, 3, 10))
    second = summary.table().collect()
    assert [(r.net_amount, r.transaction_count, r.row_count) for r in second] == [(Decimal("15.0000"), 6, 2)]
