"""Optional filters of the reports: what they keep, and how totals follow."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import forecast


def rows(df):
    return sorted(map(repr, df.collect()))


def test_projection_of_one_pod_gets_the_whole_forecast(spark, sf001):
    whole = forecast.run_quarter_hour_projection(spark, sf001)
    pod = whole.filter("pod is not null").first().pod
    own = forecast.run_quarter_hour_projection(spark, sf001, pods=pod)
    key = ["site_id", "business_date", "pod", "qtr_hr"]
    assert rows(own.select(*key, "product_sales")) == rows(whole.filter(F.col("pod") == pod).select(*key, "product_sales"))
    both = own.groupBy("pod").agg(F.sum("projected_product_sales").alias("own")).join(
        whole.groupBy("pod").agg(F.sum("projected_product_sales").alias("shared")), "pod").first()
    assert both.own >= both.shared > 0
