"""A scoped report equals the whole report filtered afterwards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators import forecast, trends
from larder.plans.common import Scope

START, END = dt.date(2025, 10, 15), dt.date(2025, 11, 10)


@pytest.mark.parametrize("run, date", [
    (trends.run_pod_mix_shift, "month"),
    (forecast.run_quarter_hour_projection, "business_date"), (forecast.run_forecast_accuracy, "forecast_date"),
])
def test_dates_do_not_change_values(spark, sf001, run, date):
    whole = run(spark, sf001)
    site = whole.first().site_id
    want = whole.filter((F.col("site_id") == site) & F.col(date).between(START, END))
    got = run(spark, sf001, Scope([site], START, END))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_last_days_of_demand_keep_their_predictions(spark, sf001):
    whole = forecast.run_ingredient_demand_forecast(spark, sf001)
    last = whole.agg(F.max("business_date")).first()[0]
    got = forecast.run_ingredient_demand_forecast(spark, sf001, Scope(None, last - dt.timedelta(2), last))
    want = whole.filter(F.col("business_date") >= F.lit(last - dt.timedelta(2)))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) and not got.filter("predicted_portions > 0").isEmpty()
