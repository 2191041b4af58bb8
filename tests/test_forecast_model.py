"""The hourly sales model: covers every held-out site-hour and beats last week's sales."""

import pytest
from pyspark.sql import functions as F

from larder.operators import forecast
from larder.sources.tables import Tables


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_model_beats_same_hour_last_week(spark, request, base):
    path = request.getfixturevalue(base)
    pred = forecast.run_hourly_sales_forecast_model(spark, path)
    sales = forecast.hourly_site_sales(Tables(spark, path).sales_fact)
    last = sales.agg(F.max(F.to_date("hour_start"))).first()[0]
    held = sales.filter(F.to_date("hour_start") > F.date_sub(F.lit(last), forecast.HOLDOUT_DAYS))
    assert pred.count() == held.count()
    assert pred.join(held, ["site_id", "hour_start"], "left_anti").count() == 0
    assert pred.filter(F.col("predicted_sales").isNull()).count() == 0
    naive = sales.select("site_id", (F.col("hour_start") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"),
                         F.col("sales").alias("naive"))
    j = pred.join(naive, ["site_id", "hour_start"], "left").fillna(0, ["naive"])
    model_mae, naive_mae = j.agg(
        F.avg(F.abs(F.col("predicted_sales") - F.col("actual_sales"))),
        F.avg(F.abs(F.col("naive") - F.col("actual_sales")).cast("double"))).first()
    assert model_mae <= naive_mae


def test_ingredient_demand_beats_last_week(spark, sf001):
    """The mean error is at most that of taking the same weekday's use a week earlier."""
    balance = Tables(spark, sf001).stock_balance
    before = balance.groupBy("site_id", "item_id", F.date_add("business_date", 7).alias("business_date")).agg(
        F.sum("theo_consumed_qty").alias("last_week"))
    rows = forecast.ingredient_demand_forecast(balance)
    assert rows.filter("predicted_portions is null").isEmpty()
    error, naive = rows.join(before, ["site_id", "item_id", "business_date"], "left").agg(
        F.avg(F.abs(F.col("predicted_portions") - F.col("actual_portions"))),
        F.avg(F.abs(F.coalesce("last_week", F.lit(0)) - F.col("actual_portions")))).first()
    assert error <= naive
