"""Sales forecasts: spreading the hourly forecast over quarter hours, and checking
stored forecasts against actual product sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.functions import slices
from larder.plans.common import ALL, Scope, conform, distinct_ids, ensure_checkpoint_dir, floor_minutes, listed
from larder.plans.facts import business_date, product_slice
from larder.sources.tables import Tables

SLOTS_PER_DAY = 96
DAY_START_HOUR = 4

QUARTER_HOUR_PROJECTION_COLUMNS = (
    "site_id long, business_date date, pod string, qtr_hr string, product_sales decimal(38,4), "
    "projected_product_sales decimal(38,2)"
)


def slot_sales(fact: DataFrame, site: DataFrame, menu_item: DataFrame) -> DataFrame:
    """Product sales per site, pod (as stored, NULL kept) and quarter-hour bucket
    (UTC as stored), with the business day and the sum of the site-hour over all pods."""
    rows = product_slice(fact, site, menu_item, ["date_time", "pod", "net_amount"])
    rows = rows.withColumn("date_time", floor_minutes("date_time", 15))
    slots = rows.groupBy("site_id", "pod", "date_time").agg(F.sum("net_amount").alias("product_sales"))
    hour = floor_minutes("date_time", 60)
    return slots.select(
        "*", hour.alias("hour_start"), business_date("date_time", DAY_START_HOUR).alias("business_date"),
        F.sum("product_sales").over(Window.partitionBy("site_id", hour)).alias("hour_sales"))


def quarter_hour_projection(fact: DataFrame, sales_forecast: DataFrame, menu_item: DataFrame,
                            site: DataFrame, pods: Sequence[str] | None = None) -> DataFrame:
    """Per site, business day (04:00 to 04:00) and pod with product sales: all 96
    quarter-hour slots, labelled by slot end 'HH:MM', with the slot's product sales
    and the hour's forecast spread pro rata: forecast / hour sales x slot sales,
    rounded to cents; 0 when the hour has no sales or no forecast.

    Only slots with sales meet the forecast (a join on site and hour). Each day of a pod
    then gathers its slots, at most 96, and is spread over all of them. ``pods`` keeps
    only some pods before the hour's sales are added up.
    """
    slots = slot_sales(fact if pods is None else fact.filter(F.col("pod").isin(*pods)), site, menu_item)
    fc = sales_forecast.select("site_id", F.col("start_date_time").alias("hour_start"),
                               F.col("projected_sales_excl_tax").alias("forecast"))
    share = (F.col("forecast").cast("double") / F.col("hour_sales").cast("double")
             * F.col("product_sales").cast("double"))
    projected = F.when((F.coalesce(F.col("hour_sales"), F.lit(0)) == 0) | F.col("forecast").isNull(), F.lit(0.0)) \
        .otherwise(F.round(share, 2))
    filled = slots.join(fc, ["site_id", "hour_start"], "left").select(
        "site_id", "business_date", "pod", "date_time", "product_sales", projected.alias("projected"))
    minute = F.hour("date_time") * 60 + F.minute("date_time")
    slot = F.floor(F.pmod(minute - DAY_START_HOUR * 60, F.lit(1440)) / 15).cast("int")
    days = filled.groupBy("site_id", "business_date", "pod").agg(
        F.map_from_entries(F.collect_list(F.struct(slot, F.struct("product_sales", "projected")))).alias("sold"))
    cells = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot"))
    own = F.try_element_at("sold", F.col("slot"))
    end = F.pmod((F.col("slot") + 1) * 15 + DAY_START_HOUR * 60, F.lit(1440))
    out = cells.select(
        "site_id", "business_date", "pod",
        F.format_string("%02d:%02d", F.floor(end / 60), end % 60).alias("qtr_hr"),
        F.coalesce(own["product_sales"], F.lit(0)).alias("product_sales"),
        F.coalesce(own["projected"], F.lit(0.0)).alias("projected_product_sales"),
    )
    return conform(out, QUARTER_HOUR_PROJECTION_COLUMNS)


def run_quarter_hour_projection(spark: SparkSession, base: str, scope: Scope = ALL, pods: Sequence[str] | str | None = None,
                                cafe: bool | None = None) -> DataFrame:
    """Business days start at 04:00, so dates filter the result and not the stored dates.

    ``pods`` and ``cafe`` (only café products, or only others) also narrow the hour's sales
    that the forecast is spread over."""
    t = Tables(spark, base, Scope(scope.sites))
    menu = t.menu_item if cafe is None else t.menu_item.filter(F.col("is_cafe") == F.lit(cafe).cast("boolean"))
    return scope.apply(quarter_hour_projection(t.sales_fact, t.sales_forecast, menu, t.site, listed(pods)), date_col="business_date")


FORECAST_ACCURACY_COLUMNS = (
    "site_id long, forecast_date date, hours long, forecast decimal(38,4), actual decimal(38,4), "
    "abs_error decimal(38,4), ape double"
)


def forecast_accuracy(sales_forecast: DataFrame, fact: DataFrame, menu_item: DataFrame, site: DataFrame) -> DataFrame:
    """Per site and day, stored hourly forecasts (non-null) against actual product
    sales of the same UTC hour (0 if none): hours, sums, absolute error and the
    absolute percentage error of the day (NULL when actual is 0)."""
    rows = product_slice(fact, site, menu_item, ["date_time", "net_amount"])
    actual = rows.groupBy("site_id", floor_minutes("date_time", 60).alias("start_date_time")).agg(
        F.sum("net_amount").alias("actual"))
    fc = sales_forecast.filter(F.col("projected_sales_excl_tax").isNotNull()).select(
        "site_id", "start_date_time", F.col("projected_sales_excl_tax").alias("forecast"))
    hours = fc.join(actual, ["site_id", "start_date_time"], "left").withColumn(
        "actual", F.coalesce(F.col("actual"), F.lit(0)))
    out = hours.groupBy("site_id", F.to_date("start_date_time").alias("forecast_date")).agg(
        F.count("*").alias("hours"), F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_error"))
    ape = F.lit(100.0) * F.col("abs_error").cast("double") / F.col("actual").cast("double")
    out = out.withColumn("ape", F.when(F.col("actual") != 0, ape))
    return conform(out, FORECAST_ACCURACY_COLUMNS)


def run_forecast_accuracy(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    """Forecasts and sales meet by UTC hour, so dates filter the result and not the stored local dates."""
    t = Tables(spark, base, Scope(scope.sites))
    return scope.apply(forecast_accuracy(t.sales_forecast, t.sales_fact, t.menu_item, t.site), date_col="forecast_date")


# ---------------------------------------------------------------- hourly sales model

HOLDOUT_DAYS = 28
LAG_WEEKS = (1, 2, 3, 4)
HOURLY_SALES_FORECAST_COLUMNS = (
    "site_id long, hour_start timestamp_ntz, predicted_sales double, actual_sales decimal(38,4)"
)


def hourly_site_sales(fact: DataFrame) -> DataFrame:
    """Label table: site rollup net per site and UTC hour, re-sent ids counted once."""
    rows = distinct_ids(fact.filter(slices.site_rollup()).select("id", "site_id", "date_time", "net_amount"))
    return rows.groupBy("site_id", floor_minutes("date_time", 60).alias("hour_start")).agg(
        F.sum("net_amount").alias("sales"))


def weekly_lags(sales: DataFrame) -> DataFrame:
    """Each site-hour with the sales of the same hour 1..4 weeks earlier (0 if absent).

    Every label row is emitted once per lag, shifted forward, and one pivoting
    aggregation lines them up: one shuffle instead of a join per lag.
    """
    lag = F.explode(F.array(*[F.lit(w) for w in (0, *LAG_WEEKS)])).alias("lag")
    stacked = sales.select("site_id", "hour_start", F.col("sales").alias("y"), lag).withColumn(
        "hour_start", F.col("hour_start") + F.make_dt_interval(F.col("lag") * 7))
    aggs = [F.sum(F.when(F.col("lag") == 0, F.col("y"))).alias("sales"),
            F.count_if(F.col("lag") == 0).alias("_has_label")]
    aggs += [F.coalesce(F.sum(F.when(F.col("lag") == w, F.col("y"))), F.lit(0)).cast("double").alias(f"lag_{w}w")
             for w in LAG_WEEKS]
    return stacked.groupBy("site_id", "hour_start").agg(*aggs).filter(F.col("_has_label") > 0).drop("_has_label")


def hourly_sales_forecast_model(fact: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Predict each site's hourly sales over the last ``holdout_days`` calendar days
    of the data from a model fitted on the hours before them.

    Features: the same hour one to four weeks earlier and the site's mean for that
    weekday and hour over the training hours. A linear model (Spark ML, fitted
    distributedly) weighs them; it contains the same-hour-last-week forecast as a
    special case, and averaging several weeks damps the noise of any single one.
    Training rows start four weeks into each site's history so every lag is real.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    # All later steps read this small table (one row per site-hour), so the fact is
    # read once and lineage stops here.
    ensure_checkpoint_dir(fact.sparkSession)
    sales = hourly_site_sales(fact).checkpoint(eager=True)
    rows = weekly_lags(sales).withColumn("_day", F.to_date("hour_start"))
    bounds = rows.groupBy("site_id").agg(F.min("_day").alias("_first"))
    last_day = rows.agg(F.max("_day")).scalar()
    rows = rows.join(bounds, "site_id").withColumn("_train", F.col("_day") <= F.date_sub(last_day, holdout_days))
    slot = [F.dayofweek("hour_start").alias("_dow"), F.hour("hour_start").alias("_hour")]
    profile = rows.filter("_train").groupBy("site_id", *slot).agg(F.avg(F.col("sales").cast("double")).alias("profile"))
    rows = rows.select("*", *slot).join(profile, ["site_id", "_dow", "_hour"], "left").withColumn(
        "profile", F.coalesce(F.col("profile"), F.lit(0.0)))
    features = [f"lag_{w}w" for w in LAG_WEEKS] + ["profile"]
    rows = rows.withColumn("label", F.col("sales").cast("double"))
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    train = assembled.filter(F.col("_train") & (F.col("_day") >= F.date_add("_first", 7 * max(LAG_WEEKS))))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, loss="squaredError").fit(train)
    scored = model.transform(assembled.filter(~F.col("_train")))
    out = scored.select("site_id", "hour_start", F.coalesce(F.col("prediction"), F.lit(0.0)).alias("predicted_sales"),
                        F.col("sales").alias("actual_sales"))
    return conform(out, HOURLY_SALES_FORECAST_COLUMNS)


def run_hourly_sales_forecast_model(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    return hourly_sales_forecast_model(Tables(spark, base, scope).sales_fact)


# ---------------------------------------------------------------- ingredient demand

DEMAND_DAYS = 7
DEMAND_WEEKS = 8
INGREDIENT_DEMAND_FORECAST_COLUMNS = (
    "site_id long, item_id long, business_date date, predicted_portions double, actual_portions decimal(38,4)"
)


def ingredient_demand_forecast(balance: DataFrame, days: int = DEMAND_DAYS) -> DataFrame:
    """Predict each site's use of each ingredient over the last ``days`` days from the days before.

    The prediction is the median use on that weekday over the last ``DEMAND_WEEKS`` weeks,
    which one odd day does not move; without such a day it is the item's median day at the
    site, and 0 without any history."""
    keys = ["site_id", "item_id"]
    used = balance.groupBy(*keys, "business_date").agg(F.sum("theo_consumed_qty").alias("portions"))
    used = used.withColumn("weekday", F.dayofweek("business_date"))
    cut = F.date_sub(balance.agg(F.max("business_date")).scalar(), days)
    known = used.filter((F.col("business_date") <= cut) & (F.col("business_date") > F.date_sub(cut, 7 * DEMAND_WEEKS)))
    middle = F.median(F.col("portions").cast("double"))
    weekday = known.groupBy(*keys, "weekday").agg(middle.alias("on_weekday"))
    any_day = known.groupBy(*keys).agg(middle.alias("on_any_day"))
    out = used.filter(F.col("business_date") > cut).join(weekday, [*keys, "weekday"], "left").join(any_day, keys, "left")
    predicted = F.coalesce("on_weekday", "on_any_day", F.lit(0.0))
    return conform(out.select(*keys, "business_date", predicted.alias("predicted_portions"),
                              F.col("portions").alias("actual_portions")), INGREDIENT_DEMAND_FORECAST_COLUMNS)


def run_ingredient_demand_forecast(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    """Predictions always learn from the whole history; the scope picks the rows returned."""
    return scope.apply(ingredient_demand_forecast(Tables(spark, base).stock_balance), date_col="business_date")
