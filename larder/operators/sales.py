"""Sales reports over the multi-grain sales fact: year over year by pod and day part,
hourly grids, the daily pod grid and the list of active pods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import config
from larder.functions import slices
from larder.functions.columns import local_time, pod_sort, site_display_name
from larder.plans.common import ALL, Scope, bounded, conform, distinct_ids
from larder.plans.yoy import align_prior_year, check_view, four_levels, read_range, report_bounds, shares_and_growth
from larder.sources.tables import Tables

SALES_BY_POD_COLUMNS = (
    "calendar_date date, site_id long, site_name string, pod string, value decimal(38,4), "
    "percent_total double, percent_inc double, sort_order int"
)


def _daily(rows: DataFrame, dim_expr, dim: str) -> DataFrame:
    """Drop re-sent ids, and sum net and transactions per site, date and dimension."""
    rows = distinct_ids(rows.select("id", "site_id", "calendar_date", "date_time", "pod",
                                    "net_amount", "transaction_count"))
    return rows.groupBy("site_id", "calendar_date", dim_expr.alias(dim)).agg(
        F.sum("net_amount").alias("net"), F.sum("transaction_count").cast("long").alias("tx"))


def _with_site_names(levels: DataFrame, site: DataFrame) -> DataFrame:
    names = site.select("site_id", site_display_name().alias("_name"))
    return levels.join(names, "site_id", "left").withColumn(
        "site_name", F.when(F.col("level") >= 2, F.lit("Grand Totals")).otherwise(F.col("_name")))


def sales_by_pod(fact: DataFrame, site: DataFrame, view: str = "D", scope: Scope = ALL,
                 predicate: Column | None = None) -> DataFrame:
    """Year-over-year sales per site, day and pod, with site-day, pod and grand totals.

    Terminal slice, re-sent ids counted once. ``view`` is D (net dollars), G (guests,
    i.e. transactions) or A (average check). Levels: site-date-pod, site-date (pod
    'Total'), pod over all sites and dates and the overall total (site 0, date NULL,
    'Grand Totals'). Shares are of the site-day, or of the overall total for grand
    rows; growth compares with 364 days earlier.
    """
    view = check_view(view)
    rows = read_range(scope).apply(fact.filter(slices.terminal() if predicate is None else predicate), "site_id", "calendar_date")
    aligned = align_prior_year(_daily(rows, F.col("pod"), "pod"), ["site_id", "calendar_date", "pod"], report_bounds(rows, scope))
    out = shares_and_growth(four_levels(aligned, "pod"), view, "pod", "Total")
    out = _with_site_names(out, site).withColumn(
        "sort_order", pod_sort("pod") - F.when(F.col("level") >= 2, config.GRAND_SORT_OFFSET).otherwise(0))
    return conform(out, SALES_BY_POD_COLUMNS)


SALES_BY_DAYPART_COLUMNS = (
    "calendar_date date, site_id long, site_name string, day_part string, value decimal(38,4), "
    "percent_total double, percent_inc double, sort_order int"
)


def day_part_of(local_hour) -> F.Column:
    expr = None
    for lo, hi, label, _ in config.DAY_PARTS:
        cond = local_hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _day_part_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(label, w) for _, _, label, w in config.DAY_PARTS], "day_part string, weight int")


def sales_by_daypart(fact: DataFrame, site: DataFrame, view: str = "D", scope: Scope = ALL,
                     predicate: Column | None = None) -> DataFrame:
    """Year-over-year sales per site, day and local day part, always four parts per site-day.

    As :func:`sales_by_pod` with the local day part (hour of the timestamp in the
    sites' time zone, daylight saving included) in place of the pod. Every site-date
    with any current or prior-year row gets all four parts, zero-filled.
    """
    view = check_view(view)
    part = day_part_of(F.hour(local_time("date_time")))
    rows = read_range(scope).apply(fact.filter(slices.terminal() if predicate is None else predicate), "site_id", "calendar_date")
    keys = ["site_id", "calendar_date", "day_part"]
    aligned = align_prior_year(_daily(rows, part, "day_part"), keys, report_bounds(rows, scope))
    parts = _day_part_table(fact.sparkSession)
    # Every row stands for all four parts of its site-day and has values for its own only.
    every = F.explode(F.array(*[F.lit(label) for _, _, label, _ in config.DAY_PARTS]))
    filled = aligned.withColumnRenamed("day_part", "_own").withColumn("day_part", every).select(
        *keys, *[F.when(F.col("_own") == F.col("day_part"), F.col(c)).alias(c) for c in ("cy_net", "cy_tx", "py_net", "py_tx")])
    out = shares_and_growth(four_levels(filled, "day_part"), view, "day_part", config.DAY_PART_TOTAL)
    out = _with_site_names(out, site).join(bounded(parts), "day_part", "left")
    out = out.withColumn(
        "sort_order",
        F.coalesce(F.col("weight"), F.lit(0)) - F.when(F.col("level") >= 2, config.GRAND_SORT_OFFSET).otherwise(0))
    return conform(out, SALES_BY_DAYPART_COLUMNS)


def run_sales_by_pod(spark: SparkSession, base: str, view: str = "D", scope: Scope = ALL) -> DataFrame:
    t = Tables(spark, base)
    return sales_by_pod(t.sales_fact, t.site, view, scope)


def run_sales_by_daypart(spark: SparkSession, base: str, view: str = "D", scope: Scope = ALL) -> DataFrame:
    t = Tables(spark, base)
    return sales_by_daypart(t.sales_fact, t.site, view, scope)
