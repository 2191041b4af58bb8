"""Trend and distribution reports: check-size quantiles, distinct products sold,
pod mix shift year over year, and a weekly site scorecard.

Quantiles and distinct counts use Spark's mergeable sketches (percentile_approx,
approx_count_distinct), which aggregate partially on every task, so a site or pod
with a large share of the rows never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.functions import slices
from larder.functions.columns import percent_of, week_start_monday
from larder.plans.common import ALL, Scope, conform, distinct_ids
from larder.sources.tables import Tables

CHECK_SIZE_QUANTILES_COLUMNS = "site_id long, pod string, rows long, p50 double, p90 double"

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of approx_count_distinct.
DISTINCT_RSD = 0.01


def check_size_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of the average check (net / transactions) of
    terminal rows with transactions, per site and pod; ``rows`` is exact."""
    rows = fact.filter(slices.terminal() & (F.col("transaction_count") > 0))
    rows = distinct_ids(rows.select("id", "site_id", "pod", "net_amount", "transaction_count"))
    check = F.col("net_amount").cast("double") / F.col("transaction_count")
    out = rows.groupBy("site_id", "pod").agg(
        F.count("*").alias("rows"),
        F.percentile_approx(check, [0.5, 0.9], accuracy).alias("q"),
    ).select("site_id", "pod", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    return conform(out, CHECK_SIZE_QUANTILES_COLUMNS)


DISTINCT_PRODUCTS_MONTHLY_COLUMNS = "site_id long, month date, products long, rows long"


def distinct_products_monthly(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct products sold per site and month (rows with a product and
    quantity above 0), with the exact row count, re-sent ids counted once."""
    rows = fact.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    rows = distinct_ids(rows.select("id", "site_id", "calendar_date", "product_id"))
    out = rows.groupBy("site_id", F.trunc("calendar_date", "month").alias("month")).agg(
        F.approx_count_distinct("product_id", rsd).alias("products"), F.count("*").alias("rows"))
    return conform(out, DISTINCT_PRODUCTS_MONTHLY_COLUMNS)


POD_MIX_SHIFT_COLUMNS = (
    "site_id long, month date, pod string, net decimal(38,4), share double, prior_share double, shift double"
)


def pod_mix_shift(fact: DataFrame) -> DataFrame:
    """Per site, month and pod: terminal net, its share of the site-month, the share
    of the same pod twelve months earlier (NULL if absent) and the shift between them."""
    rows = distinct_ids(fact.filter(slices.terminal()).select("id", "site_id", "calendar_date", "pod", "net_amount"))
    per = rows.groupBy("site_id", F.trunc("calendar_date", "month").alias("month"), "pod").agg(
        F.sum("net_amount").alias("net"))
    # A site's month has one row for each pod.
    site_net = F.sum("net").over(Window.partitionBy("site_id", "month"))
    shares = per.withColumn("share", percent_of("net", site_net))
    # Each share also counts for the month a year later, so the fact is read once.
    later = F.explode(F.array(F.lit(0), F.lit(12))).alias("_later")
    both = shares.select("site_id", "month", "pod", "net", "share", later)
    now = F.col("_later") == 0
    out = both.groupBy("site_id", F.add_months("month", F.col("_later")).alias("month"), "pod").agg(
        F.max(F.when(now, F.col("net"))).alias("net"), F.max(F.when(now, F.col("share"))).alias("share"),
        F.max(F.when(~now, F.col("share"))).alias("prior_share"), F.count_if(now).alias("_current"),
    ).filter("_current > 0").withColumn("shift", F.col("share") - F.col("prior_share"))
    return conform(out, POD_MIX_SHIFT_COLUMNS)


SITE_WEEK_SCORECARD_COLUMNS = (
    "site_id long, week_start date, sales decimal(38,4), guests long, cash_variance decimal(38,4), "
    "waste_cost decimal(38,4), stock_var_dollar decimal(38,4)"
)


def site_week_scorecard(fact: DataFrame, op_period: DataFrame, balance: DataFrame) -> DataFrame:
    """Per site and Monday-start week: terminal sales and guests, cash variance,
    waste cost and stock variance in dollars. The four sources are stacked as
    (site, week, measures) rows and summed in one aggregation; parts a week lacks
    stay NULL."""
    measures = ("sales", "guests", "cash_variance", "waste_cost", "stock_var_dollar")

    def part(df: DataFrame, date_col: str, **values) -> DataFrame:
        # Products of two 4-place decimals keep 8 places until the week's sum is rounded.
        types = {m: "long" if m == "guests" else "decimal(38,8)" for m in measures}
        cols = [(values[m] if m in values else F.lit(None)).cast(types[m]).alias(m) for m in measures]
        return df.select("site_id", week_start_monday(date_col).alias("week_start"), *cols)

    sales = distinct_ids(fact.filter(slices.terminal()).select(
        "id", "site_id", "calendar_date", "net_amount", "transaction_count"))
    waste = balance.select("site_id", "business_date", F.explode("waste").alias("w"))
    counted = balance.filter(F.col("close_qty_is_actual") & F.col("actual_closed_qty").isNotNull())
    stacked = (
        part(sales, "calendar_date", sales=F.col("net_amount"), guests=F.col("transaction_count").cast("long"))
        .unionByName(part(op_period, "bus_date", cash_variance=F.col("total_variance")))
        .unionByName(part(waste, "business_date", waste_cost=F.col("w.waste_qty") * F.col("w.cost_per_unit")))
        .unionByName(part(counted, "business_date", stock_var_dollar=(
            F.col("actual_closed_qty") - F.col("theo_closed_qty")) * F.col("item_cost_at_close")))
    )
    out = stacked.groupBy("site_id", "week_start").agg(*[F.sum(m).alias(m) for m in measures])
    return conform(out, SITE_WEEK_SCORECARD_COLUMNS)


def run_check_size_quantiles(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    return check_size_quantiles(Tables(spark, base, scope).sales_fact)


def run_distinct_products_monthly(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    return distinct_products_monthly(Tables(spark, base, scope).sales_fact)


def run_pod_mix_shift(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    """Whole months are compared with those a year before, so dates filter the result only."""
    return scope.apply(pod_mix_shift(Tables(spark, base, Scope(scope.sites)).sales_fact), date_col="month")


def run_site_week_scorecard(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    t = Tables(spark, base, scope)
    return site_week_scorecard(t.sales_fact, t.op_period, t.stock_balance)
