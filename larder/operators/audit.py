"""Data-quality audits of the sales fact and the stock and mix histories.

Each audit runs over whole tables and returns findings per site and day (or finer),
so a data team can see where the feed repeats, overlaps or drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import slices
from larder.functions.columns import local_time, null_or_empty, null_or_zero
from larder.plans.common import ALL, Scope, conform, distinct_ids, union_all
from larder.sources.tables import Tables

FACT_DUPLICATE_AUDIT_COLUMNS = (
    "site_id long, calendar_date date, rows long, duplicated_keys long, duplicate_rows long, excess_rows long"
)


def fact_duplicate_audit(fact: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Per site and day, terminal rows that repeat a (timestamp, terminal) pair.

    Every row counts, re-sent copies included. The first aggregate is per
    (site, day, timestamp, terminal), then per site-day; both are partial
    aggregations, so no group is ever gathered whole.
    """
    rows = scope.apply(fact.filter(slices.terminal()), "site_id", "calendar_date")
    per_key = rows.groupBy("site_id", "calendar_date", "date_time", "pos_id").agg(F.count("*").alias("n"))
    out = per_key.groupBy("site_id", "calendar_date").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 1).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_rows"),
    ).withColumn("excess_rows", F.col("duplicate_rows") - F.col("duplicated_keys"))
    return conform(out, FACT_DUPLICATE_AUDIT_COLUMNS)


FACT_DEDUP_MAX_COLUMNS = (
    "site_id long, calendar_date date, pos_id long, pod string, date_time timestamp_ntz, "
    "transaction_count int, net_amount decimal(18,4), tax_amount decimal(18,4)"
)


def fact_dedup_max(fact: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Collapse overlapping terminal rows to one per site, date, terminal, pod and
    timestamp, taking the maximum of each measure separately."""
    rows = scope.apply(fact.filter(slices.terminal()), "site_id", "calendar_date")
    out = rows.groupBy("site_id", "calendar_date", "pos_id", "pod", "date_time").agg(
        F.max("transaction_count").alias("transaction_count"),
        F.max("net_amount").alias("net_amount"),
        F.max("tax_amount").alias("tax_amount"),
    )
    return conform(out, FACT_DEDUP_MAX_COLUMNS)


QUARTER_HOUR_INFLATION_COLUMNS = (
    "site_id long, pod string, pos_id long, bucket_start timestamp_ntz, rows long, transactions long, "
    "net_amount decimal(38,4), status string, inflation long"
)


def quarter_hour_bucket(ts: str = "date_time") -> F.Column:
    """Timestamp floored to its quarter hour."""
    return F.window(ts, "15 minutes").start


def quarter_hour_inflation(fact: DataFrame, scope: Scope = ALL, pod: str | None = None) -> DataFrame:
    """Quarter-hour buckets per terminal holding more than one row, and how many
    transactions the repeats add over the bucket's largest row."""
    rows = scope.apply(fact.filter(slices.terminal()), "site_id", "calendar_date")
    if pod is not None:
        rows = rows.filter(F.col("pod") == pod)
    out = rows.groupBy("site_id", "pod", "pos_id", quarter_hour_bucket().alias("bucket_start")).agg(
        F.count("*").alias("rows"),
        F.sum("transaction_count").alias("transactions"),
        F.sum("net_amount").alias("net_amount"),
        F.max("transaction_count").alias("_max_tx"),
    )
    out = out.withColumn("status", F.when(F.col("rows") > 1, "DUPLICATE").otherwise("OK")).withColumn(
        "inflation", F.col("transactions") - F.col("_max_tx"))
    return conform(out, QUARTER_HOUR_INFLATION_COLUMNS)


LOCAL_DATE_DRIFT_COLUMNS = (
    "site_id long, calendar_date date, local_date date, rows long, net_amount decimal(38,4)"
)


def local_date_drift(fact: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Site rollup rows whose stored calendar date is not the local date of their timestamp."""
    rows = scope.apply(fact.filter(slices.site_rollup()), "site_id", "calendar_date")
    rows = distinct_ids(rows.select("id", "site_id", "calendar_date", "date_time", "net_amount"))
    rows = rows.withColumn("local_date", F.to_date(local_time("date_time")))
    out = rows.filter(F.col("local_date") != F.col("calendar_date")).groupBy(
        "site_id", "calendar_date", "local_date").agg(
        F.count("*").alias("rows"), F.sum("net_amount").alias("net_amount"))
    return conform(out, LOCAL_DATE_DRIFT_COLUMNS)


RECONCILE_TOTALS_COLUMNS = (
    "site_id long, calendar_date date, expected_net decimal(38,4), actual_net decimal(38,4), "
    "net_diff decimal(38,4), expected_tx long, actual_tx long, tx_diff long, status string"
)


def reconcile_totals(fact: DataFrame, scope: Scope = ALL, tolerance: float = 0.01) -> DataFrame:
    """Site-day totals of the site rollup rows (expected) against the sums of the
    terminal rows (actual). PASS within ``tolerance`` on net and exact on
    transactions; MISSING when one side has no rows; else FAIL. Both sides come from
    one read of the fact."""
    sides = {"expected": slices.site_rollup(), "actual": slices.terminal()}
    rows = scope.apply(fact.filter(sides["expected"] | sides["actual"]), "site_id", "calendar_date")
    rows = distinct_ids(rows.select("id", "site_id", "calendar_date", "net_amount", "transaction_count",
                                    *[F.coalesce(chosen, F.lit(False)).alias(f"_{side}") for side, chosen in sides.items()]))
    j = rows.groupBy("site_id", "calendar_date").agg(
        *[F.sum(F.when(F.col(f"_{side}"), F.col("net_amount"))).alias(f"{side}_net") for side in sides],
        *[F.sum(F.when(F.col(f"_{side}"), F.col("transaction_count"))).alias(f"{side}_tx") for side in sides])
    j = j.withColumn("net_diff", F.col("actual_net") - F.col("expected_net")).withColumn(
        "tx_diff", F.col("actual_tx") - F.col("expected_tx"))
    status = (
        F.when(F.col("expected_net").isNull() | F.col("actual_net").isNull(), "MISSING")
        .when((F.abs(F.col("net_diff")) < F.lit(tolerance)) & (F.col("tx_diff") == 0), "PASS")
        .otherwise("FAIL")
    )
    return conform(j.withColumn("status", status), RECONCILE_TOTALS_COLUMNS)


FACT_SLICE_CENSUS_COLUMNS = (
    "site_id long, pos_id long, pod string, product_sale_type_id long, rows long, tax decimal(38,4), "
    "net decimal(38,4), gross decimal(38,4), excluded_product long, excluded_tender long, "
    "excluded_operation long"
)


def fact_slice_census(fact: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Per site, terminal, pod and sale type: what the terminal slice holds and how
    many rows the product, tender and operation filters leave out."""
    rows = fact.filter(~null_or_zero("pos_id") & ~null_or_empty("pod"))
    others = ("product_id", "tender_type_id", "operation_id", "operation_kind_id", "cash_drawer_id", "sale_type_id")
    rows = distinct_ids(scope.apply(rows, "site_id", "calendar_date").select(
        "id", "site_id", "pos_id", "pod", "product_sale_type_id", "date_period_dim_id", "tax_amount", "net_amount", *others))
    in_slice = F.col("date_period_dim_id") == 15
    for c in others:
        in_slice = in_slice & F.col(c).isNull()
    out = rows.groupBy("site_id", "pos_id", "pod", "product_sale_type_id").agg(
        F.count_if(in_slice).alias("rows"),
        F.sum(F.when(in_slice, F.col("tax_amount"))).alias("tax"),
        F.sum(F.when(in_slice, F.col("net_amount"))).alias("net"),
        F.sum(F.when(in_slice, F.col("net_amount") + F.coalesce(F.col("tax_amount"), F.lit(0)))).alias("gross"),
        F.count_if(F.col("product_id").isNotNull()).alias("excluded_product"),
        F.count_if(F.col("tender_type_id").isNotNull()).alias("excluded_tender"),
        F.count_if(F.col("operation_id").isNotNull()).alias("excluded_operation"),
    )
    return conform(out, FACT_SLICE_CENSUS_COLUMNS)


DATA_COVERAGE_COLUMNS = (
    "source string, site_id long, first_date date, last_date date, days long, items long, rows long, "
    "amount decimal(38,4)"
)


def _coverage(df: DataFrame, source: str, date_col: str, item_col: str | None, amount_col: str) -> DataFrame:
    items = F.count_distinct(item_col) if item_col else F.lit(0).cast("long")
    return df.groupBy("site_id").agg(
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
        F.count_distinct(date_col).alias("days"), items.alias("items"),
        F.count("*").alias("rows"), F.sum(amount_col).cast("decimal(38,4)").alias("amount"),
    ).withColumn("source", F.lit(source))


def data_coverage(balance: DataFrame, mix: DataFrame, fact: DataFrame) -> DataFrame:
    """Per source table and site: first and last date, distinct days and items, rows and amount."""
    out = union_all([
        _coverage(balance, "stock_balance", "business_date", "item_id", "theo_consumed_qty"),
        _coverage(mix, "product_mix", "calendar_date", "product_id", "total_net_amt"),
        _coverage(fact, "sales_fact", "calendar_date", None, "net_amount"),
    ])
    return conform(out, DATA_COVERAGE_COLUMNS)


def run_fact_duplicate_audit(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    return fact_duplicate_audit(Tables(spark, base).sales_fact, scope)


def run_fact_dedup_max(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    return fact_dedup_max(Tables(spark, base).sales_fact, scope)


def run_quarter_hour_inflation(spark: SparkSession, base: str, scope: Scope = ALL, pod: str | None = None) -> DataFrame:
    return quarter_hour_inflation(Tables(spark, base).sales_fact, scope, pod)


def run_local_date_drift(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    return local_date_drift(Tables(spark, base).sales_fact, scope)


def run_reconcile_totals(spark: SparkSession, base: str, scope: Scope = ALL, tolerance: float = 0.01) -> DataFrame:
    return reconcile_totals(Tables(spark, base).sales_fact, scope, tolerance)


def run_fact_slice_census(spark: SparkSession, base: str, scope: Scope = ALL) -> DataFrame:
    return fact_slice_census(Tables(spark, base).sales_fact, scope)


def run_data_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return data_coverage(t.stock_balance, t.product_mix, t.sales_fact)


DUPLICATE_KEY_GROUPS_COLUMNS = (
    "drawer_id long, tender_type_id long, duplicate_count long, keep_id long, all_ids string"
)

TENDER_RECORD_KEY = ("drawer_id", "tender_type_id")


def duplicate_key_groups(drawer_tender: DataFrame) -> DataFrame:
    """Each (drawer, tender type) held by more than one drawer tender record: how
    many, the lowest id (the one to keep) and every id ascending, comma-separated.

    Counts are taken first with a partial aggregation; ids are gathered only for the
    keys that repeat, and a key is one drawer session's tender, so its list is short.
    """
    keys = list(TENDER_RECORD_KEY)
    rows = drawer_tender.filter(F.col("drawer_id").isNotNull() & F.col("tender_type_id").isNotNull())
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    out = rows.join(repeated.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        F.count("*").alias("duplicate_count"),
        F.min("drawer_tender_id").alias("keep_id"),
        F.array_join(F.sort_array(F.collect_list("drawer_tender_id")).cast("array<string>"), ",").alias("all_ids"),
    )
    return conform(out, DUPLICATE_KEY_GROUPS_COLUMNS)


DEDUP_KEEP_FIRST_COLUMNS = "drawer_tender_id long, drawer_id long, tender_type_id long, keep boolean"


def dedup_keep_first(drawer_tender: DataFrame) -> DataFrame:
    """Mark the lowest drawer_tender_id of each (drawer, tender type) as kept and the
    rest as not; records missing either key are always kept. Idempotent: applied to
    its own kept rows it keeps them all.

    The lowest id per key is a partial aggregate joined back on the key, so a key
    with very many records is combined map-side and split by adaptive skew handling
    rather than sorted whole in one task.
    """
    keys = list(TENDER_RECORD_KEY)
    firsts = drawer_tender.groupBy(*keys).agg(F.min("drawer_tender_id").alias("_first"))
    rows = drawer_tender.select("drawer_tender_id", *keys).join(firsts, keys, "left")
    keep = (F.col("drawer_id").isNull() | F.col("tender_type_id").isNull()
            | (F.col("drawer_tender_id") == F.col("_first")))
    return conform(rows.withColumn("keep", keep), DEDUP_KEEP_FIRST_COLUMNS)


def run_duplicate_key_groups(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_key_groups(Tables(spark, base).drawer_tender)


def run_dedup_keep_first(spark: SparkSession, base: str) -> DataFrame:
    return dedup_keep_first(Tables(spark, base).drawer_tender)
