"""Build daily stock balances from their sources: deliveries, transfers, sales, waste and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import nz
from larder.operators.mix import theoretical_consumption
from larder.operators.stock import roll_forward
from larder.operators.transfers import TRANSFER
from larder.plans.common import conform, fresh_dir, union_all
from larder.sources.tables import Tables

DELIVERY = 3
KEYS = ["site_id", "business_date", "item_id"]
STOCK_BALANCE_BUILD_COLUMNS = (
    "site_id long, business_date date, item_id long, opening decimal(38,6), delivered decimal(38,6), "
    "transferred decimal(38,6), wasted decimal(38,6), consumed decimal(38,6), theo_close decimal(38,6), "
    "counted decimal(38,6), start_is_theo boolean"
)


def _moved(movement: DataFrame, items: DataFrame) -> DataFrame:
    """Portions delivered to and transferred between sites; a transfer leaves its sender."""
    delivery = F.col("movement_type_id") == DELIVERY
    rows = movement.filter(delivery | ((F.col("movement_type_id") == TRANSFER) & F.col("is_approved")))
    to_site = F.struct(F.col("site_id").alias("site_id"), F.lit(1).alias("sign"))
    from_site = F.struct(F.col("from_site_id").alias("site_id"), F.lit(-1).alias("sign"))
    lines = rows.select(F.col("movement_date").alias("business_date"), delivery.alias("delivery"), F.explode("lines").alias("l"),
                        F.when(delivery, F.array(to_site)).otherwise(F.array(to_site, from_site)).alias("ends"))
    lines = lines.select("business_date", "delivery", F.col("l.physical_item_id").alias("default_physical_id"),
                         F.col("l.qty_total").alias("qty"), F.explode("ends").alias("e"))
    portions = (nz("qty") * F.col("e.sign") * F.col("portions_per_unit")).cast("decimal(28,6)")
    return lines.join(items, "default_physical_id").select(
        "e.site_id", "business_date", "item_id", F.when(F.col("delivery"), portions).alias("delivered"),
        F.when(~F.col("delivery"), portions).alias("transferred"))


def daily_flows(movement: DataFrame, stock_item: DataFrame, mix: DataFrame, menu_item: DataFrame, balance: DataFrame,
                site: DataFrame) -> DataFrame:
    """One row per site, date and item with a movement line, consumption, waste or a count, in portions."""
    items = stock_item.filter("portions_per_unit is not null").select("item_id", "default_physical_id", "portions_per_unit")
    consumed = theoretical_consumption(mix, menu_item, stock_item.filter("portions_per_unit is not null")).filter(
        "portions is not null").select(
        "site_id", F.col("calendar_date").alias("business_date"), "item_id", F.col("portions").cast("decimal(28,6)").alias("consumed"))
    waste = F.aggregate("waste", F.lit(0).cast("decimal(18,4)"), lambda a, w: (a + nz(w["waste_qty"])).cast("decimal(18,4)"))
    counted = F.when(F.col("close_qty_is_actual"), F.col("actual_closed_qty"))
    kept = balance.filter((F.size("waste") > 0) | counted.isNotNull()).join(items, "item_id").select(
        *KEYS, (waste * F.col("portions_per_unit")).cast("decimal(28,6)").alias("wasted"),
        counted.cast("decimal(28,6)").alias("counted"))
    rows = union_all([_moved(movement, items), consumed, kept]).join(site.select("site_id"), "site_id", "left_semi")
    return rows.groupBy(*KEYS).agg(
        *[nz(F.sum(c)).cast("decimal(38,6)").alias(c) for c in ("delivered", "transferred", "wasted", "consumed")],
        F.max("counted").alias("counted"))


def stock_balance_build(movement: DataFrame, stock_item: DataFrame, mix: DataFrame, menu_item: DataFrame,
                        balance: DataFrame, site: DataFrame, path: str) -> DataFrame:
    """Build the daily balances, write them to the new folder ``path`` and return them as read back.

    Each day opens with the last row's count, else with its theoretical close. Only waste and
    counts come from the stored balances, so the same sources always give the same table."""
    flows = daily_flows(movement, stock_item, mix, menu_item, balance, site)
    rolled = roll_forward(flows.select(
        *KEYS, F.lit(0).alias("balance_id"), F.col("delivered").alias("delivered_qty"), F.col("transferred").alias("transfer_qty"),
        F.col("wasted").alias("raw_waste_qty"), F.col("consumed").alias("theo_consumed_qty"),
        F.col("counted").alias("actual_closed_qty"), F.col("counted").isNotNull().alias("close_qty_is_actual")), F.lit(0))
    out = conform(rolled.withColumnsRenamed({
        "delivered_qty": "delivered", "transfer_qty": "transferred", "raw_waste_qty": "wasted",
        "theo_consumed_qty": "consumed", "actual_closed_qty": "counted"}), STOCK_BALANCE_BUILD_COLUMNS)
    out.write.parquet(path)
    return movement.sparkSession.read.schema(out.schema).parquet(path)


def run_stock_balance_build(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return stock_balance_build(t.stock_movement, t.stock_item, t.product_mix, t.menu_item, t.stock_balance, t.site,
                               path or fresh_dir(spark, "stock_balance_build"))
