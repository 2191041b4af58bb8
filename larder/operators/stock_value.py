"""What stock and transfers are worth by the deliveries that they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.columns import nz
from larder.operators.transfers import movement_lines, transfers
from larder.plans.as_of import as_of_join
from larder.plans.common import bounded, conform
from larder.sources.tables import Tables

DELIVERY = 3
STOCK_AGE_LAYERS_COLUMNS = (
    "site_id long, item_id long, received_on date, qty decimal(38,4), value double, age_days int"
)


def stock_on_hand(balance: DataFrame) -> DataFrame:
    """Each site and item's stock at the close of its latest day, where there is any."""
    close = F.when(F.col("close_qty_is_actual"), F.col("actual_closed_qty"))
    last = balance.groupBy("site_id", "item_id").agg(F.max_by(
        F.struct(F.col("business_date").alias("counted_on"), F.coalesce(close, "theo_closed_qty").alias("on_hand")),
        F.struct("business_date", "balance_id")).alias("b"))
    return last.select("site_id", "item_id", "b.*").filter("on_hand > 0")


def stock_age_layers(balance: DataFrame, movement: DataFrame, stock_item: DataFrame) -> DataFrame:
    """Stock on hand by the day it was delivered, with its cost and age.

    The oldest stock is used first, so what is left is from the newest deliveries: each
    day's layer is what the newer ones leave of the stock on hand. Stock beyond all
    deliveries is a layer without a date."""
    items = stock_item.filter("default_physical_id is not null").select("item_id", "default_physical_id", "portions_per_unit")
    lines = movement.filter(F.col("movement_type_id") == DELIVERY).select("site_id", F.col("movement_date").alias("received_on"), F.explode("lines").alias("l"))
    lines = lines.join(bounded(items), F.col("l.physical_item_id") == F.col("default_physical_id"))
    received = lines.groupBy("site_id", "item_id", "received_on").agg(
        F.sum(nz("l.qty_total") * nz("portions_per_unit")).alias("received"), F.sum(nz("l.qty_total") * nz("l.unit_price")).alias("paid")).filter("received > 0")
    stock = stock_on_hand(balance)
    newest_first = Window.partitionBy("site_id", "item_id").orderBy(F.desc("received_on"))  # a row a day at most
    newer = nz(F.sum("received").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)))
    layers = received.join(stock, ["site_id", "item_id"]).filter("received_on <= counted_on").withColumn(
        "qty", F.least("received", F.col("on_hand") - newer)).filter("qty > 0")
    traced = layers.groupBy("site_id", "item_id").agg(F.sum("qty").alias("traced"))
    rest = stock.join(traced, ["site_id", "item_id"], "left").withColumn("qty", F.col("on_hand") - nz("traced")).filter("qty > 0")
    layers = layers.withColumns({
        "value": F.col("paid").cast("double") * F.col("qty").cast("double") / F.col("received").cast("double"),
        "age_days": F.date_diff("counted_on", "received_on")})
    unknown = {"received_on": F.lit(None), "value": F.lit(None), "age_days": F.lit(None)}
    return conform(layers, STOCK_AGE_LAYERS_COLUMNS).unionByName(conform(rest.withColumns(unknown), STOCK_AGE_LAYERS_COLUMNS))


TRANSFER_PRICE_CHECK_COLUMNS = (
    "line_id long, movement_id long, physical_item_id long, movement_date date, unit_price decimal(18,5), "
    "paid_on date, paid_price decimal(18,5), difference decimal(18,5)"
)


def transfer_price_check(movement: DataFrame) -> DataFrame:
    """Each transferred line's price beside what a delivery of the item last cost by that day.

    Of several deliveries on one day, the line with the highest id counts."""
    paid = movement_lines(movement.filter(F.col("movement_type_id") == DELIVERY), ["movement_date"]).filter("unit_price is not null").select(
        "physical_item_id", "line_id", F.col("movement_date").alias("paid_on"), F.col("unit_price").alias("paid_price"))
    lines = movement_lines(transfers(movement), ["movement_date"]).select("line_id", "movement_id", "physical_item_id", "movement_date", "unit_price")
    out = as_of_join(lines, paid, ["physical_item_id"], "movement_date", "paid_on", "line_id")
    return conform(out.withColumn("difference", F.col("unit_price") - F.col("paid_price")), TRANSFER_PRICE_CHECK_COLUMNS)


def run_stock_age_layers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stock_age_layers(t.stock_balance, t.stock_movement, t.stock_item)


def run_transfer_price_check(spark: SparkSession, base: str) -> DataFrame:
    return transfer_price_check(Tables(spark, base).stock_movement)
