"""Bring stored stock balances in line with late or corrected product usage.

Consumption is worked out again from the product mix, and balances are rolled forward
from it. A site and item is rewritten from its earliest changed date only; what comes
before, and every history without a change, stays in the stored table.

A run leaves a digest of its inputs for every site and day. A later run that is given
these digests recomputes a site from the first day whose digest differs, and reads
nothing else of the product mix again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.columns import nz
from larder.operators.mix import theoretical_consumption
from larder.operators.stock import roll_forward
from larder.plans.common import bounded, conform, date_range_of, fresh_dir, latest_price
from larder.sources.tables import Tables

KEYS = ["site_id", "business_date", "item_id"]
FLOWS = ["delivered_qty", "transfer_qty", "raw_waste_qty"]
QUANTITY = "decimal(28,6)"
# What is recomputed, by the stored column that it goes to.
RECOMPUTED = {"open_qty": "opening", "theo_consumed_qty": "consumed", "theo_closed_qty": "theo_close",
              "start_is_theo": "start_is_theo", "item_cost_at_close": "item_cost"}
STOCK_CONSUMPTION_SYNC_COLUMNS = (
    "site_id long, business_date date, item_id long, opening decimal(38,6), consumed decimal(38,6), "
    "theo_close decimal(38,6), start_is_theo boolean, item_cost decimal(18,4), status string"
)


def _count() -> Column:
    """A row's physical count, NULL where none was taken."""
    return F.when(F.col("close_qty_is_actual"), F.col("actual_closed_qty"))


def lowest_ids(balance: DataFrame, usage: Sequence[str] = ()) -> DataFrame:
    """One balance per site, day and item: of repeated ones, that with the lowest id.

    Columns are picked one by one, so that those nobody reads are not shuffled. The columns
    ``usage`` come from rows without a balance and are kept beside it."""
    rest = [c for c in balance.columns if c not in KEYS]
    return balance.groupBy("site_id", "item_id", "business_date").agg(
        *[(F.max(c) if c in usage else F.min_by(c, "balance_id")).alias(c) for c in rest])


def input_digests(balance: DataFrame, mix: DataFrame, menu_item: DataFrame, stock_item: DataFrame) -> DataFrame:
    """Per site and day, one number that changes with the day's sales, stock flows or counts,
    and with any recipe, portion size or price."""
    def total(c: Column) -> Column:
        return F.sum(c.cast("decimal(20,0)"))

    catalogue = [df.agg(total(F.xxhash64(*cols))).first()[0] for df, cols in (
        (menu_item, ["product_id", "concept_id", "product_code", "recipe"]),
        (stock_item, ["item_id", "portions_per_unit", "units_in_carton", "prices"]))]
    units = [F.col(f"{kind}_qty").cast(QUANTITY) for kind in ("sales", "crew", "discount", "manager", "waste", "refund")]
    sold = mix.select("site_id", F.col("calendar_date").alias("business_date"), F.xxhash64("product_id", *units).alias("h"))
    moved = F.xxhash64("item_id", *[F.col(c).cast(QUANTITY) for c in FLOWS], _count().cast(QUANTITY))
    # Rows without any flow or count only exist because something was consumed.
    held = balance.filter(" or ".join(f"{c} != 0" for c in FLOWS) + " or (close_qty_is_actual and actual_closed_qty is not null)")
    rows = sold.unionByName(held.select("site_id", "business_date", moved.alias("h")))
    return rows.groupBy("site_id", "business_date").agg(total(F.col("h")).alias("h")).select(
        "site_id", "business_date", F.xxhash64("h", *[F.lit(c).cast("decimal(38,0)") for c in catalogue]).alias("digest"))


def changed_since(digests: DataFrame, before: DataFrame) -> DataFrame:
    """Each site's first day whose digest is not the one before; other sites are left out."""
    both = digests.join(before.withColumnRenamed("digest", "was"), ["site_id", "business_date"], "full_outer")
    return both.filter(~F.col("digest").eqNullSafe(F.col("was"))).groupBy("site_id").agg(F.min("business_date").alias("since"))


def recompute(balance: DataFrame, mix: DataFrame, menu_item: DataFrame, stock_item: DataFrame,
              since: DataFrame | None = None) -> DataFrame:
    """Balances with opening, consumption, close, start flag and cost worked out anew, rows
    that only consumption asks for included, and a ``status`` for each.

    Of repeated balances only the lowest id counts. With ``since`` (site_id, since), only
    these sites are returned, from that date on; each item starts from its last row before."""
    # Sales outside the dates of any stock are dropped before each becomes a row per ingredient.
    first_day, last_day = date_range_of(balance, "business_date")
    mix = mix.filter(F.col("calendar_date").between(first_day, last_day))
    first_opening = F.lit(0)
    if since is not None:
        balance, mix = balance.join(since, "site_id"), mix.join(since, "site_id").filter("calendar_date >= since").drop("since")
        earlier = lowest_ids(balance.filter("business_date < since")).groupBy("site_id", "item_id").agg(
            F.max_by(F.struct(*[c for c in balance.columns if c not in ("site_id", "item_id")]), "business_date").alias("b"))
        balance = balance.filter("business_date >= since").unionByName(earlier.select("site_id", "item_id", "b.*"))
        first_opening = F.when(F.col("business_date") < F.col("since"), F.col("stored.open_qty")).otherwise(0)
    days = lowest_ids(balance).groupBy("site_id", "business_date").agg(
        F.max("stock_period_id").alias("day_period_id"), *([F.max("since").alias("day_since")] if since is not None else []))
    used = theoretical_consumption(mix, menu_item, stock_item).filter("portions is not null").select(
        "site_id", F.col("calendar_date").alias("business_date"), "item_id", F.col("portions").cast(QUANTITY).alias("used"))
    used = used.join(days, ["site_id", "business_date"])
    # One shuffle and sort by site, item and date puts both together and serves the roll forward.
    rows = balance.unionByName(used, allowMissingColumns=True).repartition("site_id", "item_id")
    both = lowest_ids(rows, [c for c in used.columns if c not in KEYS]).withColumn("stored", F.struct(*RECOMPUTED))
    if since is not None:
        both = both.withColumn("since", F.coalesce("since", "day_since"))
        # The row before ``since`` is not worked out again, so it keeps its consumption.
        both = both.withColumn("used", F.when(F.col("business_date") < F.col("since"), F.col("theo_consumed_qty")).otherwise(F.col("used")))
    created = F.col("balance_id").isNull()
    both = both.withColumns({
        **{c: nz(c).cast(QUANTITY) for c in FLOWS}, "theo_consumed_qty": nz("used").cast(QUANTITY),
        "actual_closed_qty": F.col("actual_closed_qty").cast(QUANTITY), "close_qty_is_actual": _count().isNotNull(),
        "stock_period_id": F.coalesce("stock_period_id", "day_period_id"), "waste": F.coalesce("waste", F.array()),
        # Ids of created rows are negative and the same in every run.
        "balance_id": F.coalesce("balance_id", -F.abs(F.shiftright(F.xxhash64(*KEYS), 1)) - 1), "created": created})
    rolled = roll_forward(both, first_opening, ["business_date"]).join(
        bounded(stock_item.select("item_id", "prices", "units_in_carton")), "item_id", "left")
    cost = F.when(nz("units_in_carton") != 0, latest_price("prices", "business_date") / F.col("units_in_carton"))
    rolled = rolled.withColumns({"consumed": F.col("theo_consumed_qty"), "item_cost": F.round(nz(cost), 4).cast("decimal(18,4)")})
    rolled = rolled.withColumns({c: F.col(c).cast(QUANTITY) for c in ("opening", "theo_close")})
    same = reduce(Column.__and__, [F.col(new).eqNullSafe(F.col(f"stored.{old}")) for old, new in RECOMPUTED.items()])
    status = F.when(F.col("created"), "created").when(same, "same").otherwise("changed")
    rolled = rolled.withColumn("status", status)
    if since is not None:
        rolled = rolled.filter("business_date >= since")
    return rolled.select(
        *KEYS, *[F.col(RECOMPUTED.get(c, c)).alias(c) for c in balance.columns if c not in (*KEYS, "since")], "status")


def with_changes(balance: DataFrame, changes: DataFrame) -> DataFrame:
    """The updated balance table: stored rows up to each history's first change, then the
    rewritten ones, with a ``status`` each."""
    starts = changes.groupBy("site_id", "item_id").agg(F.min("business_date").alias("start"))
    kept = balance.join(starts, ["site_id", "item_id"], "left").filter("start is null or business_date < start")
    return lowest_ids(kept.drop("start")).withColumn("status", F.lit("same")).unionByName(changes)


def stock_consumption_sync(balance: DataFrame, mix: DataFrame, menu_item: DataFrame, stock_item: DataFrame, path: str,
                           digests_before: DataFrame | None = None) -> DataFrame:
    """Recompute the balances, write what changed, and return the updated table with a status per row.

    The new folder ``path`` gets ``changes``, the rewritten histories from their earliest
    changed date on (no rows where nothing changed), and ``digests``, to be passed as
    ``digests_before`` with the updated table next time."""
    spark = balance.sparkSession
    digests = input_digests(balance, mix, menu_item, stock_item)
    digests.write.parquet(f"{path}/digests")
    since = None
    if digests_before is not None:
        since = changed_since(spark.read.schema(digests.schema).parquet(f"{path}/digests"), digests_before)
    rows = recompute(balance, mix, menu_item, stock_item, since)
    history = Window.partitionBy("site_id", "item_id")
    first = F.min(F.when(F.col("status") != "same", F.col("business_date"))).over(history)
    changes = rows.withColumn("first", first).filter("business_date >= first").drop("first")
    changes.write.parquet(f"{path}/changes")
    return with_changes(balance, spark.read.schema(changes.schema).parquet(f"{path}/changes"))


def run_stock_consumption_sync(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """What the sync recomputed for every stock day, and which rows it created or changed."""
    t = Tables(spark, base)
    out = stock_consumption_sync(t.stock_balance, t.product_mix, t.menu_item, t.stock_item, path or fresh_dir(spark, "consumption_sync"))
    return conform(out.withColumnsRenamed(RECOMPUTED), STOCK_CONSUMPTION_SYNC_COLUMNS)
