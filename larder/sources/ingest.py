"""Ingest jobs: load raw back-office feeds into clean, flat tables.

Every job reads with the declared schemas (``larder.sources.tables``), checks
references against the catalogues, writes rows that fail a check to a quarantine
table with a reason instead of dropping them silently, and writes its tables into a
new run folder under the folder the caller names (``larder.plans.outputs``): a
rerun after a stop writes the same tables into a fresh run folder and never
touches earlier output. Reference checks are left joins that add a
flag: fixed-size catalogues are broadcast, tables that grow (sites, periods,
drawers) are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.common import bounded, ensure_checkpoint_dir, fresh_dir
from larder.plans.outputs import new_folder
from larder.sources.tables import SCHEMAS_DDL, Tables, check_schema


def _flag(keys: DataFrame, key: str, name: str, catalogue: bool) -> DataFrame:
    flagged = keys.select(F.col(key), F.lit(True).alias(name)).dropDuplicates([key])
    return bounded(flagged) if catalogue else flagged


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or NULL when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def write_split(df: DataFrame, reason: Column, clean_path: str, quarantine_path: str,
                partition_by: str | None = None, sort_by: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Write rows of ``df`` without a reason to ``clean_path`` and the others, with
    their reason, to ``quarantine_path``; return both tables as read back.

    The checked rows are checkpointed once (to the shared checkpoint folder) so the
    two writes do not recompute the checks, and lineage stops there.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    checked = df.select(*df.columns, reason.alias("reason")).checkpoint(eager=True)
    flags = [c for c in checked.columns if c.startswith("_")]
    checked = checked.drop(*flags)
    clean = checked.filter(F.col("reason").isNull()).drop("reason")
    if partition_by:
        # Rebalance on the partition column: adaptive execution packs small
        # partition values into one task and splits large ones, so each value is
        # written as a few files of the advisory size rather than one per task.
        clean = clean.hint("rebalance", partition_by)
    if sort_by:
        # Clustered row groups let later scans skip by min/max statistics.
        clean = clean.sortWithinPartitions(*sort_by)
    writer = clean.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(clean_path)
    quarantine = checked.filter(F.col("reason").isNotNull())
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    # Read back with the written schema: a table with no rows has no files to infer it from.
    return (spark.read.schema(clean.schema).parquet(clean_path),
            spark.read.schema(quarantine.schema).parquet(quarantine_path))


# ---------------------------------------------------------------- sales fact

SALES_FACT_CLEAN_COLUMNS = [f.split(" ")[0] for f in SCHEMAS_DDL["sales_fact"].split(", ")] + ["is_late"]
LATE_AFTER_HOURS = 24


def latest_copy_per_id(fact: DataFrame) -> DataFrame:
    """One row per id. Re-sent copies are identical; should two differ, the one with
    the latest loaded_at wins, ties broken by the larger net_amount. ``max_by`` is a
    partial aggregation, so repeated ids are combined before the shuffle."""
    cols = fact.columns
    order = F.struct(F.col("loaded_at"), F.col("net_amount"))
    return fact.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("r")).select("r.*")


def sales_fact_failure() -> Column:
    """Why a checked fact row is bad (NULL when it is clean)."""
    return first_failure([
        (F.col("_site_ok").isNull(), "unknown site"),
        (F.col("product_id").isNotNull() & F.col("_product_ok").isNull(), "unknown product"),
        (F.col("tender_type_id").isNotNull() & F.col("_tender_ok").isNull(), "unknown tender type"),
        (F.col("date_time").isNull(), "missing date_time"),
        (F.abs(F.datediff(F.col("calendar_date"), F.to_date("date_time"))) > 1, "calendar_date far from date_time"),
    ])


def check_sales_fact(fact: DataFrame, site: DataFrame, menu_item: DataFrame, tender_type: DataFrame) -> DataFrame:
    """De-duplicated fact rows with ``is_late`` and the reference flags the checks use."""
    rows = latest_copy_per_id(fact)
    rows = (rows.join(_flag(site, "site_id", "_site_ok", catalogue=False), "site_id", "left")
            .join(_flag(menu_item, "product_id", "_product_ok", catalogue=True), "product_id", "left")
            .join(_flag(tender_type.withColumnRenamed("id", "tender_type_id"), "tender_type_id", "_tender_ok",
                        catalogue=True), "tender_type_id", "left"))
    late_after = F.make_dt_interval(F.lit(0), F.lit(LATE_AFTER_HOURS))
    is_late = F.coalesce(F.col("loaded_at") > F.col("date_time") + late_after, F.lit(False))
    return rows.select(*fact.columns, is_late.alias("is_late"), "_site_ok", "_product_ok", "_tender_ok")


def ingest_sales_fact(fact: DataFrame, site: DataFrame, menu_item: DataFrame, tender_type: DataFrame,
                      out_dir: str) -> DataFrame:
    """Load the raw sales feed into ``out_dir/sales_fact`` (partitioned by
    calendar_date, rows clustered by site, grain and time) and
    ``out_dir/sales_fact_quarantine``, inside a new run folder under ``out_dir``;
    return the clean table.

    The clean table holds one row per id, and date-scoped reports prune its partitions.
    """
    run = new_folder(out_dir)
    checked = check_sales_fact(fact, site, menu_item, tender_type)
    clean, _ = write_split(checked, sales_fact_failure(), f"{run}/sales_fact",
                           f"{run}/sales_fact_quarantine", partition_by="calendar_date",
                           sort_by=("site_id", "date_period_dim_id", "date_time"))
    return clean.select(*SALES_FACT_CLEAN_COLUMNS)


def run_ingest_sales_fact(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ingest_sales_fact(t.sales_fact, t.site, t.menu_item, t.tender_type,
                             out_dir or fresh_dir(spark, "ingest_sales_fact"))


# ---------------------------------------------------------------- cash sessions

PERIOD_TENDER_COLUMNS = ["period_id", "site_id", "bus_date", "tender_type_id", "expected_amount", "counted_amount",
                         "transaction_count"]


def ingest_cash_sessions(op_period: DataFrame, cash_drawer: DataFrame, drawer_tender: DataFrame,
                         tender_type: DataFrame, out_dir: str) -> DataFrame:
    """Flatten periods, terminals, drawers and drawer tenders into a new run folder
    under ``out_dir``:
    period_tender, period_terminal, drawer and drawer_tender, each broken reference
    quarantined with a reason (``*_quarantine``). Drawer tender records that repeat
    every value under a new id are separate records and are kept. Returns the clean
    period tender table."""
    out_dir = new_folder(out_dir)
    tenders = op_period.select("period_id", "site_id", "bus_date", F.explode("tenders").alias("t")).select(
        "period_id", "site_id", "bus_date", "t.*")
    tt = _flag(tender_type.withColumnRenamed("id", "tender_type_id"), "tender_type_id", "_ok", catalogue=True)
    tenders = tenders.join(tt, "tender_type_id", "left")
    period_tender, _ = write_split(
        tenders.select(*PERIOD_TENDER_COLUMNS, "_ok"), first_failure([(F.col("_ok").isNull(), "unknown tender type")]),
        f"{out_dir}/period_tender", f"{out_dir}/period_tender_quarantine")

    terminals = op_period.select("period_id", "site_id", "bus_date", F.explode("terminals").alias("t")).select(
        "period_id", "site_id", "bus_date", "t.*")
    terminals.write.mode("errorifexists").parquet(f"{out_dir}/period_terminal")

    periods = _flag(op_period, "period_id", "_ok", catalogue=False)
    drawers = cash_drawer.join(periods, "period_id", "left")
    write_split(drawers.select(*cash_drawer.columns, "_ok"), first_failure([(F.col("_ok").isNull(), "unknown period")]),
                f"{out_dir}/drawer", f"{out_dir}/drawer_quarantine")

    known_drawers = _flag(cash_drawer, "drawer_id", "_ok", catalogue=False)
    dt = drawer_tender.join(known_drawers, "drawer_id", "left")
    write_split(dt.select(*drawer_tender.columns, "_ok"), first_failure([(F.col("_ok").isNull(), "unknown drawer")]),
                f"{out_dir}/drawer_tender", f"{out_dir}/drawer_tender_quarantine")
    return period_tender.select(*PERIOD_TENDER_COLUMNS)


def run_ingest_cash_sessions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    for name in ("op_period", "cash_drawer", "drawer_tender", "tender_type"):
        check_schema(spark, base, name)
    t = Tables(spark, base)
    return ingest_cash_sessions(t.op_period, t.cash_drawer, t.drawer_tender, t.tender_type,
                                out_dir or fresh_dir(spark, "ingest_cash_sessions"))


# ---------------------------------------------------------------- stock movements

MOVEMENT_LINE_COLUMNS = ["movement_id", "movement_type_id", "movement_date", "line_id", "physical_item_id",
                         "description", "qty_cases", "qty_inners", "qty_loose", "qty_total", "unit_price",
                         "net_amount", "known_item"]


def ingest_stock_movements(movement: DataFrame, stock_item: DataFrame, out_dir: str) -> DataFrame:
    """Write ``movement`` (every movement's top-level columns, other tenants' site
    ids kept) and ``movement_line`` (one row per line, values as sent, ``known_item``
    flagging lines whose physical item is no stock item's default) into a new run
    folder under ``out_dir``. Returns the line table."""
    out_dir = new_folder(out_dir)
    header_cols = [c for c in movement.columns if c != "lines"]
    movement.select(*header_cols).write.mode("errorifexists").parquet(f"{out_dir}/movement")
    lines = movement.select("movement_id", "movement_type_id", "movement_date", F.explode("lines").alias("l")).select(
        "movement_id", "movement_type_id", "movement_date", "l.*")
    items = _flag(stock_item.filter(F.col("default_physical_id").isNotNull())
                  .withColumnRenamed("default_physical_id", "physical_item_id"),
                  "physical_item_id", "known_item", catalogue=True)
    lines = lines.join(items, "physical_item_id", "left").withColumn(
        "known_item", F.coalesce(F.col("known_item"), F.lit(False)))
    path = f"{out_dir}/movement_line"
    out = lines.select(*MOVEMENT_LINE_COLUMNS)
    out.write.mode("errorifexists").parquet(path)
    return movement.sparkSession.read.schema(out.schema).parquet(path)


def run_ingest_stock_movements(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    return ingest_stock_movements(t.stock_movement, t.stock_item,
                                  out_dir or fresh_dir(spark, "ingest_stock_movements"))
