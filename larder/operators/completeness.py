"""Whether tables are complete: days that a feed missed, and tables that should agree."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.common import conform, union_all
from larder.sources.tables import Tables

FEED_GAPS_COLUMNS = "source string, site_id long, first_missing date, last_missing date, days long"


def missing_runs(present: DataFrame, site: DataFrame) -> DataFrame:
    """Unbroken runs of days without data, from one row per source, site and day with data.

    Data is due from a source's first to its last day over all sites, but not before a site
    opened. A run is read off two neighbouring days with data that are more than a day
    apart, so no calendar is built; the days around the due ones stand for data, too."""
    ends = present.groupBy("source").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    due = site.select("site_id", "opened_on").crossJoin(F.broadcast(ends)).select(  # one row per source
        "source", "site_id", F.greatest("first", "opened_on").alias("first"), "last").filter("first <= last")
    edges = due.select("source", "site_id", F.explode(F.array(F.date_sub("first", 1), F.date_add("last", 1))).alias("day"))
    inside = present.join(due, ["source", "site_id"]).filter("day >= first").select("source", "site_id", "day")
    following = F.lead("day").over(Window.partitionBy("source", "site_id").orderBy("day"))
    gaps = inside.unionByName(edges).withColumn("next", following).withColumn("days", F.date_diff("next", "day") - 1)
    return gaps.filter("days > 0").withColumns({"first_missing": F.date_add("day", 1), "last_missing": F.date_sub("next", 1)})


def feed_gaps(sources: dict[str, tuple[DataFrame, str]], site: DataFrame) -> DataFrame:
    """Per source and site, the runs of days for which data is missing.

    ``sources`` names each table with its date column. Every table is read once, and
    reduced to its sites and days where it lies."""
    days = [df.select(F.lit(name).alias("source"), "site_id", F.col(date).alias("day")).distinct() for name, (df, date) in sources.items()]
    return conform(missing_runs(union_all(days), site), FEED_GAPS_COLUMNS)


TABLE_RECONCILIATION_COLUMNS = (
    "row_key string, measure string, expected decimal(38,4), actual decimal(38,4), difference decimal(38,4), status string"
)
RANGES = 4096


def differing_ranges(expected: DataFrame, actual: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of two tables in those of ``RANGES`` ranges of hashed keys that are not equal.

    Each side is reduced to a count and a digest per range where it lies; only rows of
    ranges that differ travel. Worth it where both have one row per key and nearly all agree."""
    at = F.pmod(F.xxhash64(*keys), F.lit(RANGES))
    values = F.xxhash64(*keys, *[F.col(m).cast("decimal(38,4)") for m in measures]).cast("decimal(20,0)")

    def digests(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(at.alias("range")).agg(F.struct(F.count(F.lit(1)), F.sum(values)).alias(name))

    both = digests(expected, "a").join(digests(actual, "b"), "range", "full_outer")
    unequal = F.broadcast(both.filter(~F.col("a").eqNullSafe(F.col("b"))).select("range"))  # RANGES rows at most
    return tuple(df.withColumn("range", at).join(unequal, "range", "left_semi").drop("range") for df in (expected, actual))


def table_reconciliation(expected: DataFrame, actual: DataFrame, keys: Sequence[str], measures: Sequence[str],
                         tolerance: float | str = "0.01", same_rows: bool = False) -> DataFrame:
    """Each key and measure on which two tables disagree, after summing both per key.

    NULLs are skipped; a sum is NULL if all its values are. Differences smaller than
    ``tolerance`` agree, as do two NULLs of a key that both tables have. ``same_rows`` says
    that both tables have one row per key, which lets equal parts be skipped early."""
    if same_rows:
        expected, actual = differing_ranges(expected, actual, keys, measures)

    def summed(df: DataFrame, side: str) -> DataFrame:
        sums = [F.sum(F.col(m).cast("decimal(28,4)")).cast("decimal(38,4)").alias(m) for m in measures]
        return df.groupBy(*[F.col(k).alias(f"{side}_{k}") for k in keys]).agg(*sums).select(
            *[f"{side}_{k}" for k in keys], F.struct(*measures).alias(side))

    same_key = reduce(Column.__and__, [F.col(f"e_{k}").eqNullSafe(F.col(f"a_{k}")) for k in keys])
    both = summed(expected, "e").join(summed(actual, "a"), same_key, "full_outer")
    key = F.concat_ws("|", *[F.coalesce(F.coalesce(f"e_{k}", f"a_{k}").cast("string"), F.lit("NULL")) for k in keys])
    measured = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"e.{m}").alias("expected"), F.col(f"a.{m}").alias("actual")) for m in measures]))
    rows = both.select(key.alias("row_key"), F.col("e").isNull().alias("extra"), F.col("a").isNull().alias("missing"), measured.alias("m"))
    rows = rows.select("row_key", "extra", "missing", "m.*").withColumn("difference", (F.col("actual") - F.col("expected")).cast("decimal(38,4)"))
    status = F.when(F.col("extra"), "extra").when(F.col("missing"), "missing").otherwise("different")
    agree = (F.abs("difference") < F.lit(str(tolerance)).cast("decimal(38,10)")) | (F.col("expected").isNull() & F.col("actual").isNull())
    return conform(rows.withColumn("status", status).filter(F.col("extra") | F.col("missing") | ~F.coalesce(agree, F.lit(False))),
                   TABLE_RECONCILIATION_COLUMNS)


def run_feed_gaps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return feed_gaps({
        "sales_fact": (t.sales_fact, "calendar_date"), "product_mix": (t.product_mix, "calendar_date"),
        "op_period": (t.op_period, "bus_date"), "stock_balance": (t.stock_balance, "business_date")}, t.site)


def run_table_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Movement headers whose net amount is not the sum of their lines."""
    movement = Tables(spark, base).stock_movement
    lines = movement.select("movement_id", F.explode("lines.net_amount").alias("net_amount"))
    return table_reconciliation(movement, lines, ["movement_id"], ["net_amount"])
