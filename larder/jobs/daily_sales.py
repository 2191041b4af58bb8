"""Keep a daily site and pod sales summary current as late and re-sent fact rows arrive.

The summary is kept as committed batch versions under one folder: each batch writes
a new folder ``batch=<loaded_at upto>_<attempt>`` holding the calendar dates the
batch touches, recomputed from every row loaded so far, in files sorted by date (the
summary is small next to the fact: sites x dates x pods rows, so per-date folders
would only add files). The current table takes, for each calendar date, the rows of the newest
committed batch that holds it. A batch's ``loaded_at`` end is in its folder name,
so the last merged point is read from the committed folders themselves; a batch
stopped half way leaves an uncommitted folder that is ignored, and running a batch
again adds a version identical to the one it replaces. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import slices
from larder.plans.common import conform, distinct_ids, fresh_dir
from larder.plans.outputs import committed_children
from larder.sources.tables import Tables

SUMMARY_KEYS = ["site_id", "calendar_date", "pod"]
DAILY_SALES_COLUMNS = (
    "site_id long, calendar_date date, pod string, net_amount decimal(38,4), tax_amount decimal(38,4), "
    "transaction_count long, row_count long"
)
# What the summary needs of the fact: the sums, the keys and the columns that tell its slices apart.
FEED_COLUMNS = (
    "id", "site_id", "calendar_date", "pod", "net_amount", "tax_amount", "transaction_count", "loaded_at",
    "date_period_dim_id", "product_sale_type_id", "pos_id", "product_id", "tender_type_id", "operation_id",
    "operation_kind_id", "cash_drawer_id", "sale_type_id",
)
_STAMP = "%Y%m%dT%H%M%S%f"


def summarize(rows: DataFrame) -> DataFrame:
    """Terminal-slice totals per site, date and pod; re-sent ids counted once."""
    rows = distinct_ids(rows.filter(slices.terminal()).select(
        "id", "site_id", "calendar_date", "pod", "net_amount", "tax_amount", "transaction_count"))
    out = rows.groupBy(*SUMMARY_KEYS).agg(
        F.sum("net_amount").alias("net_amount"),
        F.coalesce(F.sum(F.coalesce(F.col("tax_amount"), F.lit(0))), F.lit(0)).alias("tax_amount"),
        F.sum("transaction_count").cast("long").alias("transaction_count"),
        F.count("*").alias("row_count"),
    )
    return conform(out, DAILY_SALES_COLUMNS)


class DailySalesSummary:
    """The summary kept as committed batch versions under ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")

    def _batches(self) -> list[str]:
        return committed_children(self.spark, self.table_dir, "batch=")

    @staticmethod
    def _upto(name: str) -> dt.datetime:
        return dt.datetime.strptime(name[len("batch="):].split("_")[0], _STAMP)

    def last_merged(self) -> dt.datetime | None:
        """The ``loaded_at`` up to which batches have been merged, or None."""
        batches = self._batches()
        return max(self._upto(b) for b in batches) if batches else None

    def merge_batch(self, feed: DataFrame, upto: dt.datetime, after: dt.datetime | None = None) -> None:
        """Merge the rows with ``after < loaded_at <= upto`` (``after`` defaults to the
        last merged point). Touched dates are recomputed from every row loaded up to
        the later of ``upto`` and the last merged point, so running any batch again
        leaves the table unchanged."""
        merged = self.last_merged()
        lo = merged if after is None else after
        high = upto if merged is None else max(upto, merged)
        loaded = feed.filter(F.col("loaded_at") <= F.lit(high))
        batch = feed.filter(F.col("loaded_at") <= F.lit(upto))
        if lo is not None:
            batch = batch.filter(F.col("loaded_at") > F.lit(lo))
        # Dates are bounded by the calendar. As plain values they reach the scan, which then
        # skips the partitions or row groups of all other dates.
        touched = [r[0] for r in batch.filter(slices.terminal()).select("calendar_date").distinct().collect()]
        recomputed = summarize(loaded.filter(F.col("calendar_date").isin(touched) if touched else F.lit(False)))
        folder = f"{self.table_dir}/batch={high.strftime(_STAMP)}_{uuid.uuid4().hex[:8]}"
        recomputed.sortWithinPartitions("calendar_date").write.mode("errorifexists").parquet(folder)

    def table(self) -> DataFrame:
        """The current summary: per calendar date, the rows of its newest batch."""
        batches = self._batches()
        if not batches:
            return self.spark.createDataFrame([], DAILY_SALES_COLUMNS)
        schema = f"{DAILY_SALES_COLUMNS}, batch string"
        versions = self.spark.read.schema(schema).option("basePath", self.table_dir).parquet(
            *[f"{self.table_dir}/{b}" for b in batches])
        newest = versions.groupBy("calendar_date").agg(F.max("batch").alias("batch"))
        return conform(versions.join(newest, ["calendar_date", "batch"], "left_semi"), DAILY_SALES_COLUMNS)


def batch_ends(feed: DataFrame, batches: int) -> list[dt.datetime]:
    """``batches`` equal spans of the feed's loaded_at range, as their end points."""
    lo, hi = feed.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def landed(feed: DataFrame, folder: str) -> DataFrame:
    """The feed's terminal rows, with the columns that the summary needs, written in date order."""
    rows = feed.filter(slices.terminal()).select(*FEED_COLUMNS)
    rows.repartitionByRange("calendar_date", "id").sortWithinPartitions("calendar_date").write.parquet(folder)
    return feed.sparkSession.read.schema(rows.schema).parquet(folder)


def daily_sales_upsert(feed: DataFrame, table_dir: str, batches: int = 4) -> DataFrame:
    """Merge the feed into the summary at ``table_dir`` in ``batches`` loaded_at
    spans, resuming after the last merged point, and return the summary.

    Beyond its range of load times the feed is read once; the batches work on its landed
    rows, each on the dates it touches."""
    summary = DailySalesSummary(feed.sparkSession, table_dir)
    done = summary.last_merged()
    ends = [end for end in batch_ends(feed, batches) if done is None or end > done]
    if ends:
        feed = landed(feed, f"{summary.table_dir}/landed-{uuid.uuid4().hex}")
    for end in ends:
        summary.merge_batch(feed, end)
    return summary.table()


def run_daily_sales_upsert(spark: SparkSession, base: str, table_dir: str | None = None,
                           batches: int = 4) -> DataFrame:
    return daily_sales_upsert(Tables(spark, base).sales_fact, table_dir or fresh_dir(spark, "daily_sales"), batches)
