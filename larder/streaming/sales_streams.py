"""Streaming jobs over the landed sales feed.

The feed is a folder of Parquet files landing in ``loaded_at`` order; it is read
with the declared schema, a bounded number of files per micro-batch. State lives in
the checkpoint folder (use the RocksDB state store provider on a cluster), so a
restarted job resumes after the last committed batch; results go through the
versioned sink of ``larder.streaming.sink``, so a batch replayed after a failure
overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import slices
from larder.plans.common import conform, floor_minutes, fresh_dir
from larder.sources.tables import SCHEMAS_DDL, table_path
from larder.streaming.sink import latest, versioned_writer

QUARTER_HOUR_KEYS = ["site_id", "pod", "bucket_start"]
QUARTER_HOUR_COLUMNS = (
    "site_id long, pod string, bucket_start timestamp_ntz, net_amount decimal(38,4), transaction_count long, "
    "row_count long"
)
LATE_ARRIVAL_KEYS = ["site_id", "calendar_date"]
LATE_ARRIVAL_COLUMNS = (
    "site_id long, calendar_date date, late_rows long, late_net decimal(38,4), max_delay_hours long, total_rows long"
)


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, table: str = "sales_fact") -> DataFrame:
    """A landed table as a stream: a folder of Parquet files, or a single file."""
    reader = spark.readStream.schema(SCHEMAS_DDL[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, source):
        # A file stream watches a folder; a single landed file is matched by a
        # one-file glob inside its folder.
        folder, name = source.rstrip("/").rsplit("/", 1)
        source = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _hours(n: int) -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def as_instant(ts: str) -> F.Column:
    """A UTC wall-clock timestamp_ntz as the instant it names (an event-time column
    for watermarks), independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(ts)))


def _run(df: DataFrame, out: str, checkpoint: str, mode: str = "update") -> None:
    q = (df.writeStream.outputMode(mode).foreachBatch(versioned_writer(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def quarter_hour_sales_stream(feed: DataFrame, late_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """The two streaming plans: per site, pod and quarter-hour bucket, terminal net,
    transactions and rows accepted (at most ``late_days`` after their bucket time,
    ids counted once); and per site, the rows dropped as too late.

    The watermark trails the newest bucket time by ``late_days``: a row the lateness
    rule accepts always lies behind it when the feed lands in loaded_at order, and
    older buckets and ids leave the state once it passes them.
    """
    lateness = _hours(24 * late_days)
    terminal = feed.filter(slices.terminal()).withColumn("event_time", as_instant("date_time")).withColumn(
        "arrival_time", as_instant("loaded_at"))
    too_late = F.col("loaded_at") > F.col("date_time") + lateness
    kept = (terminal.withWatermark("event_time", f"{late_days} days").filter(~too_late)
            .dropDuplicatesWithinWatermark(["id"]))
    sums = kept.groupBy("site_id", "pod", floor_minutes("date_time", 15).alias("bucket_start"),
                        F.window("event_time", "15 minutes")).agg(
        F.sum("net_amount").alias("net_amount"), F.sum("transaction_count").cast("long").alias("transaction_count"),
        F.count("*").alias("row_count"),
    ).select("site_id", "pod", "bucket_start", "net_amount", "transaction_count", "row_count")
    dropped = (terminal.withWatermark("arrival_time", "1 day").filter(too_late)
               .dropDuplicatesWithinWatermark(["id"]).groupBy("site_id").agg(F.count("*").alias("dropped_rows")))
    return sums, dropped


def stream_quarter_hour_sales(spark: SparkSession, source: str, out_dir: str,
                              max_files_per_trigger: int | None = None, late_days: int = 30) -> DataFrame:
    """Run (or resume) the quarter-hour stream over the files now in ``source`` and
    return the current table. ``out_dir`` holds the checkpoints, the versioned
    results (``sales``) and the per-site counts of rows dropped as too late
    (``dropped``); rerun with the same ``out_dir`` to continue after a stop."""
    sums, dropped = quarter_hour_sales_stream(read_feed(spark, source, max_files_per_trigger), late_days)
    _run(sums, f"{out_dir}/sales", f"{out_dir}/checkpoints/sales")
    _run(dropped, f"{out_dir}/dropped", f"{out_dir}/checkpoints/dropped")
    return conform(latest(spark, f"{out_dir}/sales", QUARTER_HOUR_KEYS), QUARTER_HOUR_COLUMNS)


def dropped_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per site, how many rows the quarter-hour stream dropped as too late."""
    return latest(spark, f"{out_dir}/dropped", ["site_id"])


def late_arrivals_stream(feed: DataFrame, late_hours: int = 24, copy_days: int = 30) -> DataFrame:
    """Per site and calendar date: rows arriving more than ``late_hours`` after their
    time, their net, the longest delay in whole hours and all rows of the site-day.
    Ids count once, at their first arrival: each is remembered for ``copy_days`` of arrival
    time, so that copies sent again within that time are left out."""
    rows = feed.withColumn("arrival_time", as_instant("loaded_at")).withWatermark(
        "arrival_time", f"{copy_days} days").dropDuplicatesWithinWatermark(["id"])
    late = F.col("loaded_at") > F.col("date_time") + _hours(late_hours)
    delay = F.timestamp_diff("HOUR", F.col("date_time"), F.col("loaded_at"))
    return rows.groupBy("site_id", "calendar_date").agg(
        F.count_if(late).alias("late_rows"),
        F.sum(F.when(late, F.col("net_amount"))).alias("late_net"),
        F.max(F.when(late, delay)).alias("max_delay_hours"),
        F.count("*").alias("total_rows"),
    )


def stream_late_arrivals(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None, late_hours: int = 24) -> DataFrame:
    """Run (or resume) the late-arrival stream and return the site-days with late rows."""
    _run(late_arrivals_stream(read_feed(spark, source, max_files_per_trigger), late_hours),
         f"{out_dir}/late", f"{out_dir}/checkpoints/late")
    current = latest(spark, f"{out_dir}/late", LATE_ARRIVAL_KEYS)
    return conform(current.filter(F.col("late_rows") > 0), LATE_ARRIVAL_COLUMNS)


def run_stream_quarter_hour_sales(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return stream_quarter_hour_sales(spark, table_path(base, "sales_fact"),
                                     out_dir or fresh_dir(spark, "stream_quarter_hour_sales"))


def run_stream_late_arrivals(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return stream_late_arrivals(spark, table_path(base, "sales_fact"),
                                out_dir or fresh_dir(spark, "stream_late_arrivals"))
