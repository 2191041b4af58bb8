"""Plan building blocks shared by the reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.columns import col


@dataclass(frozen=True)
class Scope:
    """Optional site list and inclusive date range; ``None`` means no filter."""

    sites: Sequence[int] | None = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None

    def apply(self, df: DataFrame, site_col: str = "site_id", date_col: str | None = None) -> DataFrame:
        """Filter on stored columns so the predicate reaches the Parquet scan."""
        if self.sites is not None:
            df = df.filter(F.col(site_col).isin(list(self.sites)))
        if date_col is not None:
            if self.start is not None:
                df = df.filter(F.col(date_col) >= F.lit(self.start).cast("date"))
            if self.end is not None:
                df = df.filter(F.col(date_col) <= F.lit(self.end).cast("date"))
        return df


ALL = Scope()


def distinct_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop re-sent copies of a row (copies share the id and every value).

    Since copies are equal in every column, a plain ``distinct`` over the projected
    columns (which must include ``key``) keeps exactly one row per id. It runs as a
    hash aggregate keyed by whole rows -- no sort, unlike ``dropDuplicates`` on
    the id, whose ``first()`` buffers over strings and decimals force a sort
    aggregate -- and the id in the key spreads rows evenly, whatever the business
    keys. Apply it after the slice filter and column pruning so the shuffle carries
    few bytes.
    """
    if key not in df.columns:
        raise ValueError(f"distinct_ids needs the {key!r} column among {df.columns}")
    return df.distinct()


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the output columns in their declared order and types."""
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a catalogue table whose size does not grow with the data
    (tender types, menu items, stock items) or a one-row aggregate.

    Tables that grow with the data (sites, periods, drawers) are never hinted;
    adaptive execution broadcasts them only after measuring them below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    return F.broadcast(df)


def listed(values: Sequence[str] | str | None) -> list[str] | None:
    """A list of codes, also from comma-separated text as the command line gives it."""
    return values.split(",") if isinstance(values, str) else None if values is None else list(values)


def date_range_of(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """First and last value of ``date_col`` from one scalar subquery: Spark computes it
    once, as a small aggregate job, and inlines the values -- no join with the data."""
    b = df.agg(F.struct(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))).scalar()
    return b["lo"], b["hi"]


def each_day(lo: Column, hi: Column) -> Column:
    """Explode to one row per day from ``lo`` to ``hi``."""
    return F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))


def floor_minutes(c: str | Column, minutes: int) -> Column:
    """A zone-less timestamp floored to a whole number of minutes within its hour.

    Plain interval arithmetic: ``date_trunc`` would pass through the session's time zone."""
    part = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(col(c)) % minutes, F.date_part(F.lit("SECONDS"), col(c)))
    return col(c) - part


def sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(F.sum(col(c)), F.lit(0))


def latest_price(prices: str | Column, on: str | Column) -> Column:
    """The ``value`` of the price entry with the latest ``effective`` on or before ``on``.

    ``prices`` is the stock item's array of (effective, value); the array is per item
    and short, so this is an in-row as-of lookup with no join.
    """
    eligible = F.filter(col(prices), lambda p: p["effective"] <= col(on))
    return F.when(
        F.size(eligible) > 0,
        F.array_max(F.transform(eligible, lambda p: F.struct(p["effective"].alias("e"), p["value"].alias("v"))))["v"],
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder: the one already set, else ``spark.checkpoint.dir``.

    Only a local-mode session with neither gets a fresh temporary folder; on a
    cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="larder-")
    sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for tables a job writes, under the session's shared checkpoint folder
    (see :func:`ensure_checkpoint_dir`)."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/larder/{name}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job under ``work_dir``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_dir(spark, name)}/run-{stamp}-{os.getpid()}"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
