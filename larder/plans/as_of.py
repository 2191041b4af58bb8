"""Joining rows with the entry of a dated history that was in force on their day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, history: DataFrame, keys: Sequence[str], on: str, since: str, order: str) -> DataFrame:
    """``rows`` with the columns of the latest ``history`` entry of their key whose date ``since``
    is not after their own date ``on``; NULLs where there is none.

    Of entries with one key and date, that with the highest ``order`` counts. Each entry
    holds until the next one, and is matched month by month: a row meets at most the
    entries of one month, one a day, however long the history or frequent the key."""
    keys = list(keys)
    values = [c for c in history.columns if c not in (*keys, order)]
    daily = history.filter(F.col(since).isNotNull()).groupBy(*keys, F.col(since).alias("_since")).agg(
        F.max_by(F.struct(*values), order).alias("_entry"))
    until = F.lead("_since").over(Window.partitionBy(*keys).orderBy("_since"))  # a row a day at most
    last = rows.agg(F.max(on)).scalar()
    held = daily.withColumn("_until", F.coalesce(until, F.greatest(F.date_add(last, 1), F.date_add("_since", 1))))
    months = F.sequence(F.trunc("_since", "month"), F.trunc(F.date_sub("_until", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    held = held.withColumn("_month", F.explode(months)).select(*[F.col(k).alias(f"_{k}") for k in keys], "_month", "_since", "_until", "_entry")
    match = (F.trunc(on, "month") == F.col("_month")) & (F.col("_since") <= F.col(on)) & (F.col(on) < F.col("_until"))
    for k in keys:
        match = match & (F.col(k) == F.col(f"_{k}"))
    return rows.join(held, match, "left").select(*rows.columns, *[F.col(f"_entry.{v}").alias(v) for v in values])
