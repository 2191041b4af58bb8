"""A restart-safe sink for streaming aggregates in update mode.

Each micro-batch's updated rows (full current totals of the keys it touched) are
written to a new folder ``<path>/batch_id=<n>_<attempt>``. Structured Streaming runs
a batch again with the same id after a failure; the replay writes its own folder
with identical rows, and a stopped attempt leaves an uncommitted folder that readers
skip, so nothing is counted twice and nothing is deleted. The current table is the
row of the latest committed batch per key, picked by one partial aggregation
(``max_by``); ``compact`` writes that snapshot out so later reads stay short.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.outputs import committed_children

PREFIX = "batch_id="


def versioned_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch attempt to its own folder."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{base}/{PREFIX}{batch_id:012d}_{uuid.uuid4().hex[:8]}")

    return write


def latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key written by :func:`versioned_writer`."""
    base = path.rstrip("/")
    folders = committed_children(spark, base, PREFIX)
    if not folders:
        raise FileNotFoundError(f"no committed batches under {base}")
    versions = spark.read.option("basePath", base).parquet(*[f"{base}/{f}" for f in folders]).withColumn(
        "batch_id", F.col("batch_id").cast("string"))
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    return versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")


def compact(spark: SparkSession, path: str, keys: Sequence[str], out: str) -> DataFrame:
    """Write the current snapshot of ``path`` to the new folder ``out`` and return it."""
    latest(spark, path, keys).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
