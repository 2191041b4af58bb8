"""Write-once outputs for jobs.

Jobs never replace or delete data under a folder they were given: every run writes
into a new folder of its own (``new_folder``), and a table that changes over time is
kept as committed versions side by side, each a folder Spark marked complete with a
``_SUCCESS`` file. A run stopped half way leaves an uncommitted folder that readers
skip, so rerunning is always safe and nothing has to be cleaned up first.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def stamp() -> str:
    """A sortable, unique name part: UTC time to the microsecond plus a random suffix."""
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def new_folder(parent: str, prefix: str = "run") -> str:
    """A folder name under ``parent`` that no earlier run used."""
    return f"{parent.rstrip('/')}/{prefix}-{stamp()}"


def committed_children(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``parent`` starting with ``prefix`` whose write
    completed, in name order. Listing folder names is driver work bounded by the
    number of versions, not by the data."""
    p, fs = _fs(spark, parent)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return [n for n in names if n.startswith(prefix) and committed(spark, f"{parent.rstrip('/')}/{n}")]
