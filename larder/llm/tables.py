"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.plans.common import ensure_checkpoint_dir


def corpus_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and read
    back. Later steps then neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BROADCAST_IDS = 2_000_000


def rows_of(df: DataFrame, ids: DataFrame, key: str, among: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``key`` is, or with ``among=False`` is not, in the stored table ``ids``.

    The ids are counted first: up to ``BROADCAST_IDS`` of them (some 30 MB) go to every
    executor, which spares a shuffle of whole texts; more are joined by shuffling."""
    small = ids.count() <= BROADCAST_IDS
    return df.join(ids.hint("broadcast") if small else ids, key, "left_semi" if among else "left_anti")
