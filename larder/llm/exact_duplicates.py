"""Exact duplicates: texts equal after lower-casing A-Z.

Frequent texts would pile up in one shuffle partition. A Misra-Gries summary finds
them, their exact counts are few enough to broadcast, and only the remaining
digests are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table, stored
from larder.llm.text import LOWER, slices, text_bytes

FREQUENT = 1024


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        raw, offsets = text_bytes(part.column("text"))
        view = memoryview(LOWER[raw])
        found = [hashlib.sha256(view[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Misra-Gries: with k counters, every digest in more than 1/(k+1) of the rows survives."""
    kept: dict[bytes, int] = {}
    for batch in batches:
        for item in batch.column("digest").value_counts().to_pylist():
            kept[item["values"]] = kept.get(item["values"], 0) + item["counts"]
        if len(kept) > FREQUENT:
            counts = np.fromiter(kept.values(), np.int64, len(kept))
            cut = int(np.partition(counts, -FREQUENT - 1)[-FREQUENT - 1])
            kept = {d: n - cut for d, n in kept.items() if n > cut}
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(kept), pa.binary()), pa.array(list(kept.values()), pa.int64())], ["digest", "n"]
    )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id stays. Null counts as an empty
    text; rows that repeat a doc_id and its text share one verdict; a null doc_id stays
    only where its group has no other id. An empty table gives no rows.
    """
    hashed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    hashed = stored(hashed.mapInArrow(_digests, "doc_id long, digest binary"), "digests")
    summary = hashed.select("digest").mapInArrow(_frequent, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    likely = summary.orderBy(F.desc("n"), "digest").limit(FREQUENT).select("digest")
    group = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    # At most FREQUENT rows, so both broadcasts are bounded whatever the corpus.
    winners = stored(hashed.join(F.broadcast(likely), "digest", "left_semi").groupBy("digest").agg(*group), "frequent-digests")
    frequent = hashed.join(F.broadcast(winners), "digest")
    same = Window.partitionBy("digest")
    rare = hashed.join(F.broadcast(winners), "digest", "left_anti").select("*", *[c.over(same).alias(n) for c, n in (
        (F.max("doc_id"), "keep_id"), (F.count(F.lit(1)), "group_size"))])
    return frequent.unionByName(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_duplicates(corpus_table(spark, base, "documents"))
