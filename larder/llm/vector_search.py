"""Exact top-k search by inner product over all vectors.

Vectors become sparse rows of integer weights. Each task scores a block of queries
against a block of vectors, dimension by dimension: a dimension's postings add their
weighted products to an array of scores. Dimensions that many vectors have are laid out
side by side and added at once, as one matrix product, in parts that fit a processor's
cache and in the fastest numbers that hold the sums exactly. Every block keeps its k best;
a ranking over all blocks merges them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table, stored

TOP_K = 20
SCALE = 64
QUERY_EVERY = 20
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024
QUERIES_AT_ONCE, VECTORS_AT_ONCE = 32, 2_048
COMMON = 1 / 8  # of the vectors; a dimension that as many have is laid out in full
LONG = np.iinfo(np.int64)


def integer_weights(vector: Column) -> Column:
    """floor(SCALE * x) of every component; what no long holds becomes the nearest one."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))


def sum_type(vectors: pa.ChunkedArray, queries: pa.ChunkedArray) -> type:
    """The fastest type that holds inner products of these weights exactly, in whatever order
    they are added up; Python's integers beyond a long."""

    def largest(rows):
        ends = pc.min_max(pc.list_flatten(rows)).as_py()
        return max(abs(ends["min"] or 0), abs(ends["max"] or 0))

    bound = largest(vectors) * largest(queries) * (pc.max(pc.list_value_length(vectors)).as_py() or 0)
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64 if bound < 1 << 63 else object


class Postings(NamedTuple):
    common: np.ndarray  # dimensions that many rows have
    weights: np.ndarray  # theirs, a line for each of these dimensions and a column for each row
    rare: list[tuple[int, np.ndarray, np.ndarray]]  # every other dimension, the rows that have it and their weights


def postings(rows: pa.ChunkedArray, kind: type, common: float = COMMON) -> Postings:
    """The weights other than 0 by dimension."""
    rows = rows.combine_chunks()
    size = np.diff(rows.offsets.to_numpy())
    row = np.repeat(np.arange(len(rows)), size)
    term = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    weight = rows.flatten().to_numpy().astype(kind)
    used = np.flatnonzero(weight)
    used = used[np.argsort(term[used], kind="stable")]
    row, term, weight = row[used], term[used], weight[used]
    found, first, times = np.unique(term, return_index=True, return_counts=True)
    often = times >= common * len(rows)
    full = np.zeros((often.sum(), len(rows)), kind)
    there = np.repeat(often, times)
    full[np.repeat(np.arange(len(full)), times[often]), row[there]] = weight[there]
    rare = [(d, row[i : i + n], weight[i : i + n]) for d, i, n in zip(found[~often], first[~often], times[~often])]
    return Postings(found[often], full, rare)


def add_up(own: Postings, asked: Postings) -> np.ndarray:
    """Inner products, a line for each query and a column for each vector.

    ``asked`` holds the queries, with all of their dimensions in full."""
    _, i, j = np.intersect1d(asked.common, own.common, assume_unique=True, return_indices=True)
    scores = asked.weights[i].T @ own.weights[j]
    line = dict(zip(asked.common.tolist(), asked.weights)) if own.rare else {}
    for dimension, rows, weight in own.rare:
        if dimension in line:
            asking = np.flatnonzero(line[dimension])
            scores[np.ix_(asking, rows)] += line[dimension][asking, None] * weight
    return scores


def best_of_block(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; ``ids`` ascend, so equal scores keep the smaller ids."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and vectors.num_rows:
            vectors = vectors.sort_by("vec_id")
            ids = vectors.column("vec_id").to_numpy()
            kind = sum_type(vectors.column("weights"), queries.column("weights"))
            terms = [postings(vectors.column("weights").slice(v, VECTORS_AT_ONCE), kind) for v in range(0, len(ids), VECTORS_AT_ONCE)]
            for at in range(0, queries.num_rows, QUERIES_AT_ONCE):
                part = queries.slice(at, QUERIES_AT_ONCE)
                asked = postings(part.column("weights"), kind, common=0)
                scores = np.concatenate([add_up(own, asked) for own in terms], axis=1)
                if kind is object:
                    scores = np.clip(scores, LONG.min, LONG.max).astype(np.int64)
                for query, own in zip(part.column("query_id").to_pylist(), scores):
                    # One more than asked for, as the query itself may be among them.
                    best = best_of_block(own, ids, k + 1)
                    best = best[ids[best] != query]
                    found.append((np.full(len(best), query), ids[best], own[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return run


def top_k_search(vectors: DataFrame, is_query: Column, k: int = TOP_K) -> DataFrame:
    """For each query row its k best other rows: query_id, rank (from 1), vec_id and score.

    ``vectors`` holds vec_id and embedding; ``is_query`` picks the queries among them.
    Ties go to the smaller vec_id. Vectors that are null or hold a null, NaN or infinite
    component take no part; of rows that repeat a vec_id the smallest vector counts;
    vectors of different lengths meet in the dimensions they share. Scores that no long
    holds become the nearest one. An empty table gives no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter(sound & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), integer_weights(F.col("embedding")).alias("weights"), is_query.alias("asks")
    )
    rows = stored(rows.groupBy("vec_id").agg(F.min("weights").alias("weights"), F.max("asks").alias("asks")), "vectors")
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).first()
    vector_blocks, query_blocks = max(1, -(-sizes.n // BLOCK_VECTORS)), max(1, -(-sizes.q // BLOCK_QUERIES))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Each side is repeated once for each block of the other; a task meets one pair of blocks.
    asking = rows.filter("asks").select(F.col("vec_id").alias("query_id"), "weights", block(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    offered = rows.select("vec_id", "weights", block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    best = asking.groupBy("q", "v").cogroup(offered.groupBy("q", "v")).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, base: str) -> DataFrame:
    """The nearest other vectors of every twentieth vector, by integer inner product."""
    return top_k_search(corpus_table(spark, base, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
