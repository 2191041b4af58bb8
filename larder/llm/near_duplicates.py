"""Near duplicates: documents that share at least three quarters of their word shingles.

Min-max hashing keeps both the smallest and the largest value of every permutation,
so half as many hashes give the same number of signature values. Bands of these
values lead to candidate pairs, which are confirmed on the full shingle sets.

Texts with equal sets are one class and are compared once. Within a bucket, members
are first compared with one pivot, which connects most of a large group of near
copies. Where a bucket still holds several components, its members are compared across
these, in blocks of bounded size that give back only the links they confirm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.graph import components
from larder.llm.tables import corpus_table, rows_of, stored
from larder.llm.text import mix, shingles, slices, whole_groups, words

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent of the union that two sets must share
PERMUTATIONS = 64
BAND_VALUES = 4
BLOCK_MEMBERS = 512
_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 32, (PERMUTATIONS, 1), np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (PERMUTATIONS, 1), np.uint32)


def min_max(values: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation of the 32-bit integers."""
    low, high = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        turned = short[at : at + 4096] * _FACTORS + _SHIFTS
        np.minimum(low, turned.min(1), out=low)
        np.maximum(high, turned.max(1), out=high)
    return np.concatenate([low, high])


def bands(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; equal keys of one band make a bucket."""
    rows = signatures.reshape(len(signatures), -1, BAND_VALUES).astype(np.uint64)
    key = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_VALUES):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return key.view(np.int64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    found = words(texts)
    for a, b in zip(found.first, found.first[1:]):
        yield np.unique(shingles(found.hashes[a:b], SHINGLE_WORDS))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = list(shingle_sets(part.column("text")))
        keys = bands(np.stack([min_max(s) for s in sets]))
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()),
        ], ["doc_id", "n_shingles", "set_key", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        sets = [s.tobytes() for s in shingle_sets(part.column("text"))]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left"), batch.column("right")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def links_across(sets: list[np.ndarray], component: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all members of different components that are similar enough.

    Every such link has an end outside the largest component, so only those members look
    for links. Components merge as they are linked: no more links than components come back."""
    component = component.copy()
    labels, size = np.unique(component, return_counts=True)
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum(lengths) - lengths
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    own, found = np.zeros(len(values), np.int64), []
    for i in np.flatnonzero(component != labels[size.argmax()]).tolist():
        mine = place[starts[i] : starts[i] + lengths[i]]
        own[mine] = 1
        shared = np.add.reduceat(own[place], starts)
        own[mine] = 0
        near = np.flatnonzero((100 * shared >= SIMILARITY * (lengths + lengths[i] - shared)) & (component != component[i]))
        others, first = np.unique(component[near], return_index=True)
        found += [(i, int(near[k])) for k in first]
        component[np.isin(component, others)] = component[i]
    return found


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "block"):
        block, ids, component = (table.column(c).to_numpy() for c in ("block", "id", "component"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")]
        cuts = np.flatnonzero(block[1:] != block[:-1]) + 1
        links = []
        for a, b in zip([0, *cuts], [*cuts, len(block)]):
            links += [(ids[a + i], ids[a + j]) for i, j in links_across(sets[a:b], component[a:b])]
        left, right = zip(*links) if links else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_similar, "a long, b long"), "similar")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id reachable over links; the document with that id
    is kept. Texts without words (null, empty or blank) are linked with nothing. Rows
    that repeat a doc_id and its text share one verdict; rows with a null doc_id have a
    null component and are kept. An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    filled = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")

    spread = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("pivot")).filter("members > 1")
    members = stored(spread.join(stored(buckets.select("bucket", "pivot"), "buckets"), "bucket"), "members")
    ids = stored(members.select("id").distinct(), "candidates")
    sets = stored(rows_of(texts.withColumnRenamed("doc_id", "id"), ids, "id").mapInArrow(_sets, "id long, shingles binary"), "shingles").dropDuplicates(["id"])

    # First each member with the pivot it shares most buckets with.
    shared = members.filter("id != pivot").groupBy("id", "pivot").agg(F.count(F.lit(1)).alias("n"))
    nearest = shared.groupBy("id").agg(F.max_by("pivot", F.struct("n", -F.col("pivot"))).alias("pivot"))
    links = confirmed(nearest.select(F.col("id").alias("a"), F.col("pivot").alias("b")), sets)

    # Then the members of different components that share a bucket.
    joined = members.join(components(links).withColumnRenamed("node", "id"), "id", "left")
    joined = stored(joined.select("bucket", "id", F.coalesce("component", "id").alias("component")), "connected")
    sizes = joined.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    sizes = stored(sizes.filter("low != high").select("bucket", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("parts")), "open-buckets")
    # A large bucket is cut into parts; each pair of parts is one block.
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    blocks = joined.join(sizes, "bucket").select("*", part.alias("part"), other.alias("other"))
    blocks = blocks.select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "id", "component")
    blocks = blocks.join(sets, "id").repartition("block").sortWithinPartitions("block", "id")
    links = links.unionByName(stored(blocks.select("block", "id", "component", "shingles").mapInArrow(_across, "a long, b long"), "similar"))

    found = components(links).withColumnRenamed("node", "id")
    labelled = stored(classes.select("set_key", "id").join(found, "id", "left").select("set_key", F.coalesce("component", "id").alias("component")), "labelled")
    out = signed.select("doc_id", "n_shingles", "set_key").join(labelled, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that are almost the same, with the one of each that stays."""
    return near_duplicates(corpus_table(spark, base, "documents"))
