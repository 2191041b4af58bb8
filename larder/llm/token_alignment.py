"""Align the tokens of a byte-level and a piece vocabulary over the same texts.

Both token sequences cover the same bytes, so each is an ascending list of byte offsets
at which tokens end. The offsets in both lists cut a text into groups, the smallest
parts that both vocabularies split into whole tokens. The shorter list drives: each of
its offsets gallops into the longer one. How far the ranks move on in either list from
one common offset to the next gives the tokens that overlap.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.packing import encoder
from larder.llm.piece_codec import MODEL_FILE
from larder.llm.tables import corpus_table, stored
from larder.llm.text import packed, slices, unpacked

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
LINKED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
DIGESTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class PieceBytes:
    """The piece vocabulary with the bytes that each id stands for."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if lib.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.width = np.array([len(b) for b in self.bytes])


@lru_cache(1)
def piece_bytes(model_file: str) -> PieceBytes:
    return PieceBytes(model_file)


def gallop(keys: np.ndarray, into: np.ndarray) -> np.ndarray:
    """For each of the ascending ``keys``, how many values of the ascending ``into`` are less.

    Every second key starts where the key before it arrived, doubles its step until it
    has passed its value and halves it again; keys between two that are placed go next."""
    at = np.zeros(len(keys), np.int64)
    n, stride = len(into), 1 << max(len(keys) - 1, 0).bit_length()
    lanes = np.arange(min(len(keys), 1))
    while len(keys):
        key, low = keys[lanes], at[np.maximum(lanes - stride, 0)]
        step = np.ones(len(lanes), np.int64)
        while n:
            ahead = low + step - 1
            on = (ahead < n) & (into[np.minimum(ahead, n - 1)] < key)
            if not on.any():
                break
            low, step = np.where(on, low + step, low), np.where(on, 2 * step, step)
        high = np.minimum(low + step - 1, n)  # the first value not less lies from low to here
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (into[np.minimum(middle, max(n - 1, 0))] < key)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at[lanes] = low
        if stride == 1:
            break
        stride //= 2
        lanes = np.arange(stride, len(keys), 2 * stride)
    return at


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes in both ascending lists of the values that they share."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    at = gallop(a, b)
    shared = np.flatnonzero((at < len(b)) & (b[np.minimum(at, len(b) - 1)] == a)) if len(b) else at[:0]
    return shared, at[shared]


class Alignment(NamedTuple):
    """Tokens of many texts, one after the other, and the sizes of their groups in order."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a_first: np.ndarray  # each text's first token; one more entry than texts
    b_first: np.ndarray
    first_group: np.ndarray

    def links(self) -> np.ndarray:
        """The two ids that end each group, as one number."""
        return self.a[np.cumsum(self.a_sizes) - 1].astype(np.int64) << 32 | self.b[np.cumsum(self.b_sizes) - 1]


def align(texts: list[str], folder: str) -> Alignment:
    left, right = encoder(folder), piece_bytes(os.path.join(folder, MODEL_FILE))
    a_ids = [np.frombuffer(i, "<u4") for i in left.encode_batch([" " + t if t else "" for t in texts], special=False)]
    b_ids = right.library.encode(texts, num_threads=1)
    for i, (text, ids) in enumerate(zip(texts, b_ids)):
        if b"".join(map(right.bytes.__getitem__, ids)) != (b" " + text.encode() if text else b""):
            a_ids[i], b_ids[i] = a_ids[i][:0], []
    a_first, b_first = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
    a, b = np.concatenate(a_ids), np.fromiter(chain.from_iterable(b_ids), np.int64, b_first[-1])
    # Both lists meet at the end of every text, so one pass aligns them all.
    x, y = common_ends(np.cumsum(left.width[a]), np.cumsum(right.width[b]))
    return Alignment(a, b, np.diff(x, prepend=-1), np.diff(y, prepend=-1), a_first, b_first, np.searchsorted(x, a_first))


def _aligned(folder: str):
    def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            t = align([t or "" for t in part.column("text").to_pylist()], folder)
            columns = lists(t.a, t.a_first), lists(t.b, t.b_first), lists(t.a_sizes, t.first_group), lists(t.b_sizes, t.first_group)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return run


def aligned_tokens(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: doc_id, its ids in both vocabularies and, group by group,
    how many tokens of each (``a_sizes`` and ``b_sizes``) cover the same bytes.

    A space is put before every text, and special tokens' strings are plain text. Null
    and empty texts, and those that the piece vocabulary does not give back byte for
    byte, have empty lists. Rows with a null or repeated doc_id are aligned one by one.
    ``folder`` holds the vocabularies and defaults to $TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_aligned(folder), ALIGNED)


@lru_cache(2)
def _numerals(size: int) -> np.ndarray:
    """Each number's decimal digits as bytes, with zeros where there are none, and a free byte."""
    width = len(str(size)) + 1
    return np.array([str(i) for i in range(size)], f"S{width}").view(np.uint8).reshape(size, width)


def group_digests(t: Alignment) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    a_end, b_end = np.cumsum(t.a_sizes), np.cumsum(t.b_sizes)
    digits = _numerals(1 << int(max(t.a.max(initial=0), t.b.max(initial=0))).bit_length())
    written = np.empty((len(t.a) + len(t.b), digits.shape[1]), np.uint8)
    a_at = np.arange(len(t.a)) + np.repeat(b_end - t.b_sizes, t.a_sizes)
    b_at = np.arange(len(t.b)) + np.repeat(a_end, t.b_sizes)
    written[a_at], written[b_at] = digits[t.a], digits[t.b]
    written[:, -1] = ord(",")
    written[a_at[a_end - 1], -1], written[b_at[b_end - 1], -1] = ord("|"), ord(";")
    used = written != 0
    ends = np.concatenate([[0], np.cumsum(used.sum(1))])[t.a_first + t.b_first]
    data = written[used].tobytes()
    return [hashlib.sha256(data[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


def _linked(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            t = align([t or "" for t in part.column("text").to_pylist()], folder)
            links, groups = t.links(), t.first_group
            each = pa.array([packed(links[i:j]) for i, j in zip(groups, groups[1:])], pa.binary())
            counts = [pa.array(np.diff(first)) for first in (t.a_first, t.b_first, groups)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *counts, pa.array(group_digests(t), pa.string()), each], [f.split()[0] for f in LINKED.split(", ")]
            )

    return run


def _unpacked_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for part in slices(batches, "links"):
        yield part, np.concatenate([unpacked(v, np.int64) for v in part.column("links")])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _, links in _unpacked_links(batches):
        new, times = np.unique(links, return_counts=True)
        pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def link_counts(linked: DataFrame) -> DataFrame:
    """How often each pair of ids ends a group together, over all documents: a_id, b_id, n
    and ``best``, whether no other pair of the same b_id has more.

    The bytes of one id are always the last bytes of the other's. A vocabulary has few ids
    of the same bytes, so the number of pairs is bounded by the bytes of both vocabularies,
    however large the corpus."""
    pairs = linked.select("links").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pairs.select(F.shiftright("pair", 32).cast("int").alias("a_id"), F.expr("int(pair & 4294967295)").alias("b_id"), "n")
    most = pairs.groupBy("b_id").agg(F.max("n").alias("most"))
    return pairs.join(most, "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_digests(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """The alignment of ``aligned_tokens`` in figures: per document its numbers of tokens,
    groups and links, how common its links are, and a digest of its groups.

    A link is a pair of tokens that end together. ``n_best`` counts the links that are the
    most frequent ones of their piece in the corpus, ``count_sum`` adds up the corpus-wide
    counts of all links."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    linked = stored(texts.mapInArrow(_linked(folder), LINKED), "token-links")
    table = link_counts(linked).toPandas()  # bounded by the vocabularies
    pair = table.a_id.to_numpy(np.int64) << 32 | table.b_id.to_numpy(np.int64)
    order = np.argsort(pair)
    known = documents.sparkSession.sparkContext.broadcast((pair[order], table.n.to_numpy(np.int64)[order], table.best.to_numpy(bool)[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for part, links in _unpacked_links(batches):
            at = np.searchsorted(pairs, links)
            groups = np.concatenate([[0], np.cumsum(part.column("n_groups").to_numpy())])
            best_of, sum_of = (np.concatenate([[0], np.cumsum(v[at], dtype=np.int64)])[groups] for v in (best, counts))
            found = [part.column("n_groups"), pa.array(np.diff(best_of)), pa.array(np.diff(sum_of))]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:4], *found, part.column("groups_sha256")], [f.split()[0] for f in DIGESTS.split(", ")]
            )

    return linked.mapInArrow(run, DIGESTS)


def run_align_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How two public vocabularies split the same documents, and how their tokens correspond."""
    return alignment_digests(corpus_table(spark, base, "documents"))
