"""Strings of 400 bytes and more that occur twice anywhere in a corpus, found exactly.

Every 400-byte window has one anchor: its 64-byte gram of least hash. Equal windows have
equal anchors at the same place, so only suffixes that start at anchors are sorted, and
only those whose gram occurs elsewhere. Anchors with the same bytes all around count as
one context first, which makes any number of exact copies a single row.

The contexts of each gram form an enhanced suffix array: sorted suffixes with the lengths
of their common prefixes. A scan with a stack visits the intervals of its prefix tree,
each of which holds all occurrences of a string. Where occurrences of an interval also
go on alike to the left for 400 bytes in all, they are a maximal repeat, and all of them
are reported, not just neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table, stored
from larder.llm.text import mix, powers, slices, text_bytes, whole_groups

LEAST_BYTES = 400
GRAM = 64
SORTED_CONTEXTS = 5_000  # of one gram in one suffix array; beyond, their windows are counted instead
BROADCAST_TEXTS = 200_000
ANCHORS = "gram long, context long, text_key long, at int, before int, after int"
CONTEXTS = "gram long, context long, before binary, after binary"
REACHES = "gram long, context long, left int, right int"
_INVERSE = pow(int(powers(2)[1]), -1, 1 << 64)


class Hashes:
    """Hashes of any substring of ``data``, from the running sum of its bytes' weights."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(n)[:n], out=self.total[1:])
        self.back = np.full(n + 1, _INVERSE, np.uint64)
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of texts that lie one after the other in ``data``.

    Gives each anchor's gram, the hash of its context (all its windows), its place, and
    how far the context reaches before and after it."""
    n = len(data) - LEAST_BYTES + 1
    sizes = np.diff(offsets)
    inside = np.zeros(len(data) + 1, np.int8)  # whether a window that starts here ends in its text
    inside[offsets[:-1][sizes >= LEAST_BYTES]] += 1
    inside[(offsets[1:] - LEAST_BYTES + 1)[sizes >= LEAST_BYTES]] -= 1
    starts = np.flatnonzero(np.cumsum(inside[: max(n, 0)], dtype=np.int8))
    if not len(starts):
        return (starts,) * 5
    hashes = Hashes(data)
    grams = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    # The place takes the low bits, so that the last of equal grams is the least.
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    least = (grams | low) - np.arange(len(grams), dtype=np.uint64)
    width, span = 1, LEAST_BYTES - GRAM + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    anchor = (low - (least[starts] & low)).astype(np.int64)
    new = np.flatnonzero(np.insert(anchor[1:] != anchor[:-1], 0, True))
    at, first, last = anchor[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]
    before, end = at - first, last + LEAST_BYTES
    context = mix(hashes.of(first, end) + before.astype(np.uint64))
    return grams[at].view(np.int64), context.view(np.int64), at, before, end - at


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        data, offsets = text_bytes(part.column("text"))
        gram, context, at, before, after = anchors(data, offsets)
        text = np.searchsorted(offsets, at, "right") - 1
        columns = (gram, context, part.column("text_key").to_numpy()[text], at - offsets[text], before, after)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in ANCHORS.split(", ")])


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before each anchor, last byte first, and those from it on."""
    for part in slices(batches, "text"):
        rows = []
        for text, wanted in zip(part.column("text"), part.column("wanted").to_pylist()):
            raw = text.as_buffer().to_pybytes()
            for w in wanted:
                at = w["at"]
                rows.append((w["gram"], w["context"], raw[at - w["before"] : at][::-1], raw[at : at + w["after"]]))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in CONTEXTS.split(", ")])


class Sorted:
    """Byte strings in order, with a matrix to compare them by."""

    def __init__(self, strings: list[bytes]):
        self.size = np.array([len(s) for s in strings])
        width = int(self.size.max(initial=0)) + 1
        padded = np.array(strings, f"S{width}")
        by_size = np.argsort(self.size, kind="stable")  # a string goes before those that it begins
        self.order = by_size[np.argsort(padded[by_size], kind="stable")]
        self.bytes = padded.view(np.uint8).reshape(len(strings), width)

    def common(self, which: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each of the strings ``which`` with the next one."""
        a, b = self.bytes[which[:-1]], self.bytes[which[1:]]
        differ = a != b
        length = np.where(differ.any(1), differ.argmax(1), a.shape[1])
        return np.minimum(length, np.minimum(self.size[which[:-1]], self.size[which[1:]]))


def prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """All intervals (length, first, end) of a suffix array whose suffixes share a prefix of
    ``length``, at least ``least``, and are not all in a longer one's interval."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, i + 1
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def repeat_reach(before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How far repeats of ``LEAST_BYTES`` or more reach to the left and right of each anchor; 0, 0 without any.

    All repeats of an anchor contain its gram, so together they are one stretch."""
    left, right = np.zeros(len(before), np.int64), np.zeros(len(before), np.int64)
    lefts, rights = Sorted(before), Sorted(after)
    rank = np.empty(len(before), np.int64)
    rank[lefts.order] = np.arange(len(before))
    for length, first, end in prefix_intervals(rights.common(rights.order).tolist(), GRAM):
        members = rights.order[first:end]
        members = members[lefts.size[members] >= LEAST_BYTES - length]
        if len(members) < 2:
            continue
        members = members[np.argsort(rank[members])]
        alike = lefts.common(members)
        # Neighbours that differ too early split the occurrences into groups with strings of their own.
        best = np.maximum(np.append(alike, 0), np.insert(alike, 0, 0))
        grouped = np.append(alike >= LEAST_BYTES - length, False) | np.insert(alike >= LEAST_BYTES - length, 0, False)
        members, best = members[grouped], best[grouped]
        left[members] = np.maximum(left[members], best)
        right[members] = np.maximum(right[members], length)
    return left, right


def _reaches(gram, context, left, right) -> pa.RecordBatch:
    keep = np.flatnonzero(right)
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c[keep], t) for c, t in zip((gram, context, left, right), types)], [f.split()[0] for f in REACHES.split(", ")])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "gram"):
        reach = repeat_reach(table.column("before").to_pylist(), table.column("after").to_pylist())
        yield _reaches(table.column("gram").to_numpy(), table.column("context").to_numpy(), *reach)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every window of each context, and how far it reaches before the anchor."""
    for batch in batches:
        for gram, context, before, after in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = Hashes(np.frombuffer(before[::-1] + after, np.uint8))
            start = np.arange(len(before) + len(after) - LEAST_BYTES + 1)
            window = hashes.of(start, start + LEAST_BYTES).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(start), gram)), pa.array(np.full(len(start), context)), pa.array(window), pa.array((len(before) - start).astype(np.int32))],
                ["gram", "context", "window", "left"],
            )


def _keyed(documents: DataFrame) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.withColumn("text_key", F.xxhash64("doc_id", "text"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Columns text_key and spans: the byte ranges (start, end) of each text that lie in a
    string of ``LEAST_BYTES`` that starts anywhere else as well, in order and as long as possible."""
    texts = _keyed(documents)
    found = stored(texts.filter(F.octet_length("text") >= LEAST_BYTES).select("text_key", "text").mapInArrow(_anchored, ANCHORS), "anchors")
    contexts = found.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "at", "before", "after")).alias("one"))
    contexts = stored(contexts, "anchor-contexts")
    whole = contexts.filter("n > 1").select("gram", "context", F.col("one.before").alias("left"), F.col("one.after").alias("right"))

    # Tables that join with a frequent key are stored first: Spark splits such a key only between plain scans.
    shared = stored(contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts")).filter("contexts > 1"), "shared-grams")
    wanted = contexts.join(shared, "gram").select("gram", "context", "contexts", "one.*").groupBy("text_key").agg(
        F.collect_list(F.struct("gram", "context", "at", "before", "after")).alias("wanted")
    )
    cut = stored(texts.select("text_key", "text").join(wanted, "text_key").select("text", "wanted").mapInArrow(_cut_contexts, CONTEXTS), "context-bytes")
    hot = stored(shared.filter(F.col("contexts") > SORTED_CONTEXTS).select("gram"), "hot-grams")
    few = cut.join(hot, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram")
    reached = few.mapInArrow(_repeats, REACHES)

    windows = cut.join(hot, "gram", "left_semi").select(*cut.columns).mapInArrow(_windows, "gram long, context long, window long, left int")
    twice = stored(windows.groupBy("gram", "window", "left").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated-windows")
    counted = windows.join(twice, ["gram", "window", "left"]).groupBy("gram", "context").agg(
        F.max("left").alias("left"), (LEAST_BYTES - F.min("left")).cast("int").alias("right")
    )
    reach = whole.unionByName(reached).unionByName(counted).groupBy("gram", "context").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    reach = stored(reach, "repeat-reach")
    spans = found.select("gram", "context", "text_key", "at").join(reach.hint("merge"), ["gram", "context"])
    spans = spans.select("text_key", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end")).distinct()
    by_start = Window.partitionBy("text_key").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("run", F.sum("new").over(by_start))
    spans = spans.groupBy("text_key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        kept = []
        for text, spans in zip(part.column("text"), part.column("spans").to_pylist()):
            raw = text.as_buffer().to_pybytes()
            cuts = [0, *(place for s in spans for place in (s["start"], s["end"])), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("doc_id", "n_bytes", "spans")), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
        )


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, the byte ranges removed and the bytes kept.

    Every byte in a string of ``LEAST_BYTES`` that starts anywhere else too, in another
    document or the same, is removed, in all its occurrences. ``removed`` has the longest
    possible ranges in order. ``kept`` is binary, since a range may cut a character. Null
    texts count as empty; shorter texts stay whole. Rows are texts of their own even where
    they repeat each other or their doc_id, so a row loaded twice loses all it has.
    """
    spans = stored(repeated_spans(documents), "repeated-spans")
    small = spans.count() <= BROADCAST_TEXTS
    texts = _keyed(documents).join(spans.hint("broadcast") if small else spans, "text_key", "left").withColumn("n_bytes", F.octet_length("text").cast("long"))
    removed = "array<struct<start:int,end:int>>"
    whole = texts.filter("spans is null").select("doc_id", "n_bytes", F.array().cast(removed).alias("removed"), F.col("text").cast("binary").alias("kept"))
    cut = texts.filter("spans is not null").select("doc_id", "text", "n_bytes", "spans")
    return whole.unionByName(cut.mapInArrow(_without, f"doc_id long, n_bytes long, removed {removed}, kept binary"))


def run_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is left without strings that occur elsewhere, as a digest."""
    return without_repeats(corpus_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
