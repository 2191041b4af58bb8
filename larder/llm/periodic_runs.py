"""Stretches of words that repeat themselves, such as a line pasted again and again.

A run is a stretch of words with smallest period q (words q apart are identical) that
no neighbouring word extends. Periods are searched at dyadic scales: at scale t, a
synchronising set holds the positions whose window has its least hash at either end.
Membership depends on the words around a position only, so a run of period t to 2t has
the same positions in it one period apart. Two neighbours with equal context propose
their distance as a period. Inside regions of much smaller periods, which earlier scales
have found already, no positions are selected; periods up to 3 are read off directly.

All texts of an Arrow slice are searched as one sequence with a unique mark after each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.text import Words, mix, slices, words

LEAST_PERIODS = 4
LEAST_WORDS = 6
SMALL = 3  # periods up to here are read off by comparing neighbours
RUNS = "array<struct<start:long,length:long,period:long>>"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last index of each run of True."""
    padded = np.zeros(len(equal) + 2, np.int8)
    padded[1:-1] = equal
    edge = np.diff(padded)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def small_period_runs(seq: np.ndarray) -> list[np.ndarray]:
    """Rows (start, end, period) of all runs of a period up to ``SMALL``."""
    found = []
    for q in range(1, SMALL + 1):
        start, end = _stretches(seq[q:] == seq[:-q])
        keep = end - start >= (LEAST_PERIODS - 1) * q
        start, end = start[keep], end[keep] + q
        if q > 1:  # one word again and again has every period
            keep = np.any([seq[start + k] != seq[start + k + 1] for k in range(q - 1)], axis=0)
            start, end = start[keep], end[keep]
        found.append(np.stack([start, end, np.full(len(start), q)], 1))
    return found


def synchronising_set(ids: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions i at which the least hash of i to i + scale, periodic places left out, is that of an end."""
    ids = np.where(periodic[: len(ids)], _NEVER, ids)
    least, width = ids, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])  # over scale + 1 places
    ends = np.minimum(ids[: len(least)], ids[scale : scale + len(least)])
    return np.flatnonzero((ends == least) & (least != _NEVER))


def extended(seq: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The run of ``period`` around ``at``, compared in growing blocks."""
    end, block = at, 64
    while end + period < len(seq):
        a, b = seq[end : end + block], seq[end + period : end + period + block]
        differ = np.flatnonzero(a[: len(b)] != b)
        end += int(differ[0]) if len(differ) else len(b)
        if len(differ):
            break
        block *= 2
    start, block = at, 64
    while start > 0:
        low = max(0, start - block)
        differ = np.flatnonzero(seq[low:start] != seq[low + period : start + period])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, block = low, 2 * block
    return start, end + period


def find_runs(seq: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs with at least ``LEAST_PERIODS`` periods.

    ``seq`` holds a code for each word of texts in order of falling size, each followed
    by a code that occurs nowhere else; ``sizes`` counts the words of each text."""
    found = small_period_runs(seq)
    ends = np.cumsum(sizes + 1)
    scale, hashes = 1, seq
    while True:
        # Hashes of windows of twice the scale, from those of the scale itself.
        context = mix(hashes[:-scale] * _FACTOR + hashes[scale:]) if len(hashes) > scale else hashes[:0]
        if scale > SMALL:
            long_enough = int((sizes >= LEAST_PERIODS * scale).sum())
            if not long_enough:
                return np.concatenate(found)
            size = int(ends[long_enough - 1])
            seq, hashes, context = seq[:size], hashes[:size], context[:size]
            known = np.concatenate(found)
            known = known[(LEAST_PERIODS * known[:, 2] <= scale) & (known[:, 1] - known[:, 0] >= scale) & (known[:, 0] < size)]
            edges = np.zeros(size + 1, np.int32)
            np.add.at(edges, known[:, 0], 1)
            np.add.at(edges, np.minimum(known[:, 1] - scale + 1, size), -1)
            at = synchronising_set(hashes, scale, np.cumsum(edges[:-1]) > 0)
            at = at[at < len(context)]
            order = np.argsort(context[at], kind="stable")
            near, next_one = at[order[:-1]], at[order[1:]]
            period = next_one - near
            same = (context[near] == context[next_one]) & (period >= scale) & (period < 2 * scale)
            near, period = near[same], period[same]
            new = []
            for q in np.unique(period).tolist():
                places = np.sort(near[period == q])
                k = 0
                while k < len(places):
                    start, end = extended(seq, int(places[k]), q)
                    if end - start >= LEAST_PERIODS * q:
                        new.append((start, end, q))
                    k = max(k + 1, int(np.searchsorted(places, end - q)))
            if new:
                found.append(np.array(new))
        scale, hashes = 2 * scale, context


def _joined(found: Words, kept: np.ndarray, text: np.ndarray) -> pa.Array:
    """The kept words of each text joined by one space."""
    size, n = len(found.data), len(found.offsets) - 1
    chosen = np.flatnonzero(kept)
    last = np.append(text[chosen][1:] != text[chosen][:-1], True)[: len(chosen)]
    edges = np.zeros(size + 2, np.int8)
    edges[found.start[chosen]] += 1
    edges[found.end[chosen] + ~last] -= 1
    inside = np.cumsum(edges[:size], dtype=np.int8) > 0
    data = np.where(inside, found.data, 0)
    data[found.end[chosen[~last]]] = 32
    total = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(total[found.offsets]), pa.py_buffer(data[inside]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    for part in slices(batches, "text"):
        found = words(part.column("text"), fold_case=False)
        sizes = np.diff(found.first)
        order = np.argsort(-sizes, kind="stable")
        begin = np.cumsum(sizes[order] + 1) - sizes[order] - 1
        # Codes are odd for words and even for the marks between texts.
        seq = np.arange(len(found.hashes) + len(sizes), dtype=np.uint64) * np.uint64(2)
        place = np.zeros(len(sizes), np.int64)
        place[order] = begin
        text = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(text)) - found.first[text] + place[text]
        seq[at] = found.hashes | np.uint64(1)
        runs = find_runs(seq, sizes[order])

        rank = np.searchsorted(begin, runs[:, 0], "right") - 1
        owner, start = order[rank], runs[:, 0] - begin[rank]
        edges = np.zeros(len(seq) + 1, np.int64)
        reported = runs[:, 1] - runs[:, 0] >= LEAST_WORDS
        runs, owner, start = runs[reported], owner[reported], start[reported]
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 1], -1)
        kept = np.cumsum(edges)[at] == 0

        by_text = np.lexsort((runs[:, 2], start, owner))
        columns = [pa.array(c[by_text]) for c in (start, runs[:, 1] - runs[:, 0], runs[:, 2])]
        offsets = pa.array(np.searchsorted(owner[by_text], np.arange(len(sizes) + 1)).astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(runs_type.value_type)))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), lists, _joined(found, kept, text).cast(pa.string())], ["doc_id", "runs", "collapsed"]
        )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, its runs and its text with every run collapsed.

    A run has at least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words; runs come as
    start (word number from 0), length and period, in that order. ``collapsed`` has each
    run's first period only, and one space between words. Null, empty and blank texts
    have no runs and an empty ``collapsed``; rows with a null or repeated doc_id are
    handled one by one.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_search, f"doc_id long, runs {RUNS}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equal ones. Null without runs."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    lines = F.when(F.size("runs") > 0, F.concat(F.array_join(listed, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
