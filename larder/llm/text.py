"""Whole texts of an Arrow batch as numpy arrays: bytes, words and word hashes.

Words are runs of bytes other than ASCII white space, by default with A-Z lower-cased. Their
64-bit hashes are computed for all texts of a slice at once, without a Python
string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


class Words(NamedTuple):
    hashes: np.ndarray  # one 64-bit hash for each word
    first: np.ndarray  # index of each text's first word; one more entry than texts
    start: np.ndarray  # byte offset of each word in ``data``
    end: np.ndarray
    data: np.ndarray  # the texts' bytes, one after the other
    offsets: np.ndarray  # byte offset of each text; one more entry than texts


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``limit`` bytes of text (or one longer text)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(total, (total[at - 1] if at else 0) + limit, "right"))
            end = max(end, at + 1)
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset. Null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    if ends is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 2 * len(_powers)), _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def words(texts: pa.Array, fold_case: bool = True) -> Words:
    raw, offsets = text_bytes(texts)
    data = LOWER[raw] if fold_case else raw
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data, offsets)
    inside = ~SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    outside_before = np.concatenate([[True], ~inside[:-1]]) | breaks[:-1]
    outside_after = np.concatenate([~inside[1:], [True]]) | breaks[1:]
    start = np.flatnonzero(inside & outside_before)
    end = np.flatnonzero(inside & outside_after) + 1
    hashes = np.zeros(0, np.uint64)
    if len(start):
        lead = int(start[0])
        place = np.arange(lead, len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
        longest = int((end - start).max())
        np.minimum(place, longest, out=place)  # only white space lies beyond
        value = (data[lead:].astype(np.uint64) + np.uint64(1)) * powers(longest + 1)[place]
        value[~inside[lead:]] = 0
        hashes = mix(np.add.reduceat(value, start - lead))
    return Words(hashes, np.searchsorted(start, offsets), start, end, data, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run, an empty one none."""
    n = len(hashes)
    size = min(size, n)
    if not n:
        return hashes
    out = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : n - size + 1 + k]
    return mix(out)


def column_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows of one value of ``column`` are never in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if held and (cut or held[-1].column(column)[0].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def packed(a: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(a.tobytes())


def unpacked(value: pa.Scalar, kind: type | str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(value.as_buffer()), kind)
