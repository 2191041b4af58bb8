"""Pack tokenised documents into as few training sequences as possible.

Documents are tokenised once, in Arrow batches. Only the pieces' lengths are then
packed: groups of bounded size start from best fit and are improved by local search.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table, stored
from larder.llm.text import slices

CAPACITY = 1024
END_ID = 2
GROUP_PIECES = 50_000
PASSES = 30
NEIGHBOURS = 40  # fuller bins that one bin may give to in a pass
CACHED_WORDS = 300_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
_END_OF_TEXT = "<|endoftext|>"


class WordEncoder:
    """Byte-level BPE with remembered words: a space starts a new word unless white
    space stands on both of its sides, so words encode alike wherever they are."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.library = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)}
        )
        self.width = np.zeros(len(ranks), np.int64)
        for piece, i in ranks.items():
            self.width[i] = len(piece)
        self.words: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        """Encode the words in one call and cut the ids where each word's bytes end."""
        ids = np.array(self.library.encode_ordinary(" " + " ".join(new)), "<u4")
        ends = np.cumsum([len(w.encode()) + 1 for w in new])
        cuts = (4 * (np.searchsorted(np.cumsum(self.width[ids]), ends) + 1)).tolist()
        data = ids.tobytes()
        self.words.update(zip(new, (data[a:b] for a, b in zip([0, *cuts], cuts))))

    def encode_batch(self, texts: list[str], special: bool = True) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers. Without ``special``,
        the end-of-text mark in a text is plain text."""
        split = [None if _END_OF_TEXT in t or _INNER_SPACE.search(t) else t.split(" ") for t in texts]
        used = set().union(*(w[1:] for w in split if w))
        if new := [w for w in used if w not in self.words]:
            self._learn(new)
        get, out = self.words.__getitem__, []
        for text, parts in zip(texts, split):
            if parts is None:
                ids = self.library.encode(text, allowed_special="all") if special else self.library.encode_ordinary(text)
                out.append(np.array(ids, "<u4").tobytes())
            else:
                head = np.array(self.library.encode_ordinary(parts[0]), "<u4").tobytes()
                out.append(head + b"".join(map(get, parts[1:])))
        if len(self.words) > CACHED_WORDS:  # frequent words are in any batch
            self.words = {w: self.words[w] for w in used}
        return out


@lru_cache(1)
def encoder(folder: str) -> WordEncoder:
    return WordEncoder(folder)


def pieces_of(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which takes the rest."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def tokenize(folder: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(folder)
        end = np.array([END_ID], "<u4").tobytes()
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        for part in slices(batches, "text"):
            rows = []
            encoded = words.encode_batch([t or "" for t in part.column("text").to_pylist()])
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoded):
                ids += end
                rows += [
                    (doc, k, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]))
                    for k, (start, size) in enumerate(pieces_of(len(ids) // 4, capacity))
                ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return run


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each piece into the fullest bin that still holds it."""
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    free: list[int] = []  # the free spaces in use, in order
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(free, size)
        if at < len(free):
            left = free[at]
            b = room[left].pop()
            if not room[left]:
                free.pop(at)
            bins[b].append(i)
        else:
            left, b = capacity, len(bins)
            bins.append([i])
        left -= size
        if left:
            if not room[left]:
                insort(free, left)
            room[left].append(b)
    return bins


def _exchange(donor: list[int], other: list[int], slack: int, size: list[int]) -> tuple[list[int], list[int]] | None:
    """The move from ``donor`` that fills ``other`` most: one or two pieces out, none or one back."""
    back = [([], 0), *(([b], size[b]) for b in other)]
    singles = [([a], size[a]) for a in donor]
    pairs = [([a, b], size[a] + size[b]) for k, a in enumerate(donor[:32]) for b in donor[k + 1 : 32]]
    best, gain = None, 0
    for out, given in singles + pairs:
        for returned, taken in back:
            if gain < given - taken <= slack:
                best, gain = (out, returned), given - taken
                if gain == slack:
                    return best
    return best


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search over the underfull bins.

    A bin gives pieces to fuller ones -- one moved, one exchanged for one, or two for
    one -- whenever that fills them further, so the sum of squared fills rises with
    every step and the emptiest bins run dry. The search ends when the open bins are as
    few as their pieces allow, when no step helps, or after ``PASSES`` passes.
    """
    size = lengths.tolist()
    done, open_bins = [], [[sum(size[i] for i in b), b] for b in bins]
    for _ in range(PASSES):
        done += [b for fill, b in open_bins if fill == capacity]
        open_bins = sorted((x for x in open_bins if 0 < x[0] < capacity), key=lambda x: -x[0])
        if len(open_bins) <= -(-sum(fill for fill, _ in open_bins) // capacity):
            break
        helped = False
        for d in range(len(open_bins) - 1, 0, -1):
            donor = open_bins[d]
            for target in open_bins[max(0, d - NEIGHBOURS) : d]:
                while donor[1] and donor[0] <= target[0] < capacity:
                    step = _exchange(donor[1], target[1], capacity - target[0], size)
                    if step is None:
                        break
                    out, back = step
                    moved = sum(size[i] for i in out) - sum(size[i] for i in back)
                    donor[:] = donor[0] - moved, [i for i in donor[1] if i not in out] + back
                    target[:] = target[0] + moved, [i for i in target[1] if i not in back] + out
                    helped = True
        if not helped:
            break
    return done + [b for _, b in open_bins if b]


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
        sequence[members] = number
        offset[members] = np.cumsum(lengths[members]) - lengths[members]
    return sequence, offset


def _pack_group(capacity: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = pack(group.column("length").to_numpy(), capacity)
        sequence += group.column("pack_group")[0].as_py() << 32
        return group.drop_columns(["pack_group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return run


def pack_documents(documents: DataFrame, tokenizers: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its token ids and an end id. Only documents longer than
    ``capacity`` are cut. Pieces are packed in groups of about ``GROUP_PIECES``, each
    of which wastes less than one sequence more than packing all at once would.
    An empty or null text is a single end id; an empty table gives no rows.
    ``tokenizers`` is the folder of the vocabulary files (default: $TOKENIZER_DIR).
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    layout = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(texts.mapInArrow(tokenize(folder, capacity), layout), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("pack_group", spread).groupBy("pack_group").applyInArrow(
        _pack_group(capacity), layout + ", sequence_id long, offset long"
    )


def run_pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    return pack_documents(corpus_table(spark, base, "documents"))
