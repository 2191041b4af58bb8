"""SentencePiece encoding and decoding for vocabularies of the merge (BPE) type.

Each word is encoded by an agenda of adjacent symbol pairs: the pair whose joint
piece has the best score merges first, the leftmost among equals. Words met for the
first time in an Arrow batch are checked together against the library.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table
from larder.llm.text import slices

MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 400_000
SHORT_PART = 48  # symbols up to which searching a plain list beats a heap
_SPACED_WORDS = re.compile(r" *[^ ]+| +\Z")


class PieceCodec:
    def __init__(self, model_file: str):
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = lib.get_piece_size()
        normal = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i).replace("▁", " "): i for i in normal}
        # Ranked best first, so that the agenda can compare plain integers.
        order = sorted({lib.get_score(i) for i in normal}, reverse=True)
        rank = {score: k for k, score in enumerate(order)}
        self.rank = {piece: rank[lib.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Signs that no piece has right after a letter: a word falls apart before them.
        joined = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if a.isalpha()}
        signs = "".join(re.escape(c) for c in string.punctuation if c not in joined)
        self.break_up = re.compile(rf"(?<=[^\W\d_])(?=[{signs}])" if signs else r"(?!)").split
        self.parts: dict[str, list[int]] = {}
        self.words: dict[str, bytes] = {}

    def merge_short(self, word: str) -> list[str]:
        """The pieces of a short part: the agenda is a list of the ranks of all adjacent pairs."""
        get, none = self.rank.get, len(self.rank)
        symbols = list(word)
        agenda = [get(a + b, none) for a, b in zip(word, word[1:])]
        while agenda and (best := min(agenda)) < none:
            i = agenda.index(best)
            piece = symbols[i] + symbols[i + 1]
            symbols[i : i + 2] = [piece]
            del agenda[i]
            if i:
                agenda[i - 1] = get(symbols[i - 1] + piece, none)
            if i < len(agenda):
                agenda[i] = get(piece + symbols[i + 1], none)
        return symbols

    def merge_long(self, word: str) -> list[str]:
        """The pieces of a long part, with the agenda in a heap.

        An entry is a pair's rank and its place in one integer. It is out of date when
        the symbols at that place no longer form a piece of that rank."""
        symbols: list[str] = list(word)
        rank, n = self.rank, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [rank[p] * n + i for i in range(n - 1) if (p := word[i : i + 2]) in rank]
        heapify(agenda)
        while agenda:
            best, i = divmod(heappop(agenda), n)
            j = after[i]
            if j >= n or not symbols[i] or rank.get(piece := symbols[i] + symbols[j]) != best:
                continue
            symbols[i], symbols[j] = piece, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get(piece + symbols[k])) is not None:
                    heappush(agenda, r * n + i)
            if (h := before[i]) >= 0 and (r := rank.get(symbols[h] + piece)) is not None:
                heappush(agenda, r * n + h)
        return [s for s in symbols if s]

    def merge(self, word: str) -> list[int]:
        """The ids of one part of a word."""
        out: list[int] = []
        for s in self.merge_short(word) if len(word) <= SHORT_PART else self.merge_long(word):
            if (found := self.ids.get(s)) is not None:
                out.append(found)
            else:
                out += [self.bytes[b] for b in s.encode()]
        return out

    def encode_word(self, word: str) -> list[int]:
        out: list[int] = []
        for part in self.break_up(word):
            if (ids := self.parts.get(part)) is None:
                ids = self.merge(part)
                if len(self.parts) < CACHED_WORDS:
                    self.parts[part] = ids
            out += ids
        return out

    def learn(self, new: list[str]) -> None:
        """Encode words not seen before and hold them against the library's answer.

        The library puts one space before every text but an empty one; these words
        already carry it."""
        for word, expected in zip(new, self.library.encode([w[1:] for w in new], num_threads=1)):
            ids = self.encode_word(word)
            if ids != expected and word != " ":
                raise ValueError(f"the merge agenda encodes {word!r} as {ids}, the library as {expected}")
            self.words[word[1:]] = pack(f"<{len(ids)}I", *ids)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids with begin and end, as little-endian unsigned 32-bit integers.

        No piece has a space after another character, so a run of spaces always starts a word."""
        split = []
        for text in texts:
            text = text.replace("▁", " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                split.append([w[1:] for w in _SPACED_WORDS.findall(" " + text)])
            else:
                split.append(text.split(" ") if text else [])
        used = set().union(*split)
        if new := [" " + w for w in used if w not in self.words]:
            self.learn(new)
        get = self.words.__getitem__
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        out = [begin + b"".join(map(get, words)) + end for words in split]
        if len(self.words) > CACHED_WORDS:  # frequent words are in any batch
            self.words = {w: self.words[w] for w in used}
        return out

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(1)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _round_trip(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for part in slices(batches, "text"):
            encoded = pieces.encode_batch([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(e) // 4 for e in encoded], pa.int64()),
                pa.array([_sha256(e) for e in encoded]), pa.array([_sha256(pieces.decode(e).encode()) for e in encoded]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def piece_round_trip(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens and digests of its ids and of the decoded text.

    Null and empty texts have only the begin and end ids. ``model_file`` defaults to
    the merge-type vocabulary in $TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_round_trip(model_file), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document into pieces and decode it again, as digests to compare."""
    return piece_round_trip(corpus_table(spark, base, "documents"))
