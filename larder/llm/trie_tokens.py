"""Token counts under a unigram vocabulary, without building the tokens.

Distinct words of a slice of texts go into a trie. A forward pass over its levels
finds each prefix's best segmentation once, however many words share it, and the
terminal nodes hold the words' token counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table
from larder.llm.text import mix, powers, slices, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0
_FACTOR = powers(2)[1]
_FILTER_BITS = 20


class Level(NamedTuple):
    score: np.ndarray  # best sum of log probabilities up to each node
    tokens: np.ndarray  # number of pieces in that segmentation
    code: np.ndarray  # hash of the prefix
    parent: np.ndarray


def vocabulary(model_file: str) -> dict[bytes, float]:
    """Pieces with log probabilities by Zipf's law over their order; a space stands for the word mark."""
    import sentencepiece

    lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(lib.get_piece_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
    total = np.log(np.sum(1 / np.arange(1, len(ids) + 1)))
    return {lib.id_to_piece(i).replace("▁", " ").encode(): float(-np.log(k + 1) - total) for k, i in enumerate(ids)}


class UnigramCounter:
    def __init__(self, pieces: dict[bytes, float]):
        # Words have a space only in front, so pieces with one elsewhere never fit.
        pieces = {p: s for p, s in pieces.items() if p and b" " not in p[1:]}
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        codes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            code = 0
            for byte in piece:
                code = (code * int(_FACTOR) + byte + 1) % (1 << 64)
            codes[i] = code
        order = np.argsort(codes)
        self.codes, self.scores = codes[order], np.array(list(pieces.values()))[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slot(codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return mix(codes) >> np.uint64(64 - _FILTER_BITS)

    def _extend(self, code: np.ndarray, parent: np.ndarray, levels: list[Level]) -> Level:
        """The nodes of the next level, each with the best last piece; the shortest among equals."""
        score, tokens = levels[-1].score[parent] + self.unknown, levels[-1].tokens[parent] + 1
        up = parent
        for back, level in enumerate(reversed(levels), 1):
            piece = code - level.code[up] * powers(back + 1)[back]
            at = np.flatnonzero(self.maybe[self._slot(piece)])
            place = np.minimum(np.searchsorted(self.codes, piece[at]), len(self.codes) - 1)
            hit = self.codes[place] == piece[at]
            at, place = at[hit], place[hit]
            reached = level.score[up[at]] + self.scores[place]
            better = reached > score[at]
            at = at[better]
            score[at], tokens[at] = reached[better], level.tokens[up[at]] + 1
            up = level.parent[up]
        return Level(score, tokens, code, parent)

    def count(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Tokens of each word, given as byte ranges of ``data``."""
        # Neighbours share trie nodes; beyond 16 bytes they may miss a shared one, which costs time only.
        reach = start[:, None] + np.arange(16)
        head = np.where(np.arange(16) < size[:, None], data[np.minimum(reach, len(data) - 1)], 0).astype(np.uint8)
        keys = head.view(">u8").astype(np.uint64)
        alive = np.lexsort((keys[:, 1], keys[:, 0]))
        node, out = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        zero = np.zeros(1, np.int64)
        levels = [Level(np.zeros(1), zero, np.zeros(1, np.uint64), zero)]
        depth = 0
        while len(alive := alive[size[alive] > depth]):
            parent, byte = node[alive], data[start[alive] + depth]
            new = np.ones(len(alive), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (byte[1:] != byte[:-1])
            node[alive] = np.cumsum(new) - 1
            parent = parent[new]
            code = levels[-1].code[parent] * _FACTOR + byte[new].astype(np.uint64) + np.uint64(1)
            levels = [*levels[-self.longest + 1 :], self._extend(code, parent, levels)] if self.longest > 1 else [self._extend(code, parent, levels)]
            depth += 1
            ended = alive[size[alive] == depth]
            out[ended] = levels[-1].tokens[node[ended]]
        return out

    def count_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and words of each text. A word is a space and all up to the next; each
        text starts with one, as the vocabulary expects. An empty text has neither."""
        raw, offsets = text_bytes(texts)
        data = np.insert(raw, offsets[:-1], 32)
        start = np.flatnonzero(data == 32)
        if not len(start):
            return np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        size = np.diff(np.append(start, len(data)))
        place = np.arange(len(data)) - np.repeat(start, size)
        codes = mix(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers(int(size.max()))[place], start))
        _, first, which = np.unique(codes, return_index=True, return_inverse=True)
        tokens = self.count(data, start[first], size[first])[which]
        text = np.searchsorted(offsets[:-1] + np.arange(len(texts)), start, "right") - 1
        filled = np.diff(offsets) > 0
        return tuple(np.where(filled, np.bincount(text, w, len(texts)), 0).astype(np.int64) for w in (tokens, None))


@lru_cache(1)
def counter(model_file: str) -> UnigramCounter:
    return UnigramCounter(vocabulary(model_file))


def count_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens and n_words.

    Each word takes the segmentation with the highest sum of log probabilities; a byte
    that no piece covers is one token. Null and empty texts have none. ``model_file``
    defaults to the piece vocabulary in $TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tokens, n_words = counter(model_file).count_texts(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(tokens), pa.array(n_words)], ["doc_id", "n_tokens", "n_words"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, n_words long")


def run_count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How many tokens each document has, for budgets and mixing weights."""
    return count_tokens(corpus_table(spark, base, "documents"))
