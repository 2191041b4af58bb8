"""Toxicity of texts from averaged subword embeddings and a linear softmax.

A text is the bag of its distinct words' character n-grams, word boundaries
included, so a misspelling shares most n-grams with the word it stands for, and a
word repeated without end counts once. N-grams are hashed to a fixed number of
embeddings, which are trained together with the softmax in numpy. Long texts are
judged passage by passage and take the highest score, so length does not hide abuse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from larder.llm.tables import corpus_table
from larder.llm.text import LOWER, mix, powers, shingles, slices, text_bytes, words

GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
PASSAGE_WORDS = 400
STEPS = 300
DECAY = 1e-3
# Likelihood ratio (twice its logarithm) from which a bucket is trained; chance alone
# reaches it about once in ten million buckets.
SIGNIFICANT = 28.0
TRAINING_ROWS = 6_000
TRAINING_BYTES = 12_000
TEXTS_AT_ONCE = 100  # a text takes many times its size in memory while it is cut into words
THRESHOLD = 0.7
# ASCII signs and white space only part words; letters, digits and all other bytes form them.
_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_FOLD = np.where(_LETTER, LOWER, 32).astype(np.uint64)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each passage's distinct words, folded to letters with a boundary on either side;
    the index of each byte's passage; the index of each passage's text."""
    raw, offsets = text_bytes(texts)
    data = np.insert(_FOLD[raw], offsets, 32)  # a boundary before every text and after the last
    letter = data != 32
    start = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    end = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    if not len(start):
        return data[:0], start, start
    text = np.searchsorted(offsets + np.arange(len(offsets)), start, "right") - 1
    first_word = np.searchsorted(text, text)
    opens = (np.arange(len(text)) - first_word) % PASSAGE_WORDS == 0
    passage = np.cumsum(opens) - 1
    place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]])))
    np.minimum(place, int((end - start).max()), out=place)
    code = np.add.reduceat(np.where(letter, data + np.uint64(1), np.uint64(0)) * powers(int(place.max()) + 1)[place], start)
    _, first = np.unique(mix(mix(code) + passage.astype(np.uint64)), return_index=True)
    first.sort()
    size = end[first] - start[first] + 2
    at = np.arange(size.sum()) + np.repeat(start[first] - 1 - (np.cumsum(size) - size), size)
    return data[at], np.repeat(passage[first], size), text[opens]


def subwords(data: np.ndarray, passage: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the buckets of all n-grams and their passages.

    An n-gram has letters, with a word's boundary at most at its first and last place."""
    letter = data != 32
    value, inner = data, np.ones(len(data), bool)
    for n in range(2, max(GRAMS) + 1):
        value = value[:-1] * np.uint64(0x100000001B3) + data[n - 1 :]
        inner = inner[:-1] if n == 2 else inner[:-1] & letter[n - 2 : len(data) - 1]
        if n in GRAMS:
            at = np.flatnonzero(inner)
            yield (mix(value[at] + np.uint64(n)) & np.uint64(BUCKETS - 1)).astype(np.int32), passage[at]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Model:
    """Embeddings and softmax folded into one weight for each bucket: the mean of a
    passage's embeddings times the softmax's difference is the mean of these weights."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, texts: pa.Array) -> np.ndarray:
        data, passage, owner = distinct_words(texts)
        total, count = np.zeros(len(owner)), np.zeros(len(owner))
        for bucket, at in subwords(data, passage) if len(data) else ():
            total += np.bincount(at, self.weights[bucket], len(owner))
            count += np.bincount(at, minlength=len(owner))
        lead = np.full(len(texts), -np.inf)
        np.maximum.at(lead, owner, total / np.maximum(count, 1))
        return sigmoid(np.where(np.isinf(lead), 0, lead) + self.bias)


def originals(texts: pa.Array) -> np.ndarray:
    """Indexes of the texts that are no copy or near copy of an earlier one.

    Copies carry one judgement many times over and would make its words look telling."""
    kept = []
    turns = powers(10)[1:9, None]
    seen: list[set[int]] = [set() for _ in turns]
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        found = words(texts.slice(at, TEXTS_AT_ONCE))
        for i, (a, b) in enumerate(zip(found.first, found.first[1:]), at):
            runs = shingles(found.hashes[a:b], 5)
            lowest = mix(runs * turns).min(1).tolist() if len(runs) else [0] * len(turns)
            if not any(x in s for x, s in zip(lowest, seen)):
                kept.append(i)
            for x, s in zip(lowest, seen):
                s.add(x)
    return np.array(kept, np.int64)


def significant(met: np.ndarray, bad: np.ndarray, rate: float) -> np.ndarray:
    """Which buckets split toxic from other texts beyond chance, by a likelihood-ratio test.

    ``met`` and ``bad`` count the texts and the toxic texts that have each bucket."""
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.nan_to_num(bad * np.log(bad / (met * rate))) + np.nan_to_num((met - bad) * np.log((met - bad) / (met * (1 - rate)))))
    return ratio > SIGNIFICANT


def bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A few texts at a time: the passage and bucket of every n-gram, and each passage's text."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        data, passage, owner = distinct_words(texts.slice(at, TEXTS_AT_ONCE))
        if len(data):
            found = list(subwords(data, passage))
            yield np.concatenate([i for _, i in found]), np.concatenate([b for b, _ in found]), owner + at


def train(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit embeddings and softmax by Adam on the mean log loss of all passages.

    Only buckets whose share of toxic texts is beyond chance are trained; all others
    keep a weight of 0, so the model does not learn rare words by heart. The texts are
    read twice, so only the n-grams of these buckets are held in memory."""
    first = originals(texts)
    texts, labels = texts.take(pa.array(first)), toxic[first]
    rate = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 1e-3
    if not 0 < labels.sum() < len(labels):
        return Model(np.zeros(BUCKETS), np.log(rate / (1 - rate)))
    met, bad = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for at, bucket, owner in bags(texts):
        pair = np.unique(owner[at].astype(np.int64) * BUCKETS + bucket)
        met += np.bincount(pair % BUCKETS, minlength=BUCKETS)
        bad += np.bincount(pair % BUCKETS, labels[pair // BUCKETS], BUCKETS)
    telling = significant(met, bad, rate)
    kept, sizes, owners, n = [], [], [], 0
    for at, bucket, owner in bags(texts):
        sizes.append(np.bincount(at, minlength=len(owner)))
        chosen = telling[bucket]
        pair, times = np.unique(at[chosen].astype(np.int64) * BUCKETS + bucket[chosen], return_counts=True)
        kept.append((pair // BUCKETS + n, pair % BUCKETS, times))
        owners.append(owner)
        n += len(owner)
    if not n:
        return Model(np.zeros(BUCKETS), np.log(rate / (1 - rate)))
    at, bucket, times = (np.concatenate(c) for c in zip(*kept))
    size, toxic = np.concatenate(sizes), labels[np.concatenate(owners)]
    rate = min(max(toxic.mean(), 1e-6), 1 - 1e-6)
    met = np.bincount(bucket, minlength=BUCKETS)
    # One unit is a bucket's usual share of a passage that has it.
    share = times / size[at]
    scale = np.sqrt(np.maximum(met, 1) / np.maximum(np.bincount(bucket, share**2, BUCKETS), 1e-12)) * telling
    share *= scale[bucket]
    random = np.random.default_rng(7)
    params = [random.normal(0, 1e-3, (BUCKETS, DIMENSIONS)), random.normal(0, 0.3, (DIMENSIONS, 2)), np.log([1 - rate, rate])]
    rows = np.flatnonzero(telling)
    place = np.cumsum(telling) - 1
    bucket, params[0] = place[bucket], params[0][rows]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        embedding, softmax, bias = params
        # With two classes the softmax depends on the difference of the logits alone.
        turn = softmax[:, 1] - softmax[:, 0]
        lead = np.bincount(at, share * (embedding @ turn)[bucket], n) + bias[1] - bias[0]
        error = (sigmoid(lead) - toxic) / n
        pull = np.bincount(bucket, share * error[at], len(rows))
        slopes = [np.outer(pull, turn) + DECAY * embedding, np.outer(embedding.T @ pull, [-1, 1]), error.sum() * np.array([-1, 1])]
        for p, slope, m, v in zip(params, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    embedding, softmax, bias = params
    weights = np.zeros(BUCKETS)
    weights[rows] = embedding @ (softmax[:, 1] - softmax[:, 0]) * scale[rows]
    return Model(weights, bias[1] - bias[0])


def fit_toxicity(documents: DataFrame, labels: DataFrame, may_learn: Column) -> Model:
    """Learn from at most ``TRAINING_ROWS`` labelled documents of up to ``TRAINING_BYTES``
    bytes, picked by a hash of their id. ``may_learn`` is a condition on doc_id."""
    known = labels.filter(may_learn & F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter(F.octet_length("text") <= TRAINING_BYTES)
    # Ids are picked first; only the chosen documents' texts reach the driver.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    column = sample.column("text").combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return train(column, sample.column("toxic").to_numpy().astype(float))


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """The documents with a last column ``score`` (0 to 1), which replaces one of that name.
    Empty and null texts score by the bias alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.append_column("score", pa.array(model.score(part.column("text"))))

    documents = documents.drop("score")
    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField("score", DoubleType())]))


def held_out() -> Column:
    """A third of all ids, set aside to measure the model on texts it never saw."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from ``THRESHOLD`` on)."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = score_texts(texts, fit_toxicity(texts, labels, ~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return toxicity(corpus_table(spark, base, "documents"), corpus_table(spark, base, "labels"))
