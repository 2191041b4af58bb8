"""Katz backoff language model over all words, counted and evaluated on the cluster.

Pairs of words that the training texts hold have Good-Turing discounted counts. What the
discounts free goes to unseen pairs through a backoff weight for each first word, which
makes every distribution sum to 1; below pairs, a word's own count decides.

Pairs are shuffled once. Every pair of a text goes to the bucket of its first word, packed
with the documents that hold it; pairs of the most common words are spread over all
buckets. A bucket so has all occurrences of its pairs: it counts those from training texts
and answers every document at once. Frequent words travel as small numbers.

A text's first words and last words are the same but for its start and end, which are
counted equally often. Sums over first words' counts are therefore taken over last words,
so a seen pair needs its own count alone, and only unseen pairs ask for a backoff weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table, stored
from larder.llm.text import mix, packed, slices, unpacked, words

FREQUENT = 500_000  # words that every task knows
BROADCAST = 200_000  # backoff weights that are joined without a shuffle
DISCOUNTED = 5  # pairs counted more often keep their whole count
HELD = 3_000_000  # tokens that a task gathers before it sends them on
BUCKET_ROWS, BUCKET_BYTES = 2_000_000, 16 << 20  # training tokens and bytes of text for each bucket
WORD = np.uint64(1 << 63)  # set in the hash of every word, clear in the numbers of frequent ones
END, START = mix(np.array([1, 2], np.uint64)) | WORD
SPREAD = np.uint64(0x9E3779B97F4A7C15)
TIMES = [f"times_{r}" for r in range(1, DISCOUNTED + 2)]  # how many pairs were seen once, twice and so on
ASKED = "bucket int, origin long, learns boolean, before binary, own binary, times binary, which binary, docs binary, totals binary"
FOUND = {
    "origin": pa.int64(), "docs": pa.binary(), "logs": pa.binary(), "seen": pa.binary(), "totals": pa.binary(),
    "doc_id": pa.int64(), "rare": pa.int64(), "known_pair": pa.bool_(), "backs_off": pa.int64(),
    "before": pa.int64(), "follower": pa.int64(), "n": pa.int64(), "covered": pa.int64(), **dict.fromkeys(TIMES, pa.int64()),
}
TOTALS = np.dtype([("doc", np.int64), ("tokens", np.int64), ("known", np.int64), ("log", np.float64)])
SUMS = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class Tokens(NamedTuple):
    key: np.ndarray  # every word and each text's end
    before: np.ndarray  # the word before it, or START
    text: np.ndarray
    size: np.ndarray  # tokens by text


def tokens_of(texts: pa.Array) -> Tokens:
    found = words(texts)
    key = np.insert(found.hashes | WORD, found.first[1:], END)
    size = np.diff(found.first) + 1
    before = np.roll(key, 1)
    before[np.cumsum(size) - size] = START
    return Tokens(key, before, np.repeat(np.arange(len(texts)), size), size)


def by_byte(a: np.ndarray) -> bytes:
    """Packed with all first bytes first, then all second ones, which takes less room for small numbers."""
    return packed(a.view(np.uint8).reshape(len(a), a.itemsize).T)


def from_bytes(value: pa.Scalar, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(unpacked(value, np.uint8).reshape(size, -1).T).view(kind).ravel()


class Frequent:
    """The most frequent words, numbered from the most frequent on."""

    def __init__(self, word: np.ndarray, n: np.ndarray):
        order = np.argsort(-n, kind="stable")
        self.word, self.n = word[order], n[order]
        self.number = np.argsort(self.word).astype(np.uint64)
        self.sorted = self.word[self.number]

    def numbered(self, word: np.ndarray) -> np.ndarray:
        """Numbers of frequent words; the others keep their hashes."""
        at = np.minimum(np.searchsorted(self.sorted, word), len(self.sorted) - 1)
        return np.where(self.sorted[at] == word, self.number[at], word)

    def hashes(self, code: np.ndarray) -> np.ndarray:
        """The reverse, as Spark's long."""
        return np.where(code < WORD, self.word[np.where(code < WORD, code, 0)], code).view(np.int64)

    def counts(self, code: np.ndarray) -> np.ndarray:
        """Training counts of frequent words, 0 for others."""
        return np.where(code < WORD, self.n[np.where(code < WORD, code, 0)], 0)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words in a task before they are shuffled."""
    held, size = [], 0

    def merged():
        word, n = map(np.concatenate, zip(*held))
        one, which = np.unique(word, return_inverse=True)
        return one, np.bincount(which, n).astype(np.int64)

    def batch(word, n):
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    for part in slices(batches, "text"):
        held.append(np.unique(tokens_of(part.column("text")).key, return_counts=True))
        size += len(held[-1][0])
        if size > HELD:
            held = [merged()]
            size = len(held[0][0])
            if size > HELD // 2:
                yield batch(*held[0])
                held, size = [], 0
    if held:
        yield batch(*merged())


def discounts(times: dict[int, int]) -> list[float]:
    """Good-Turing discounts by count, from the number of pairs seen once, twice and so on.

    Where these are too uneven for a discount between 0 and 1, the count stays whole."""
    out = [1.0] * (DISCOUNTED + 2)
    once = times.get(1, 0)
    tail = (DISCOUNTED + 1) * times.get(DISCOUNTED + 1, 0) / once if once else 1.0
    for r in range(1, DISCOUNTED + 1):
        if times.get(r, 0) and tail < 1:
            value = ((r + 1) * times.get(r + 1, 0) / (r * times[r]) - tail) / (1 - tail)
            out[r] = value if 0 < value < 1 else 1.0
    return out


def more_frequent(rows: DataFrame, most: int) -> Column:
    """Holds for at most ``most`` rows, those with the highest ``n``."""
    least = rows.select("n").orderBy(F.desc("n")).limit(most + 1).agg(F.min("n"), F.count(F.lit(1))).first()
    return F.col("n") > (least[0] if least[1] > most else 0)


def _asked(shared, buckets: int):
    """Pairs by bucket, each with the documents that hold it, and sums over frequent words by document."""

    def rows_of(held, learns):
        known = shared.value
        before, own, text, totals = (np.concatenate(c) for c in zip(*held))
        ids = totals["doc"]
        # Rare words are numbered after the frequent ones, so that one sort orders the pairs.
        rare = np.unique(np.concatenate([before[before >= WORD], own[own >= WORD]]))
        first, last = (np.where(w < WORD, w, np.searchsorted(rare, w).astype(np.uint64) + np.uint64(len(known.n))) for w in (before, own))
        order = np.argsort(first << np.uint64(32) | last, kind="stable")
        before, own, text = before[order], own[order], text[order]
        common = known.counts(before) > BUCKET_ROWS // 4
        bucket = (mix(before * SPREAD + np.where(common, own, 0)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        before, own, text = before[order], own[order], text[order]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[b], cuts[b + 1])
            u, v, t = before[part], own[part], text[part]
            new = np.flatnonzero(np.insert((u[1:] != u[:-1]) | (v[1:] != v[:-1]), 0, True))
            there = np.zeros(len(ids), bool)
            there[t] = True
            which = (np.cumsum(there) - 1)[t].astype(np.uint32)
            times = np.diff(np.append(new, len(u))).astype(np.uint32)
            columns = map(by_byte, (u[new], v[new], times, which, np.diff(ids[there], prepend=0)))
            rows.append((int(b), int(ids[0]), learns, *columns, None if rows else packed(totals)))
        types = (pa.int32(), pa.int64(), pa.bool_(), *[pa.binary()] * 6)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in ASKED.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, texts, size = shared.value, {True: [], False: []}, {True: 0, False: 0}, {True: 0, False: 0}
        for whole in slices(batches, "text"):
            for learns in (True, False):
                part = whole.filter(whole.column("learns") if learns else pc.invert(whole.column("learns")))
                if not part.num_rows:
                    continue
                tokens = tokens_of(part.column("text"))
                own = known.numbered(tokens.key)
                before = np.roll(own, 1)
                before[np.cumsum(tokens.size) - tokens.size] = known.numbered(np.array([START]))[0]
                n = known.counts(own)
                totals = np.empty(part.num_rows, TOTALS)
                totals["doc"], totals["tokens"] = part.column("doc_id").to_numpy(), tokens.size
                totals["known"], totals["log"] = (np.bincount(tokens.text, c, part.num_rows) for c in (n > 0, np.log10(n + 1.0)))
                held[learns].append((before, own, tokens.text + texts[learns], totals))
                texts[learns] += part.num_rows
                size[learns] += len(own)
                if size[learns] > HELD:
                    yield rows_of(held[learns], learns)
                    held[learns], texts[learns], size[learns] = [], 0, 0
        for learns, parts in held.items():
            if parts:
                yield rows_of(parts, learns)

    return run


def _found(**columns) -> pa.Table:
    size = len(next(iter(columns.values())))
    return pa.table({name: pa.array(columns[name], kind) if name in columns else pa.nulls(size, kind) for name, kind in FOUND.items()})


def _answers(shared, size: int):
    """What a bucket's pairs add to each document, and what they tell of their first words."""

    def pairs(row):
        before, own = (from_bytes(row[c], np.uint64) for c in ("before", "own"))
        return before, own, before * SPREAD + own, from_bytes(row["times"], np.uint32)

    def run(asked: pa.Table) -> pa.Table:
        known = shared.value
        rows = [{c: asked.column(c)[i] for c in asked.column_names} for i in range(asked.num_rows)]
        learnt = [pairs(row) for row in rows if row["learns"].as_py()]
        before, own, key, times = map(np.concatenate, zip(*learnt)) if learnt else (np.zeros(0, np.uint64),) * 4
        del learnt
        key, first, which = np.unique(key, return_index=True, return_inverse=True)
        n = np.bincount(which, times, len(key)).astype(np.int64)
        before, own = before[first], own[first]
        del first, which, times

        out = []
        word, which = np.unique(before, return_inverse=True)
        counted = np.bincount(which * (DISCOUNTED + 2) + np.minimum(n, DISCOUNTED + 2) - 1, minlength=len(word) * (DISCOUNTED + 2))
        counted = counted.reshape(len(word), DISCOUNTED + 2)
        covered = np.bincount(which, np.where(own < WORD, known.counts(own) + 1, 0), len(word)).astype(np.int64)
        seen = np.bincount(which, n, len(word)).astype(np.int64)
        out.append(_found(before=known.hashes(word), n=seen, covered=covered, **{c: counted[:, r] for r, c in enumerate(TIMES)}))
        out.append(_found(before=known.hashes(before[own >= WORD]), follower=own[own >= WORD].view(np.int64)))

        for row in rows:
            u, v, asks, times = pairs(row)
            text, docs = from_bytes(row["which"], np.uint32), np.cumsum(from_bytes(row["docs"], np.int64))
            count = np.zeros(len(asks), np.int64)
            if len(key):
                at = np.minimum(np.searchsorted(key, asks), len(key) - 1)
                count = np.where(key[at] == asks, n[at], 0)
            log = np.log10(np.where(count, count, (known.counts(v) + 1.0) / size))
            every = np.repeat(np.arange(len(asks)), times)
            low = np.bincount(text * np.int64(DISCOUNTED + 1) + np.where(count <= DISCOUNTED, count, 0)[every], minlength=len(docs) * (DISCOUNTED + 1))
            low = low.reshape(len(docs), DISCOUNTED + 1)[:, 1:].astype(np.uint32).ravel()
            answer = {"docs": by_byte(np.diff(docs, prepend=0)), "logs": by_byte(np.bincount(text, log[every], len(docs))), "seen": by_byte(low)}
            out.append(_found(origin=[row["origin"].as_py()], totals=[row["totals"].as_py()], **{c: [a] for c, a in answer.items()}))
            rare = (v >= WORD)[every]
            out.append(_found(doc_id=docs[text[rare]], rare=v[every[rare]].view(np.int64), known_pair=count[every[rare]] > 0))
            unseen = (count == 0)[every]
            out.append(_found(doc_id=docs[text[unseen]], backs_off=known.hashes(u[every[unseen]])))
        return pa.concat_tables(out).combine_chunks()

    return run


def _gathered(discount: list[float], size: int):
    """One row for each document of an origin, from the answers of all buckets."""
    less = np.log10(discount[1 : DISCOUNTED + 1])

    def run(answers: pa.Table) -> pa.Table:
        docs, sums = [], []
        for *answer, totals in zip(*(answers.column(c) for c in ("docs", "logs", "seen", "totals"))):
            doc, log, seen = map(from_bytes, answer, (np.int64, np.float64, np.uint32))
            docs.append(np.cumsum(doc))
            sums.append(np.column_stack([np.zeros((len(doc), 3)), log + seen.reshape(len(doc), DISCOUNTED) @ less]))
            if totals.is_valid:
                of = unpacked(totals, TOTALS)
                docs.append(of["doc"])
                sums.append(np.column_stack([of["tokens"], of["known"], of["log"] - of["tokens"] * math.log10(size), -of["log"]]))
        own, which = np.unique(np.concatenate(docs), return_inverse=True)
        columns = [np.bincount(which, c, len(own)) for c in np.concatenate(sums).T]
        return pa.table([own, *(c.astype(np.int64) for c in columns[:2]), *columns[2:]], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def _backoff_weights(found: DataFrame, single: DataFrame, discount: list[float], size: int) -> DataFrame:
    """Columns before, n and weight: what an unseen pair adds to the score for its first word."""
    pairs = found.filter("before is not null")
    rare = pairs.filter("follower is not null").select("before", F.col("follower").alias("word")).join(single, "word")
    rare = rare.select("before", F.lit(0).alias("n"), (F.col("n") + 1).alias("covered"), *(F.lit(0).alias(c) for c in TIMES))
    sums = pairs.filter("follower is null").select(rare.columns).unionByName(rare)
    sums = sums.groupBy("before").agg(*(F.sum(c).alias(c) for c in ("n", "covered", *TIMES)))
    freed = sum((F.col(c) * (r * (1 - discount[r])) for r, c in enumerate(TIMES[:DISCOUNTED], 1)), F.lit(0.0))
    # One more event than counted stands for something new, so unseen pairs always have a share.
    # Words that were never seen keep ``covered`` below 1.
    uncovered = F.greatest(1 - F.col("covered") / F.lit(float(size)), F.lit(1 / size))
    return stored(sums.select("before", "n", F.log10((freed + 1) / uncovered).alias("weight")), "backoff-weights")


def score_documents(documents: DataFrame, learns: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from documents for which ``learns`` holds. Tokens are lower-cased
    words and one end for each text; null and empty texts have the end alone. base_score
    adds one to every word's count; score is the model's log10 probability. Rows that
    repeat a doc_id are added up as one document; rows without a doc_id are left out.
    """
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    single = stored(texts.filter(learns).mapInArrow(_tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    ends = F.sum(F.when(F.col("word") == int(END.view(np.int64)), F.col("n")))
    totals = single.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"), ends.alias("texts")).first()
    total, size = totals.n or 0, (totals.n or 0) + totals.v + 1
    frequent = single.filter(more_frequent(single, FREQUENT)).toArrow()
    word, n = (np.append(frequent.column(c).to_numpy(), last) for c, last in (("word", START.view(np.int64)), ("n", totals.texts or 0)))
    shared = documents.sparkSession.sparkContext.broadcast(Frequent(word.view(np.uint64), n))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_ROWS), -(-text_bytes // BUCKET_BYTES))

    asked = texts.withColumn("learns", F.coalesce(learns, F.lit(False))).mapInArrow(_asked(shared, buckets), ASKED)
    kinds = {pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    found = asked.groupBy("bucket").applyInArrow(_answers(shared, size), ", ".join(f"{name} {kinds[kind]}" for name, kind in FOUND.items()))
    found = stored(found, "word-pairs")
    times = found.agg(*(F.sum(c) for c in TIMES)).first()
    discount = discounts({r: n or 0 for r, n in enumerate(times, 1)})
    weights = _backoff_weights(found, single, discount, size)

    sums = found.filter("origin is not null").select("origin", "docs", "logs", "seen", "totals").groupBy("origin").applyInArrow(_gathered(discount, size), SUMS)
    log = F.log10(F.col("n") + 1)
    rare = found.filter("rare is not null").select("doc_id", "known_pair", F.col("rare").alias("word")).join(single, "word")
    rare = rare.select("doc_id", F.lit(0).alias("n_tokens"), F.lit(1).alias("n_known"), log.alias("base_score"), F.when(F.col("known_pair"), -log).otherwise(0.0).alias("score"))
    # The weights of the most frequent words are broadcast, so that no task gets all that ask for a common word.
    unseen, common = found.filter("backs_off is not null").select("doc_id", F.col("backs_off").alias("before")), more_frequent(weights, BROADCAST)
    few = F.broadcast(weights.filter(common))
    unseen = unseen.join(few, "before").unionByName(unseen.join(few.select("before"), "before", "left_anti").join(weights.filter(~common), "before"))
    unseen = unseen.select("doc_id", *(F.lit(0).alias(c) for c in ("n_tokens", "n_known", "base_score")), F.col("weight").alias("score"))
    sums = sums.unionByName(rare).unionByName(unseen).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def held_out() -> Column:
    """A seventh of all ids, kept from the model to measure it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def run_score_documents(spark: SparkSession, base: str) -> DataFrame:
    """How well a language model learnt from the corpus predicts each document."""
    scored = score_documents(corpus_table(spark, base, "documents"), ~held_out())
    return scored.withColumn("held_out", held_out())
