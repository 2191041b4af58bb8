"""Passages that repeat across documents, found even where a few words differ.

Every word 5-gram is a seed. A seed that few documents have is matched with each
earlier one of them; a seed of many documents with the first, so that its matches grow
with its documents, not with their square. A passage may consist of text that is common
piece by piece, but not as a whole. So documents with many common seeds close together
get wide seeds as well: pairs of 5-grams ``WIDE`` words apart, which only documents with
more than a piece in common share, and runs of ``LEAST_WORDS`` words, so that no exact
passage is lost to another document that has parts of it.

Matches with the same document are chained in order, at a cost for gaps. The words
around each chain show whether it can be a passage, and those that can are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import corpus_table, rows_of, stored
from larder.llm.text import mix, packed, shingles, slices, unpacked, whole_groups, words

SEED_WORDS = 5
LEAST_WORDS = 50
IDENTITY = 0.75
GAP_COST = 0.02  # for each word skipped in either document; a seed is worth 1
FEW = 8  # documents that are all matched with each other over a seed they share
WIDE = 30  # words from one 5-gram of a wide seed to the other
COMMON = 20  # common seeds within a passage's length that ask for wide seeds
CROWD = 64  # documents that a task meets with one seed before it matches them itself
HELD = 400_000  # seeds that a task gathers before it sends them on, some 10 MB
BUCKET_BYTES = 8 << 20  # of text, whose seeds are matched at once
CHAINS = "doc_id long, source_id long, places binary, source_places binary, first int, last int, source_first int, source_last int"
SEEDS = "bucket int, seeds binary, docs binary, places binary, matches binary"
MATCHES = "doc_id long, source_id long, place int, source_place int"
SPANS = "doc_id long, start_word int, end_word int, source_id long, source_start int, source_end int, identity double"


def narrow_seeds(hashes: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """The seeds at each word, with the number of words that each covers: 5-grams."""
    return [(shingles(hashes, SEED_WORDS), SEED_WORDS)]


def wide_seeds(hashes: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Pairs of 5-grams ``WIDE`` words apart, and runs of ``LEAST_WORDS`` words."""
    grams = shingles(hashes, SEED_WORDS)
    return [(mix(grams[:-WIDE] * np.uint64(3) + grams[WIDE:]), SEED_WORDS + WIDE), (shingles(hashes, LEAST_WORDS), LEAST_WORDS)]


def _seeds(buckets: int, seeds_of: Callable[[np.ndarray], list[tuple[np.ndarray, int]]]):
    """All seeds of many documents, packed by bucket.

    Where a task alone meets more than ``CROWD`` documents with a seed, it matches them with
    the first of them and sends on only that one, so no bucket fills up with one seed."""

    def by_bucket(seed, doc, place):
        seed, doc, place = (np.concatenate(c) for c in (seed, doc, place))
        if (doc[1:] < doc[:-1]).any():
            order = np.argsort(doc, kind="stable")
            seed, doc, place = seed[order], doc[order], place[order]
        order = np.argsort(seed, kind="stable")  # by document and place within a seed
        seed, doc, place = seed[order], doc[order], place[order]
        new_seed = np.insert(seed[1:] != seed[:-1], 0, True)
        group = np.cumsum(new_seed) - 1
        new_doc = new_seed | np.insert(doc[1:] != doc[:-1], 0, True)
        crowded = (np.bincount(group, new_doc) > CROWD)[group]
        matches = match_seeds(seed[crowded], doc[crowded], place[crowded])
        keep = ~crowded | (doc == doc[new_seed][group])
        seed, doc, place = seed[keep], doc[keep], place[keep]
        bucket = (seed % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(cuts))
        # Half a hash tells the seeds of a bucket apart; the alignment drops the odd false match.
        blobs = []
        for c in ((seed >> np.uint64(32)).astype("<u4"), doc, place):
            c = c[order]
            blobs.append(pa.array([packed(c[cuts[b] : cuts[b + 1]]) for b in used], pa.binary()))
        # Matches made here pass through any bucket.
        own = [packed(np.stack(matches).astype(np.int64)) if len(matches[0]) and i == 0 else None for i in range(len(used))]
        return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *blobs, pa.array(own, pa.binary())], [f.split()[0] for f in SEEDS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches, "text"):
            found, ids = words(part.column("text")), part.column("doc_id").to_numpy()
            if len(found.hashes) < SEED_WORDS:
                continue
            text = np.repeat(np.arange(part.num_rows), np.diff(found.first))
            for seeds, covered in seeds_of(found.hashes):
                at = np.flatnonzero(text[: len(seeds)] == text[covered - 1 :])
                held.append((seeds[at], ids[text[at]], (at - found.first[text[at]]).astype("<i4")))
                size += len(at)
            if size > HELD:
                yield by_bucket(*zip(*held))
                held, size = [], 0
        if size:
            yield by_bucket(*zip(*held))

    return run


def match_seeds(seed: np.ndarray, doc: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Columns doc_id, source_id, place and source_place of the matches.

    Every place of a seed that more than ``FEW`` documents have is also given once with
    the source place -1."""
    order = np.argsort(seed)
    same = seed[order][1:] == seed[order][:-1]
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    order = order[np.lexsort((place[order], doc[order], seed[order]))]
    seed, doc, place = seed[order], doc[order], place[order]
    if not len(seed):
        return [doc, doc, place, place]
    new_seed = np.insert(seed[1:] != seed[:-1], 0, True)
    new_doc = new_seed | np.insert(doc[1:] != doc[:-1], 0, True)
    first = np.flatnonzero(new_doc)  # each document's first place of a seed
    times = np.diff(np.append(first, len(doc)))
    own = np.cumsum(new_doc) - 1
    group = np.cumsum(new_seed) - 1
    start = own[new_seed]  # each seed's first document, as an index of ``first``
    rank, many = own - start[group], np.diff(np.append(start, len(first)))[group] > FEW
    # Where one word follows itself again and again, its first seed stands for all.
    fresh = new_doc | np.insert(place[1:] != place[:-1] + 1, 0, True)
    found = [(np.flatnonzero(many), None)]
    for k in range(FEW - 1):
        at = np.flatnonzero(fresh & (rank > k) & ~many if k else fresh & (rank > 0))
        # A seed's second place in a document meets its second in the other, so texts that repeat themselves stay in step.
        source = start[group[at]] + k
        found.append((at, first[source] + np.minimum(at - first[own[at]], times[source] - 1)))
    at = np.concatenate([a for a, _ in found])
    source = np.concatenate([a if b is None else b for a, b in found])
    source_place = place[source]
    source_place[: len(found[0][0])] = -1
    return [doc[at], doc[source], place[at], source_place]


def _matched(bucket: pa.Table) -> pa.Table:
    read = lambda column, kind: np.concatenate([unpacked(v, kind) for v in bucket.column(column)])
    found = match_seeds(read("seeds", "<u4"), read("docs", np.int64), read("places", "<i4"))
    made = [unpacked(v, np.int64).reshape(4, -1) for v in bucket.column("matches") if v.is_valid]
    columns = [np.concatenate([f, *(m[i] for m in made)]) for i, f in enumerate(found)]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "source_id", "place", "source_place"])


def chains(place: list[int], source: list[int]) -> list[list[int]]:
    """Split matches, sorted by ``place``, into chains that ascend in both documents.

    A Fenwick tree over the source positions gives each match its best predecessor."""
    ranks = sorted(set(source))
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ranks) + 1)
    score, before = [0.0] * len(place), [-1] * len(place)
    for i, (x, y) in enumerate(zip(place, source)):
        way = GAP_COST * (x + y)
        rank = bisect_left(ranks, y)
        best, k = (-1e18, -1), rank
        while k:
            best = max(best, tree[k])
            k &= k - 1
        score[i] = 1.0
        if best[0] - way > 0:
            score[i] += best[0] - way
            before[i] = best[1]
        mine, k = (score[i] + way, i), rank + 1
        while k < len(tree):
            if tree[k] < mine:
                tree[k] = mine
            k += k & -k
    used, found = [False] * len(place), []
    for i in sorted(range(len(place)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each document; one without places marks a document with many common seeds close together."""
    for table in whole_groups(batches, "doc_id"):
        doc, other, place, source = (table.column(c).to_numpy() for c in ("doc_id", "source_id", "place", "source_place"))
        common = source < 0
        seen, at = doc[common], place[common]
        n = COMMON - 1
        marked = np.unique(seen[n:][(seen[n:] == seen[:-n]) & (at[n:] - at[:-n] <= LEAST_WORDS - SEED_WORDS)])
        rows = [(d, d, b"", b"", 0, 0, 0, 0) for d in marked.tolist()]
        # Two kinds of seeds may say the same.
        again = np.append(False, (doc[1:] == doc[:-1]) & (other[1:] == other[:-1]) & (place[1:] == place[:-1]) & (source[1:] == source[:-1]))[: len(doc)]
        fresh = ~common & ~again
        doc, other, place, source = doc[fresh], other[fresh], place[fresh], source[fresh]
        # Seeds that follow each other word by word overlap: one in SEED_WORDS and the last say the same.
        on = (doc[1:] == doc[:-1]) & (other[1:] == other[:-1]) & (place[1:] == place[:-1] + 1) & (source[1:] == source[:-1] + 1)
        begins, ends = np.insert(~on, 0, True)[: len(doc)], np.append(~on, True)[: len(doc)]
        at = np.arange(len(doc))
        keep = ends | ((at - np.maximum.accumulate(np.where(begins, at, 0))) % SEED_WORDS == 0)
        doc, other, place, source = doc[keep], other[keep], place[keep], source[keep]
        cuts = np.flatnonzero((doc[1:] != doc[:-1]) | (other[1:] != other[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(doc)]) if len(doc) else ():
            x, y = place[a:b], source[a:b]
            for chain in chains(x.tolist(), y.tolist()) if b - a > 1 else [[0]]:
                shift = (x[chain[-1]] - x[chain[0]]) - (y[chain[-1]] - y[chain[0]])
                # Two seeds with so many words put in between are no passage of ``LEAST_WORDS`` together, but each may be in one.
                for part in [[i] for i in chain] if len(chain) == 2 and abs(shift) > (1 - IDENTITY) * LEAST_WORDS else [chain]:
                    p, q = x[part], y[part]
                    # Without a shift, the words around the first of two seeds show those around the other.
                    end = 0 if len(part) == 2 and not shift else -1
                    rows.append((int(doc[a]), int(other[a]), p.astype("<i4").tobytes(), q.astype("<i4").tobytes(), p[0], p[end], q[0], q[end]))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), *[pa.int32()] * 4)
        names = [f.split()[0] for f in CHAINS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 8, types)], names)


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One byte from 128 on for each word, enough to see whether words may agree."""
    for part in slices(batches, "text"):
        found = words(part.column("text"))
        codes = (found.hashes >> np.uint64(57)).astype(np.uint8) | 128
        each = [codes[a:b].tobytes() for a, b in zip(found.first, found.first[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(each, pa.binary())], ["doc_id", "letters"])


def around(first: str, last: str, filler: str) -> Column:
    """The ``LEAST_WORDS`` letters before the place ``first`` and after the seed at ``last``."""
    n = LEAST_WORDS
    return F.expr(
        f"concat(lpad(substring(letters, greatest({first} - {n}, 0) + 1, least({first}, {n})), {n}, X'{filler}'), "
        f"rpad(substring(letters, {last} + {SEED_WORDS + 1}, {n}), {n}, X'{filler}'))"
    )


def may_reach(equal: np.ndarray) -> np.ndarray:
    """How many words ``extension`` may add at most, for rows of words that agree or not."""
    gain = np.cumsum(np.where(equal, 1, -1).astype(np.int16), axis=1)
    return np.where(gain[:, -1] >= 0, equal.shape[1], np.where(gain.max(1) > 0, gain.argmax(1) + 1, 0))


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains that are a passage if all words between their seeds agree."""
    for batch in batches:
        near, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 2 * LEAST_WORDS) for c in ("near", "source_near"))
        equal = near == other
        reach = may_reach(equal[:, LEAST_WORDS - 1 :: -1]) + may_reach(equal[:, LEAST_WORDS:])
        keep = reach + batch.column("span").to_numpy() >= LEAST_WORDS
        yield batch.select(["doc_id", "source_id", "places", "source_places"]).filter(pa.array(keep))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        found = words(part.column("text"))
        codes = (found.hashes >> np.uint64(32)).astype("<u4")
        each = [codes[a:b].tobytes() for a, b in zip(found.first, found.first[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(each, pa.binary())], ["doc_id", "words"])


def extension(x: np.ndarray, y: np.ndarray, cost: int) -> tuple[int, int]:
    """How many words two sequences go on together, and how many of them agree.

    They end where the agreeing words exceed ``cost`` times the others by most."""
    n = min(len(x), len(y))
    equal = x[:n] == y[:n]
    if not equal.any():
        return 0, 0
    gain = np.cumsum(np.where(equal, 1, -cost))
    best = int(gain.argmax())
    return (best + 1, int(equal[: best + 1].sum())) if gain[best] > 0 else (0, 0)


def align(x: np.ndarray, y: np.ndarray, places: np.ndarray, sources: np.ndarray, cost: int = 3) -> tuple[int, int, int, int, float]:
    """Ranges of the passage in both word sequences and the share of words that agree.

    The chain's seeds are fixed points; only the words between them are aligned."""
    a, b = int(places[0]), int(sources[0])
    i, j = a, b
    before, same = extension(x[:a][::-1], y[:b][::-1], cost)
    a, b = a - before, b - before
    for p, q in zip(places.tolist(), sources.tolist()):
        if p < i or q < j:
            continue  # overlaps the seed before
        left, right = x[i:p], y[j:q]
        if len(left) == len(right):
            same += int((left == right).sum())
        elif len(left) and len(right):
            matcher = SequenceMatcher(None, left.tolist(), right.tolist(), autojunk=False)
            same += sum(m.size for m in matcher.get_matching_blocks())
        same += SEED_WORDS
        i, j = p + SEED_WORDS, q + SEED_WORDS
    after, more = extension(x[i:], y[j:], cost)
    return a, i + after, b, j + after, (same + more) / max(i + after - a, j + after - b)


def passages_along(x: np.ndarray, y: np.ndarray, places: np.ndarray, sources: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """The passages of a chain, which is split at its widest gap where too few words agree."""
    found, open_chains = [], [(places, sources)]
    while open_chains:
        p, q = open_chains.pop()
        a, b, c, d, identity = align(x, y, p, q)
        if min(b - a, d - c) < LEAST_WORDS:  # changed words near an end may have cut it short
            a, b, c, d, identity = align(x, y, p, q, 1)
        if min(b - a, d - c) >= LEAST_WORDS and identity >= IDENTITY:
            found.append((a, b, c, d, identity))
        elif identity < IDENTITY and len(p) > 1:
            cut = int(np.maximum(np.diff(p), np.diff(q)).argmax()) + 1
            open_chains += [(p[:cut], q[:cut]), (p[cut:], q[cut:])]
    return found


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, other, x, y, chains in zip(*(batch.column(c) for c in ("doc_id", "source_id", "words", "source_words", "chains"))):
            x, y = np.frombuffer(x.as_buffer(), "<u4"), np.frombuffer(y.as_buffer(), "<u4")
            for c in chains.as_py():
                found = passages_along(x, y, np.frombuffer(c["places"], "<i4"), np.frombuffer(c["source_places"], "<i4"))
                rows += [(doc.as_py(), a, b, other.as_py(), c, d, identity) for a, b, c, d, identity in found]
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
        names = [f.split()[0] for f in SPANS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, types)], names)


def _chains(matches: DataFrame, name: str) -> DataFrame:
    ordered = matches.repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "place", "source_place")
    return stored(ordered.mapInArrow(_chained, CHAINS), name)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per passage that an earlier document (by doc_id) also has.

    Columns: doc_id, start_word, end_word, source_id, source_start, source_end and
    identity, the share of words that agree. Passages have at least ``LEAST_WORDS``
    words and an identity of at least ``IDENTITY``; one that lies within another of its
    document is left out. Word positions count from 0; ends are exclusive. Repeats within
    one document are not reported. Null, empty and short texts, and rows with a null
    doc_id, have no passages; rows that repeat a doc_id are taken as one document.
    """
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def chained_by(seeds_of: Callable[[np.ndarray], list[tuple[np.ndarray, int]]], texts: DataFrame, name: str) -> DataFrame:
        return _chains(texts.mapInArrow(_seeds(buckets, seeds_of), SEEDS).groupBy("bucket").applyInArrow(_matched, MATCHES), name)

    chained = chained_by(narrow_seeds, texts, "chains")
    marked = stored(chained.filter("doc_id = source_id").select("doc_id"), "common-documents")
    wide = chained_by(wide_seeds, rows_of(texts, marked, "doc_id"), "wide-chains")
    chained = chained.unionByName(wide).filter("doc_id != source_id")

    letters = stored(texts.mapInArrow(_letters, "doc_id long, letters binary"), "letters").dropDuplicates(["doc_id"])
    near = chained.join(letters, "doc_id").select(*chained.columns, around("first", "last", "00").alias("near"))
    near = near.join(letters.withColumnRenamed("doc_id", "source_id"), "source_id").select(
        "doc_id", "source_id", "places", "source_places", (F.least(F.expr("last - first"), F.expr("source_last - source_first")) + SEED_WORDS).alias("span"),
        "near", around("source_first", "source_last", "01").alias("source_near"),
    )
    chained = stored(near.mapInArrow(_promising, "doc_id long, source_id long, places binary, source_places binary"), "promising-chains")

    ids = stored(chained.select("doc_id").union(chained.select("source_id")).distinct(), "chained-documents")
    sequences = stored(rows_of(texts, ids, "doc_id").mapInArrow(_sequences, "doc_id long, words binary"), "word-sequences").dropDuplicates(["doc_id"])
    sources = sequences.select(F.col("doc_id").alias("source_id"), F.col("words").alias("source_words"))
    pairs = chained.groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("places", "source_places")).alias("chains"))
    spans = pairs.join(sequences, "doc_id").join(sources, "source_id").mapInArrow(_aligned, SPANS)
    wider = Window.partitionBy("doc_id").orderBy("start_word", F.desc("end_word"), F.desc("identity"), "source_id", "source_start")
    reached = F.max("end_word").over(wider.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("reached", reached).filter("reached is null or reached < end_word").drop("reached")


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with the given word ranges cut from their texts and n_chars updated."""
    ranges_of = "cuts"
    while ranges_of in documents.columns:
        ranges_of += "_"
    ranges = stored(spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start_word", "end_word"))).alias(ranges_of)), "cuts")
    schema = documents.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = words(part.column("text"))
            texts = part.column("text").to_pylist()
            for i, cuts in enumerate(part.column(ranges_of).to_pylist()):
                if cuts:
                    raw, base, first = texts[i].encode(), found.offsets[i], found.first[i]
                    kept, at = [], 0
                    for c in cuts:
                        begin, end = found.start[first + c["start_word"]] - base, found.end[first + c["end_word"] - 1] - base
                        kept.append(raw[at : max(at, begin)])
                        at = max(at, end)
                    texts[i] = b"".join([*kept, raw[at:]]).decode().strip()
            part = part.drop_columns([ranges_of])
            part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, part.column("text").type))
            if "n_chars" in part.schema.names:
                n = part.schema.get_field_index("n_chars")
                part = part.set_column(n, "n_chars", pa.array([None if t is None else len(t) for t in texts], part.column(n).type))
            yield part

    small = ranges.count() <= 200_000
    joined = documents.join(ranges.hint("broadcast") if small else ranges, "doc_id", "left")
    changed = joined.filter(F.col(ranges_of).isNotNull()).select(*documents.columns, ranges_of).mapInArrow(cut, schema)
    return joined.filter(F.col(ranges_of).isNull()).select(*documents.columns).unionByName(changed)


def run_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of fifty words and more that documents share, each with its first source."""
    return repeated_passages(corpus_table(spark, base, "documents"))
