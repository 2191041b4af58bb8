"""The language model against its definition in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from larder.llm import katz
from larder.llm.katz import discounts, score_documents
from larder.plans.common import ensure_checkpoint_dir


def sentences(n):
    r = random.Random(6)
    vocabulary = [f"v{i}" for i in range(40)]
    out = []
    for _ in range(n):
        now, text = r.randrange(40), []
        for _ in range(r.randint(1, 40)):
            now = (now * 7 + min(int(r.expovariate(0.8)), 39)) % 40
            text.append(vocabulary[now])
        out.append(" ".join(text))
    return out


def split(text):
    """The text's words and its end."""
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


class PlainKatz:
    """The model by its definition, from counts in dictionaries."""

    def __init__(self, texts):
        tokens = [split(t) for t in texts]
        self.words = Counter(w for ws in tokens for w in ws)
        self.pairs = Counter(p for ws in tokens for p in zip(["<start>", *ws], ws))
        self.size = sum(self.words.values()) + len(self.words) + 1
        self.discount = discounts(Counter(self.pairs.values()))
        self.after = defaultdict(dict)
        for (before, word), n in self.pairs.items():
            self.after[before][word] = n

    def alone(self, word):
        return (self.words[word] + 1) / self.size

    def probability(self, before, word):
        after = self.after.get(before, {})
        if not after:
            return self.alone(word)
        kept = {w: n * self.discount[min(n, katz.DISCOUNTED + 1)] / (sum(after.values()) + 1) for w, n in after.items()}
        return kept[word] if word in kept else (1 - sum(kept.values())) * self.alone(word) / (1 - sum(map(self.alone, after)))

    def score(self, text):
        ws = split(text)
        return sum(math.log10(self.probability(*p)) for p in zip(["<start>", *ws], ws))


def test_scores_equal_the_plain_model(make_documents, monkeypatch):
    monkeypatch.setattr(katz, "FREQUENT", 25)  # most words are then looked up in tables
    monkeypatch.setattr(katz, "BUCKET_ROWS", 30)
    r = random.Random(2)
    texts = [" ".join(f"V{int(r.paretovariate(0.8))}" for _ in range(r.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "v1 never seen v2", "never never"]
    plain = PlainKatz([t for i, t in enumerate(texts) if i % 3])
    assert any(d < 1 for d in plain.discount)
    rows = score_documents(make_documents(texts), F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert math.isclose(r.score, plain.score(texts[r.doc_id]), rel_tol=1e-9)
    for before in ["<start>", "v1", "v7", "unknown"]:
        assert math.isclose(sum(plain.probability(before, w) for w in [*plain.words, "unknown"]), 1, rel_tol=1e-9)


def test_base_scores_and_odd_texts(make_documents, odd_texts, monkeypatch):
    monkeypatch.setattr(katz, "FREQUENT", 35)
    monkeypatch.setattr(katz, "BUCKET_ROWS", 30)
    texts = odd_texts + sentences(600)
    tokens = [split(t) for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 3 for w in ws)
    total = sum(counts.values())
    rows = score_documents(make_documents(texts), F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0
    unseen = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id >= len(odd_texts)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_nothing_to_learn_from(make_documents):
    rows = score_documents(make_documents(["a b", None]), F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(0, 3, 0, 0), (1, 1, 0, 0)}
    assert score_documents(make_documents(["a"]).limit(0), F.lit(True)).count() == 0


def test_disk_stays_in_proportion_to_the_texts(spark, make_documents):
    """Shuffled and stored files together."""
    folders = [Path(spark.conf.get("spark.local.dir")), Path(ensure_checkpoint_dir(spark).removeprefix("file:"))]

    def files():
        return {f: f.stat().st_size for folder in folders for f in folder.rglob("*") if f.is_file()}

    r = random.Random(5)
    texts = [" ".join(f"w{int(r.paretovariate(0.3)) % 50_000}" for _ in range(300)) for _ in range(2000)]
    before = files()
    assert score_documents(make_documents(texts), F.col("doc_id") % 7 != 0).count() == len(texts)
    written = sum(size for f, size in files().items() if f not in before)
    assert written < 3 * sum(map(len, texts))
