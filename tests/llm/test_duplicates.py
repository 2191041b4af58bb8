"""Exact and near duplicates against comparisons of all pairs."""

import hashlib
import random
import re
from collections import defaultdict

from larder.llm import exact_duplicates as exact
from larder.llm.exact_duplicates import exact_duplicates
from larder.llm.graph import components
from larder.llm.near_duplicates import near_duplicates
from tests.llm.conftest import prose


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_exact(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[fold(text)].append(i)
    return {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_exact_duplicates(make_documents, odd_texts, monkeypatch):
    monkeypatch.setattr(exact, "FREQUENT", 4)  # fewer counters than texts, so both ways are taken
    texts = odd_texts + ["hot text"] * 60 + [f"rare {i % 40}" for i in range(90)]
    got = {r[0]: tuple(r[1:]) for r in exact_duplicates(make_documents(texts)).collect()}
    assert got == expected_exact(enumerate(texts))


def test_exact_duplicates_of_nothing(make_documents):
    assert exact_duplicates(make_documents(["a"]).limit(0)).count() == 0


def sets_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def expected_near(texts):
    sets = [sets_of(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    label = least_reachable(range(len(sets)), links)
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def edited(words, r, changes):
    words = list(words)
    for _ in range(changes):
        words[r.randrange(len(words))] = f"e{r.randrange(10**6)}"
    return " ".join(words)


def test_near_duplicates(make_documents, odd_texts):
    r = random.Random(5)
    texts = list(odd_texts)
    for g in range(12):  # groups of copies with more and more changes, around the threshold
        base = prose(g, 120)
        texts += [edited(base, r, k % 6) for k in range(12)]
    chain = prose(99, 200)  # each text is close to the next one only
    texts += [" ".join(chain[k : k + 120]) for k in range(0, 80, 10)]
    got = {row[0]: tuple(row[1:]) for row in near_duplicates(make_documents(texts)).collect()}
    assert got == expected_near(texts)


def test_near_duplicates_of_nothing(make_documents):
    assert near_duplicates(make_documents(["a"]).limit(0)).count() == 0
    assert [tuple(r) for r in near_duplicates(make_documents([None])).collect()] == [(0, 0, 0, True)]


def test_components(spark):
    r = random.Random(3)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 440)] + [(7, 7), (None, 3)]
    got = {x.node: x.component for x in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == least_reachable({x for link in real for x in link}, real)
