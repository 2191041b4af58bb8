"""Runs and collapsed texts against a search of every period at every place."""

import random

import numpy as np

from larder.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words):
    """Every stretch with a period, by comparing all words one period apart."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, q))
            if i > start and length >= max(6, 4 * q) and not smaller:
                runs.append((start, length, q))
            i += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def repeating_texts():
    r, texts = random.Random(3), []
    for i in range(400):
        words = []
        while len(words) < r.randint(0, 120):
            unit = [r.choice("abc" if i % 3 else "aAbcdefgh") for _ in range(r.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17]))]
            unit *= r.choice([1, 1, 4, 5, 6])
            words += unit + unit[: r.randint(0, 3)]
        texts.append(r.choice([" ", "  ", "\n", " \t"]).join(words) + r.choice(["", " ", "\n"]))
    nested = (["x", "y"] * 5 + ["z"]) * 6
    return texts + [" ".join(nested * 5), " ".join(["é"] * 300), " ".join(f"w{i % 700}" for i in range(2900))]


def test_runs_and_collapsed_texts(make_documents, odd_texts):
    texts = repeating_texts() + [t for t in odd_texts if len(t or "") < 10**5]
    found = {x.doc_id: x for x in periodic_runs(make_documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words) if len(words) < 1000 else [(0, 2900, 700)]
        assert [tuple(x) for x in found[i].runs] == want
        assert found[i].collapsed == collapsed(words, want)
    assert periodic_runs(make_documents(["a"]).limit(0)).count() == 0


def test_long_texts_beside_short_ones(make_documents, odd_texts):
    texts = odd_texts + ["b a " * 40_000, None, "a b c d " * 2]
    found = {x.doc_id: [tuple(r) for r in x.runs] for x in periodic_runs(make_documents(texts)).collect()}
    assert {i: r for i, r in found.items() if r} == {len(odd_texts): [(0, 80_000, 2)]}


def test_periods_inside_regions_of_smaller_periods():
    unit = [1] * 40 + [3] * 30 + [5]
    seq = np.array(unit * 5 + [2], np.uint64)
    got = {tuple(r) for r in find_runs(seq, np.array([len(unit) * 5])).tolist()}
    assert got == {(0, 355, 71)} | {(71 * k, 71 * k + 40, 1) for k in range(5)} | {(71 * k + 40, 71 * k + 70, 1) for k in range(5)}


def test_strongest_run(make_documents):
    texts = ["a a a a a a x b b b b b b b y c c c c c c c", "a b c", "p q r " * 5 + "p"]
    got = {x.doc_id: x[1:6] for x in run_digests(periodic_runs(make_documents(texts))).collect()}
    assert got == {0: (3, 7, 7, 1, 7000), 1: (0, None, None, None, None), 2: (1, 0, 16, 3, 5333)}
