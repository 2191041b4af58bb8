"""Removed bytes against a plain index of every window of 400 bytes."""

import random
from collections import Counter

import pytest

from larder.llm import repeated_strings
from larder.llm.repeated_strings import LEAST_BYTES, prefix_intervals, repeat_reach, without_repeats
from tests.llm.conftest import prose


def plain(texts):
    """Bytes kept and ranges removed, by counting every window."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LEAST_BYTES] for t in raw for i in range(len(t) - LEAST_BYTES + 1))
    out = []
    for t in raw:
        drop = bytearray(len(t))
        for i in range(len(t) - LEAST_BYTES + 1):
            if seen[t[i : i + LEAST_BYTES]] > 1:
                drop[i : i + LEAST_BYTES] = b"\1" * LEAST_BYTES
        ranges, i = [], 0
        while (i := drop.find(1, i)) >= 0:
            end = drop.find(0, i)
            end = len(t) if end < 0 else end
            ranges.append((i, end))
            i = end
        out.append((bytes(b for b, d in zip(t, drop) if not d), ranges))
    return out


def sharing_texts():
    r, texts = random.Random(5), []
    passages = [" ".join(prose(900 + i, 120)) for i in range(6)]
    for i in range(80):
        text = " ".join(prose(i, r.randint(0, 150)))
        for _ in range(r.randint(0, 3)):
            p = r.choice(passages)
            a = r.randint(0, len(p) - 10)
            piece = p[a : a + r.choice([64, 399, 400, 401, 450, 600, 900])]
            at = r.randint(0, len(text))
            text = text[:at] + piece + text[at:]
        texts.append(text)
    near = passages[0] + passages[1]
    for i in range(60):  # copies with one letter changed each
        at = r.randrange(len(near))
        texts.append(near[:at] + "#" + near[at + 1 :])
    edge = "é" * 250 + "ü" + "é" * 199
    return texts + [edge, "x" + edge, "\0" * 900, "\0" * 399, "\0" * 400, "ab" * 500, None, "", "a"] + texts[:3]


@pytest.mark.parametrize("sorted_contexts", [5_000, 12])
def test_removed_bytes(make_documents, odd_texts, monkeypatch, sorted_contexts):
    """With a small limit, the windows of frequent grams are counted instead of sorted."""
    monkeypatch.setattr(repeated_strings, "SORTED_CONTEXTS", sorted_contexts)
    texts = sharing_texts() + [t for t in odd_texts if len(t or "") < 10**5]
    want = plain(texts)
    got = {x.doc_id: (bytes(x.kept), [tuple(r) for r in x.removed]) for x in without_repeats(make_documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(want):
        assert got[i] == w, i
    assert without_repeats(make_documents(["a"]).limit(0)).count() == 0


def test_rows_that_repeat_lose_everything(make_documents):
    docs = make_documents([" ".join(prose(1, 100)), " ".join(prose(2, 100))])
    twice = docs.unionByName(docs.filter("doc_id = 0"))
    assert sorted((x.doc_id, len(x.kept) > 0) for x in without_repeats(twice).collect()) == [(0, False), (0, False), (1, True)]


def test_prefix_intervals():
    """Suffixes of banana: a, ana, anana, banana, na, nana."""
    assert set(prefix_intervals([1, 3, 0, 0, 2], 1)) == {(1, 0, 3), (3, 1, 3), (2, 4, 6)}


def test_occurrences_that_are_no_neighbours():
    """The first and last suffix agree to the left, the one between them does not."""
    after = [b"g" * 300 + c for c in (b"a", b"b", b"c")]
    left, right = repeat_reach([b"l" * 150, b"m" * 150, b"l" * 150], after)
    assert left.tolist() == [150, 0, 150] and right.tolist() == [300, 0, 300]
