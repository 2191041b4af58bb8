"""Token counts, the piece codec and packing against the libraries and plain loops."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa

from larder.llm.packing import CAPACITY, best_fit, improve, pack_documents
from larder.llm.piece_codec import MODEL_FILE, piece_round_trip
from larder.llm.trie_tokens import UnigramCounter, count_tokens

SIGNS = [" ", "  ", "\n", "\t", "a", "é", "1", ".", "'s", "<|endoftext|>", "\u3000", "\xa0", "\x1c", "🙂", "▁", "$$", "\r", "the", "<s>", "\0"]


def noise(n):
    r = random.Random(2)
    return ["".join(r.choice(SIGNS) for _ in range(r.randint(0, 25))) for _ in range(n)]


def test_piece_round_trip(make_documents, odd_texts, tokenizers):
    import sentencepiece

    texts = odd_texts + noise(500)
    lib = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, MODEL_FILE))
    for doc, n, ids_sha, text_sha in piece_round_trip(make_documents(texts)).collect():
        ids = lib.encode(texts[doc] or "", add_bos=True, add_eos=True)
        assert n == len(ids)
        assert ids_sha == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert text_sha == hashlib.sha256(lib.decode(ids).encode()).hexdigest()


def test_pack_documents(make_documents, odd_texts, tokenizers):
    from tokenizers import Tokenizer

    texts = odd_texts + noise(300)
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    rows = pack_documents(make_documents(texts)).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for doc, parts in pieces.items():
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert len(parts) == math.ceil(len(ids[doc]) / CAPACITY) and all(r.length == CAPACITY for r in parts[1:])
        at = 0
        for r in parts:
            own = ids[doc][at : at + r.length]
            assert r.start == at and len(own) == r.length and r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
            at += r.length
        assert at == len(ids[doc])
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= CAPACITY
    assert len(sequences) <= math.ceil(sum(map(len, ids.values())) / CAPACITY) + 1
    assert pack_documents(make_documents(["a"]).limit(0)).count() == 0


def test_local_search_empties_bins():
    # Best fit, longest first, needs three bins of 10 here; two are enough.
    lengths = np.array([5, 4, 4, 3, 2, 2])
    start = best_fit(lengths, 10)
    better = improve(start, lengths, 10)
    assert sorted(i for b in better for i in b) == list(range(6))
    assert all(lengths[b].sum() <= 10 for b in better) and len(better) == 2
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, 60, 200)
        start = best_fit(lengths, 100)
        better = improve(start, lengths, 100)
        assert sorted(i for b in better for i in b) == list(range(200))
        assert all(lengths[b].sum() <= 100 for b in better) and len(better) <= len(start)


def plain_count(word, pieces, unknown):
    """Best segmentation by looking at every split; the shorter last piece among equals."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + unknown, best[end - 1][1] + 1)]
        for start in range(end - 1, -1, -1):
            if word[start:end] in pieces:
                options.append((best[start][0] + pieces[word[start:end]], best[start][1] + 1))
        best.append(max(options, key=lambda x: x[0]))
    return best[-1][1]


def test_unigram_counts_match_plain_segmentation():
    r = random.Random(4)
    pieces = {bytes(r.choices(b" abc", k=r.randint(1, 5))): -r.random() * 9 for _ in range(60)}
    counter = UnigramCounter(pieces)
    own = {p: s for p, s in pieces.items() if b" " not in p[1:]}
    texts = ["".join(r.choices("abcd  ", k=r.randint(0, 60))) for _ in range(300)] + [None, "", "a" * 500]
    tokens, words = counter.count_texts(pa.array(texts))
    for text, n, w in zip(texts, tokens, words):
        units = [b" " + u.encode() for u in text.split(" ")] if text else []
        assert w == len(units)
        assert n == sum(plain_count(u, own, counter.unknown) for u in units)


def test_count_tokens(make_documents, odd_texts, tokenizers):
    got = {r.doc_id: r for r in count_tokens(make_documents(odd_texts)).collect()}
    assert len(got) == len(odd_texts) and got[0].n_tokens == got[1].n_tokens == 0
    assert got[4].n_words == 1 and got[4].n_tokens >= 1 and got[13].n_tokens > 1000
