"""Aligned tokens against both libraries and plain loops."""

import hashlib
import os
from collections import Counter

import numpy as np

from larder.llm.piece_codec import MODEL_FILE
from larder.llm.token_alignment import aligned_tokens, alignment_digests, common_ends, gallop
from tests.llm.test_tokens import noise


def test_gallop_finds_every_place():
    r = np.random.default_rng(1)
    for n, m in [(0, 0), (0, 5), (5, 0), (1, 1), (1, 900), (900, 1), (40, 700), (700, 40), (300, 310)]:
        a, b = (np.sort(r.choice(1000, k, replace=False)) for k in (n, m))
        assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
        x, y = common_ends(a, b)
        assert a[x].tolist() == b[y].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_alignment(text, byte_level, decode, pieces):
    """Groups of ids, from the sets of byte offsets at which tokens end."""
    if not text:
        return []
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    as_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
    if b"".join(as_bytes) != b" " + text.encode():
        return []
    ends = [dict(zip(np.cumsum([len(x) for x in tokens]).tolist(), range(1, len(tokens) + 1))) for tokens in ([decode[i] for i in a], as_bytes)]
    groups, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((a[i : ends[0][end]], b[j : ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return groups


def test_aligned_tokens(make_documents, odd_texts, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer, pre_tokenizers

    byte_level = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, MODEL_FILE))
    visible = sorted(pre_tokenizers.ByteLevel.alphabet())
    shown = {c: bytes([ord(c)]) for c in visible if ord(c) < 256}
    rest = iter(b for b in range(256) if bytes([b]) not in shown.values())
    shown |= {c: bytes([next(rest)]) for c in visible if ord(c) >= 256}
    decode = {i: b"".join(shown.get(c, b"") for c in t) for t, i in byte_level.get_vocab().items()}

    texts = odd_texts + noise(400) + ["The quick brown fox jumps over the lazy dogs' unbelievable tokenisation."] * 3
    want = [plain_alignment(t, byte_level, decode, pieces) for t in texts]
    for r in aligned_tokens(make_documents(texts)).collect():
        groups, i, j = [], 0, 0
        for x, y in zip(r.a_sizes, r.b_sizes):
            groups.append((r.a_ids[i : i + x], r.b_ids[j : j + y]))
            i, j = i + x, j + y
        assert groups == want[r.doc_id], texts[r.doc_id]

    links = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    for r in alignment_digests(make_documents(texts)).collect():
        groups = want[r.doc_id]
        own = [(links[a[-1], b[-1]], most[b[-1]]) for a, b in groups]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert r[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
            sum(n == top for n, top in own), sum(n for n, _ in own), hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )
    assert alignment_digests(make_documents(["a"]).limit(0)).count() == 0
    assert aligned_tokens(make_documents(["a"]).limit(0)).count() == 0
