"""Repeated passages planted in otherwise unrelated documents."""

import random

import numpy as np

import corpus_pipeline
from larder.llm.passages import chains, match_seeds, repeated_passages, without_spans
from larder.llm.tables import stored
from tests.llm.conftest import prose


def planted():
    """60 unrelated documents; 30 of them share a passage with a few words changed, 4 pairs share another one."""
    r = random.Random(8)
    common = prose(1000, 90)
    texts, where = [], {}
    for i in range(60):
        words, passage = prose(i, r.randint(30, 400)), None
        if i < 30:
            passage = list(common)
            for _ in range(i % 5):
                passage[r.randrange(90)] = f"z{r.randrange(10**6)}"
        elif i < 38:
            passage = prose(2000 + (i - 30) // 2, 60)
        if passage:
            at = r.randint(0, len(words))
            words[at:at] = passage
            where[i] = (at, at + len(passage))
        texts.append(" ".join(words))
    return texts, where


def test_planted_passages_are_found(make_documents, odd_texts):
    texts, where = planted()
    rows = repeated_passages(make_documents(texts + [None, "", "a b", "word " * 3000])).collect()
    found = {}
    for r in rows:
        assert r.doc_id > r.source_id and r.end_word - r.start_word >= 50 and r.identity >= 0.75
        found.setdefault(r.doc_id, []).append((r.start_word, r.end_word))
    later = {i for i in where if i not in (0, 30, 32, 34, 36)}
    assert later <= found.keys() <= where.keys()
    for i in later:  # most of the passage, and hardly a word around it
        start, end = min(a for a, _ in found[i]), max(b for _, b in found[i])
        assert abs(start - where[i][0]) <= 12 and abs(end - where[i][1]) <= 12
    assert repeated_passages(make_documents(odd_texts).limit(0)).count() == 0
    assert {r.doc_id for r in repeated_passages(make_documents(odd_texts)).collect()} == {9, 10}


def test_chains_ascend_in_both_documents():
    place = list(range(0, 100, 5)) + list(range(100, 150, 5))
    source = list(range(1000, 1100, 5)) + list(range(0, 50, 5))
    assert [(place[c[0]], place[c[-1]]) for c in chains(place, source)] == [(0, 95), (100, 145)]


def test_exact_passages_whose_parts_other_documents_have(make_documents):
    """Earlier documents hold pieces of each passage, and so have its seeds first."""
    texts, copies = [], []
    for i in range(12):
        passage = prose(3000 + i, 60)
        parts = [passage[:40], passage[20:]] if i % 2 else [passage[a : a + 20] for a in range(0, 60, 15)]
        parts *= 6 if i % 3 == 0 else 1  # so many that the seeds count as common
        texts += [" ".join(prose(4000 + 100 * i + k, 30) + part) for k, part in enumerate(parts)]
        texts += [" ".join(passage), " ".join(prose(6000 + i, 40) + passage)]
        copies.append(len(texts) - 1)
    found = {r.doc_id: (r.start_word, r.end_word, r.source_id) for r in repeated_passages(make_documents(texts)).collect()}
    assert {i: found.get(i) for i in copies} == {i: (40, 100, i - 1) for i in copies}


def test_passages_with_many_changed_words(make_documents):
    """Of 60 or 100 words, exactly 10, 15 or 20 in a hundred are replaced at random places."""
    r, texts, cases = random.Random(4), [], []
    for i in range(300):
        passage = prose(10_000 + i, 60 + 40 * (i % 2))
        changed = list(passage)
        for k in r.sample(range(len(passage)), len(passage) * (10, 15, 20)[i % 3] // 100):
            changed[k] = f"z{r.randrange(10**6)}"
        texts += [" ".join(prose(20_000 + i, 50) + passage), " ".join(prose(30_000 + i, 50) + changed + prose(40_000 + i, 50))]
        cases.append(2 * i + 1)
    found = {x.doc_id for x in repeated_passages(make_documents(texts)).collect()}
    lost = [sum(c not in found for c in cases[k::3]) for k in range(3)]
    assert lost[0] <= 2 and lost[1] <= 5 and sum(lost) <= 0.1 * len(cases), lost


def test_passages_far_apart_in_both_documents(make_documents):
    one, other = prose(1, 60), prose(2, 60)
    texts = [" ".join(one + prose(3 + i, 150) + other) for i in range(2)]
    assert sorted((r.start_word, r.end_word) for r in repeated_passages(make_documents(texts)).collect()) == [(0, 60), (210, 270)]


def test_seeds_of_repeating_texts_stay_in_step():
    """A seed at places 0, 9 and 18 of one document and at 5 and 14 of another."""
    columns = match_seeds(np.full(5, 7, "<u4"), np.array([1, 1, 2, 2, 2]), np.array([5, 14, 0, 9, 18], "<i4"))
    assert list(zip(*(c.tolist() for c in columns))) == [(2, 1, 0, 5), (2, 1, 9, 14), (2, 1, 18, 14)]


def test_spans_are_cut(make_documents, spark):
    docs = make_documents(["a  b c\nd e", "x y", None, "é f g"]).drop("bucket")
    spans = spark.createDataFrame([(0, 1, 3), (0, 2, 4), (3, 0, 1), (0, 1, 3)], "doc_id long, start_word int, end_word int")
    got = {r.doc_id: (r.text, r.n_chars) for r in without_spans(docs, spans).collect()}
    assert got == {0: ("a   e", 5), 1: ("x y", 3), 2: (None, 0), 3: ("f g", 3)}


def test_pipeline_stages(make_documents, spark, tmp_path):
    texts, _ = planted()
    r = random.Random(1)
    near = texts[50].split()
    near[len(near) // 2] = "changed"
    texts += [texts[40].upper(), " ".join(near), None, "", ""]
    bad = []
    for i in range(200):  # an invented insult marks the toxic ones
        words = prose(5000 + i, 60)
        if i % 4 == 0:
            bad.append(len(texts))
            for _ in range(4):
                words.insert(r.randrange(60), "grubworm")
        texts.append(" ".join(words))
    base = str(tmp_path)
    docs = make_documents(texts).drop("bucket", "digest", "id")
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in bad)) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    kept = [set(range(len(texts)))]
    now = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stored(stage(spark, now, base), "stage")
        assert now.columns == docs.columns
        kept.append({x.doc_id for x in now.collect()})
        assert now.count() == len(kept[-1])
    assert kept[0] - kept[1] == set(bad)
    assert kept[1] - kept[2] == {40, 62, 63}
    assert kept[2] - kept[3] == {61}
    assert kept[3] == kept[4]
    packed = corpus_pipeline.run(spark, base)
    assert {x.doc_id for x in packed.select("doc_id").distinct().collect()} == kept[4]


def test_pipeline_with_repeated_rows_ids_and_odd_columns(spark, tmp_path):
    """A row loaded twice, different texts under one doc_id, null ids, and columns named like the stages' own."""
    shared = prose(1, 80)
    texts = [" ".join(prose(100 + i, 120)) for i in range(8)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[3]), (3, texts[1].upper()), (None, texts[4]), (None, texts[4]),
            (None, texts[5]), (None, None), (4, None), (5, " ".join(prose(7, 50) + shared)), (5, " ".join(prose(8, 70) + shared)), (6, texts[6])]
    docs = spark.createDataFrame([(i, t, 0.5, [1], "row", 7, True) for i, t in rows],
                                 "doc_id long, text string, score double, cuts array<int>, row string, n_chars int, shared boolean")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(6, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    now = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stored(stage(spark, now, str(tmp_path)), "stage")
        assert now.schema == docs.schema, name
        if name == "toxicity":
            assert now.count() == len(rows)
    left = now.collect()
    assert {(r.score, tuple(r.cuts), r.row, r.shared) for r in left} == {(0.5, (1,), "row", True)}
    lower = sorted((r.text or "").lower() for r in left)
    whole = [t.lower() for t in texts[:7]]
    assert [t for t in lower if t in whole] == sorted(whole) and len(left) == 10 and lower.count("") == 1
    cut = [r for r in left if (r.text or "").lower() not in whole and r.text]
    assert sorted(" ".join(shared) in r.text for r in cut) == [False, True]
    assert all(r.n_chars == (7 if " ".join(shared) in r.text else len(r.text)) for r in cut)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 10


def test_passages_of_common_fragments(make_documents):
    """72 words with 2 changed, of which each third is in 9 or 100 other documents, too."""
    r, texts, cases = random.Random(11), [], []
    for i in range(24):
        passage = prose(50_000 + i, 72)
        for k in range(9 if i % 4 else 100):
            for a in (0, 24, 48):
                texts.append(" ".join(prose(60_000 + 1000 * i + 3 * k + a, 12) + passage[a : a + 24]))
        changed = list(passage)
        for k in r.sample(range(72), 2):
            changed[k] = f"z{r.randrange(10**6)}"
        texts += [" ".join(prose(90_000 + i, 30) + passage), " ".join(prose(95_000 + i, 30) + changed)]
        cases.append(len(texts) - 1)
    found = {x.doc_id for x in repeated_passages(make_documents(texts)).collect()}
    assert len(set(cases) & found) >= 0.9 * len(cases) and found <= set(cases)
