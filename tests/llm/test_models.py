"""Vector search, URL filter and toxicity against plain loops and held-out rows."""

import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import vector_search
from larder.llm.toxicity import originals, toxicity
from larder.llm.url_filter import RULES, judge_urls, lexical_features
from larder.llm.vector_search import top_k_search
from tests.llm.conftest import prose


def test_top_k_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 9)
    r = random.Random(1)
    rows = {i: [r.choice([0.0, r.uniform(-1, 1)]) for _ in range(8)] for i in range(300)}
    rows |= {i: [0.5] * 8 for i in range(300, 400)}  # many equal scores
    bad = {400: None, 401: [math.nan] * 8, 402: [1.0, None], 420: [math.inf], 440: []}
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in (rows | bad).items()], "vec_id long, embedding array<float>, label string, score int")
    got = {}
    for x in top_k_search(df.union(df.limit(30)), F.col("vec_id") % 20 == 0, 7).orderBy("rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
        assert x["rank"] == len(got[x.query_id])
    import struct

    single = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    whole = {i: [math.floor(64 * single(x)) for x in v] for i, v in (rows | {440: []}).items()}
    for q in [i for i in whole if i % 20 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:7]]
    assert not got
    assert top_k_search(df.limit(0), F.lit(True)).count() == 0


def test_dimensions_of_most_vectors_are_added_up_at_once():
    r = random.Random(5)
    # Nearly all vectors have the first four dimensions, few have the others.
    rows = [[r.randint(-9, 9) * (r.random() < share) for share in [0.95] * 4 + [0.03] * 40] for _ in range(300)]
    own = vector_search.postings(pa.chunked_array([rows]), np.float32)
    asked = vector_search.postings(pa.chunked_array([rows[:20]]), np.float32, common=0)
    assert own.common.tolist() == [0, 1, 2, 3] and len(own.rare) == 40
    assert (vector_search.add_up(own, asked) == np.array(rows[:20]) @ np.array(rows).T).all()


@pytest.mark.parametrize("size", [3e6, 4e7, 1e12, 1e300])
def test_top_k_search_with_large_components(spark, size):
    r = random.Random(3)
    rows = {i: [r.uniform(-size, size) for _ in range(5)] for i in range(60)}
    df = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")

    def held(x):
        return max(-(2**63), min(2**63 - 1, x))

    whole = {i: [held(math.floor(64 * x)) for x in v] for i, v in rows.items()}
    found = top_k_search(df, F.col("vec_id") == 7, 9).orderBy("rank").collect()
    scores = sorted((-held(sum(a * b for a, b in zip(whole[7], v))), i) for i, v in whole.items() if i != 7)
    assert [(x.vec_id, x.score) for x in found] == [(i, -s) for s, i in scores[:9]]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path


def test_hosts_without_a_rule_follow_their_suffix(spark):
    """Rules decide 60 hosts; the trees judge 40 held-out ones whose labels follow the same suffixes."""
    r = random.Random(4)
    hosts = [(f"h{i}.{r.choice(['zip', 'edu'])}", i < 60) for i in range(100)]
    rules = [(h, "/", "block" if h.endswith("zip") else "allow") for h, known in hosts if known]
    pages = [(i, f"http://{hosts[i % 100][0]}/{r.choice('abc')}/{r.randrange(10**r.randint(1, 9))}") for i in range(3000)]
    judged = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).filter("rule is null").collect()
    assert len(judged) == 1200
    assert sum((x.verdict == "block") == x.host.endswith("zip") for x in judged) >= 0.95 * len(judged)


def test_judge_urls(spark):
    r = random.Random(1)
    hosts = ["a.com", "Example.com", "www.EXAMPLE.com", "x.www.example.com", "b.net", "notexample.com", "c.org", "com", "É.net"]
    urls = [f"http{r.choice(['', 's'])}://{r.choice(hosts)}{r.choice(['', '/', '/en/', '/es/x?a=1&b=2', '/fr/9#/en/', '?q=://'])}{r.choice(['', '7'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "http://", "a\n://b.net/fr/\nx", "http://" + "long/" * 5000]
    df = spark.createDataFrame([(i, u, "h", "p") for i, u in enumerate(urls)], "page_id long, url string, host string, suffix string")
    rows = judge_urls(df).collect()
    assert len(rows) == len(urls)
    for x in rows:
        host, path = plain_parts(urls[x.page_id])
        fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (x.host, x.path, x.rule) == (host, path, max(fits)[1] if fits else None)
        assert x.verdict == max(fits)[2] if fits else x.verdict in ("allow", "block")
    assert judge_urls(df.limit(0)).count() == 0
    assert {x.verdict for x in judge_urls(df.filter("url is null")).collect()} == {"allow"}


def test_url_trees_learn_the_rules(spark):
    """Pages whose path decides their verdict; a tenth has no rule and is judged by the trees."""
    rules = (("site.net", "/ads", "block"), ("site.net", "/news", "allow"))
    r = random.Random(2)
    rows = []
    for i in range(600):
        bad = r.random() < 0.5
        host = "new.net" if i % 10 == 0 else "site.net"
        rows.append((i, f"http://{host}/" + (f"ads{r.randrange(10**9)}?id={r.randrange(10**6)}&u=1" if bad else f"news/story/{r.choice(['sun', 'rain'])}"), bad))
    df = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    judged = judge_urls(df.drop("bad"), rules).join(df.select("page_id", "bad"), "page_id").filter("rule is null").collect()
    assert len(judged) == 60 and sum((x.verdict == "block") == x.bad for x in judged) >= 58


def test_entropy_reads_the_whole_url(spark):
    df = spark.createDataFrame([("a" * 3000 + "b" * 3000,)], "url string")
    assert math.isclose(df.select(lexical_features()["entropy"]).first()[0], 1.0)


def test_every_suffix_has_statistics(spark):
    """Whether a page without a rule is blocked depends on its suffix alone."""
    rules = [(f"s{i:02}", "/known", "block" if i % 2 else "allow") for i in range(80)]
    rows = [(10 * i + k, f"http://a.s{i:02}/{'known' if k else 'other'}") for i in range(80) for k in range(4)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).filter("rule is null").collect()
    assert len(judged) == 80 and all((x.verdict == "block") == (x.page_id // 10 % 2 == 1) for x in judged)


@pytest.fixture(scope="module")
def insults():
    return ["nastyfool", "grubworm", "dimwitted"]  # invented for the test


def test_toxicity_on_held_out_texts(spark, make_documents, insults):
    r = random.Random(1)
    texts, bad = [], []
    for i in range(900):
        words = prose(i, r.randint(20, 300))
        bad.append(int(i % 6 == 0))
        if bad[-1]:
            for _ in range(max(2, len(words) // 50)):
                word = list(r.choice(insults))
                word[r.randrange(2, len(word) - 2)] = r.choice("aeiou")  # misspelt
                words.insert(r.randrange(len(words)), "".join(word))
        texts.append(" ".join(words))
    texts += [None, "", "\n", "word " * 30_000]
    labels = spark.createDataFrame([(i, 1, t) for i, t in enumerate(bad)] + [(1, 1, None), (10**6, 0, 1)], "doc_id long, quality int, toxic int")
    rows = toxicity(make_documents(texts), labels).collect()
    assert len(rows) == len(texts)
    assert all(x.held_out == (zlib.crc32(str(x.doc_id).encode()) % 3 == 1) and 0 <= x.score <= 1 for x in rows)
    unseen = [x for x in rows if x.held_out and x.doc_id < len(bad)]
    assert sum(x.predicted == bad[x.doc_id] for x in unseen) >= 0.97 * len(unseen)
    assert all(x.predicted == 0 for x in rows if x.doc_id >= len(bad))


def test_training_holds_little_more_than_its_texts():
    texts = pa.array([" ".join(f"w{400 * i + j}" for j in range(400)) for i in range(1500)])
    tracemalloc.start()
    assert len(originals(texts)) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * texts.nbytes


def test_toxicity_without_labels(spark, make_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {x.predicted for x in toxicity(make_documents(["a", None]), none).collect()} == {0}
    assert toxicity(make_documents(["a"]).limit(0), none).count() == 0
