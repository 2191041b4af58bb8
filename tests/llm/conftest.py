"""Made-up documents shared by the tests, with the odd rows every operator must take."""

import os
import random

import pytest

WORDS = "river stone amber cloud meadow quiet lantern copper willow harbor north seldom paper orbit violet".split()


def prose(seed: int, n: int) -> list[str]:
    """``n`` words, half of them common and half unique to the seed."""
    r = random.Random(seed)
    return [r.choice(WORDS) if r.random() < 0.5 else f"w{r.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="session")
def make_documents(spark):
    def make(texts, first_id=0):
        """Documents with extra columns named like the operators' own intermediate ones."""
        rows = [(first_id + i, t, "en", "web", len(t or ""), "x", 1, b"y") for i, t in enumerate(texts)]
        names = "doc_id long, text string, lang string, source string, n_chars long, digest string, id int, bucket binary"
        return spark.createDataFrame(rows, names).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    long = " ".join(prose(1, 30_000))
    return [None, "", " ", "\n\t", "one", "One", "a b c d", "A  b C d", long, long.upper(), long + " end", "é É ß", "É é ß", "x" * 70_000, "one"]


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
