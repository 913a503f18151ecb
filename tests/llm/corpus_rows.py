"""Rows for the corpus operators. All texts, among them credentials, are made up for these tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, `SHINGLES` string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Odd and ordinary texts by id: nulls, empty and very long ones, copies, near-copies and shared passages."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 30)
    words = base.split()
    out = [None, "", " \n\t ", "a", "one two three", "one two three", base, base, base.upper(), "é" * 40 + " \x00 ﬀ", sentence(rng, 30_000)]
    for _ in range(25):
        near = list(words)
        for _ in range(rng.randint(1, 6)):
            near[rng.randrange(len(near))] = sentence(rng, 1)
        out.append(" ".join(near))
    for _ in range(15):
        out.append(f"{sentence(rng, rng.randint(5, 60))}\n{passage}\n{sentence(rng, rng.randint(5, 60))}")
    out += [sentence(rng, n) for n in range(1, 30)]
    return dict(enumerate(out))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, "en", None, None, 0.5, "x") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
