"""Small made-up documents: near and exact copies, a shared passage, odd rows and an extra column."""

import random

import pytest


def _prose(rng, n):
    return " ".join("".join(rng.choice("abdeiknorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    rng = random.Random(4)
    base, shared = _prose(rng, 150), _prose(rng, 60)
    rows = [base, base, base + " end", base.upper(), base.replace(" ", "\n", 5)]
    rows += [f"{_prose(rng, 40)} {shared} {_prose(rng, 30)}" for _ in range(4)]
    rows += [_prose(rng, n) for n in (1, 2, 3, 12, 3000)]
    rows += [None, "", "  \n", "é", "ü" * 400, "a" * 900, "ab" * 300, "x\x1cy", "Straße, 12 Σας <|endoftext|>"]
    return dict(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "src", -1, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, id string")
