"""Small document tables for the text operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)
    return make


@pytest.fixture(scope="session")
def prose():
    """Texts of invented words, from a fixed seed."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8))) for _ in range(400)]

    def text(words: int, seed: int) -> str:
        r = random.Random(seed)
        return " ".join(r.choice(vocabulary) for _ in range(words))
    return text
