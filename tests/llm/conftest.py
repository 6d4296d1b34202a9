"""Rows that the corpus tests build themselves; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def sentences():
    """A maker of reproducible texts from a small made-up vocabulary."""

    def make(n: int, seed: int = 0, letters: str = "abcdeé") -> str:
        draw = random.Random(seed)
        words = ["".join(draw.choices(letters, k=draw.randrange(2, 9))) for _ in range(200)]
        return " ".join(draw.choices(words, k=n))

    return make


@pytest.fixture
def documents(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
