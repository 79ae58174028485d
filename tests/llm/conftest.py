"""Rows that the operators' tests share: invented words, some rows odd on purpose."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def prose():
    """A function that gives n invented words, the same ones for the same seed."""

    def make(seed: int, n: int, vocabulary: int = 400) -> list[str]:
        r = random.Random(seed)
        return [f"w{r.randrange(vocabulary):03d}" for _ in range(n)]

    return make
