"""Small made-up tables for the training-data operators."""

from __future__ import annotations

import pytest

PROSE = ("the quick brown fox jumps over the lazy dog while seven wizards mix grey paint near an old stone "
         "bridge and nobody asks why they keep singing about rivers that never reach the sea").split()


@pytest.fixture
def docs(spark):
    """Build `documents` rows from texts; ids count from 0 and a column clashes with results."""
    def build(texts, source="a"):
        return spark.createDataFrame(
            [(i, t, "en", source, None, "own") for i, t in enumerate(texts)],
            "doc_id long, text string, lang string, source string, n_chars long, size string")
    return build


@pytest.fixture
def prose():
    """`n` words that differ from those of every other seed."""
    def build(seed, n=60):
        return " ".join(f"{PROSE[i % len(PROSE)]}{seed}x{i}" for i in range(n))
    return build
