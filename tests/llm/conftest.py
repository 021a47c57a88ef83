"""Small document tables with the odd cases that every operator has to handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, repeated lines, empty, null and very long ones."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "Ra", "tu", "é"]) for _ in range(draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.choice([3, 25, 60, 90]))) for _ in range(60)]
    passage = " ".join(word() for _ in range(30))
    texts += [texts[1], texts[2], texts[2], texts[5] + " end", "start " + texts[6]]
    texts += [f"{word()} {passage} {word()}" for _ in range(6)]
    texts += ["", None, "   \n\t ", "one", "x" * 3000, " ".join([word(), word()] * 4000), f"{passage}\n{passage}\n\n{passage}"]
    return [(n * 3, text, "en" if n % 5 else None, None if n % 7 == 0 else f"s{n % 4}", None) for n, text in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
