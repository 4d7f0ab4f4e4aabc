"""Small document tables for the tests; every text in them is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, digest string, row int, words string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """NULLs in every column, empty and very long texts, repeated rows and ids; column names that operators use too."""
    rng = random.Random(3)
    shared, copy = prose(rng, 60), prose(rng, 130)
    rows = [
        (1, copy, "a", "x", 1, "y"), (2, copy, "a", None, None, None), (2, copy, "a", None, None, None),
        (3, copy + " and one more", None, "x", 1, "y"), (4, None, "b", "x", 1, "y"), (5, "", "b", "x", 1, "y"),
        (6, " \t\n ", None, None, None, None), (None, "no id here", "a", "x", 1, "y"), (None, None, None, None, None, None),
        (7, prose(rng, 40) + "\n" + shared + "\n" + prose(rng, 30), "b", "x", 1, "y"),
        (8, prose(rng, 10) + "  " + shared + " été " + prose(rng, 70), "a", "x", 1, "y"),
        (8, "another text of the same id", "a", "x", 1, "y"), (9, prose(rng, 30000), "c", "x", 1, "y"),
        (10, "of of of " * 40, "c", "x", 1, "y"), (11, "a\x1cb c d \U0001F600 e", "b", "x", 1, "y"),
    ]
    return rows + [(20 + i, prose(rng, 80), "abc"[i % 3], "x", 1, "y") for i in range(20)]


def documents(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(odd_rows() if rows is None else rows, SCHEMA)
