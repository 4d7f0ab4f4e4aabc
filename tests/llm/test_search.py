"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
from collections import Counter

from accesslens.llm import search
from tests.llm.cases import documents, odd_rows, prose

QUERIES = "item_id int, text string, doc_id int"


def plain_ranking(rows, queries, k):
    docs = [(r[0], Counter(search.terms_of(r[1]))) for r in rows]
    sizes = [sum(c.values()) for _, c in docs]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in docs for t in c)
    found = []
    for item, text, _ in queries:
        scores = []
        for (doc_id, count), size in zip(docs, sizes):
            m = 100 - 25 + 25 * size * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                        for t in search.terms_of(text) if count[t])
            scores += [(-score, -math.inf if doc_id is None else doc_id)] if score else []
        found += [(item, i + 1, None if d == -math.inf else d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def check(spark, rows, queries, k, **settings):
    got = search.ranked(documents(spark, rows), spark.createDataFrame(queries, QUERIES), k, **settings)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(rows, queries, k)


def test_odd_rows(spark):
    texts = ["Of of THE été", "no id here", None, "", "...", "unknownword", odd_rows()[0][1], "a\x1cb C-d"]
    check(spark, odd_rows(), [(i, t, 1) for i, t in enumerate(texts)] + [(1, "another id text", None), (None, "of", 2)], 4)


def test_ties_and_deep_lists(spark, monkeypatch):
    rng = random.Random(9)
    words = prose(rng, 40).split()
    rows = [(i, " ".join(rng.choices(words, range(1, 41), k=rng.choice([1, 3, 3, 30]))), "a", None, None, None) for i in range(3000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 12]))), None) for i in range(12)]
    check(spark, rows, queries, 20)
    check(spark, rows[:500], queries, 3, block=5)


def test_nothing_to_search(spark):
    check(spark, [], [(1, "of", None)], 3)
    check(spark, odd_rows(), [], 3)


def test_reading_stops_early():
    import numpy as np
    import pandas as pd
    # One rare term decides: few of the common term's 10,000 documents need to be met.
    sizes = np.arange(1, 10001)
    terms = [np.array([0, 1] if i < 5 else [0], dtype="<i4") for i in range(10000)]
    lists = search.ImpactLists(pd.DataFrame({"doc_id": sizes, "n": sizes, "terms": [t.tobytes() for t in terms],
                                             "counts": [np.ones_like(t).tobytes() for t in terms]}), np.array([1, 9000]), 10000, sizes.sum())
    met = []
    place = lists.place
    class Watched(np.ndarray):
        def __getitem__(self, at):
            met.append(np.size(at))
            return np.asarray(super().__getitem__(at))
    lists.place = place.view(Watched)
    docs, _ = lists.best(np.array([0, 1]), np.array([1, 1]), 5)
    assert sorted(docs) == [1, 2, 3, 4, 5] and sum(met) < 1000
