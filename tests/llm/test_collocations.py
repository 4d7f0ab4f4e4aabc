"""Phrase counts and collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from accesslens.llm import collocations as CO
from tests.llm.cases import odd_rows, prose

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain(rows, least, top, longest=3):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for (lang, words), a in f.items():
        if len(words) == 1 or a < least:
            continue
        score, _, l, r = min((1_000_000 * a * a // (f[lang, words[:k]] * f[lang, words[k:]]), k, f[lang, words[:k]], f[lang, words[k:]])
                             for k in range(1, len(words)))
        inside = any(b >= least and 100 * b >= 50 * a and other == lang and len(more) > len(words)
                     and any(more[i:i + len(words)] == words for i in range(len(more))) for (other, more), b in f.items() if b >= least)
        if not inside:
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return ranked


def check(spark, rows, least, top=2000, longest=3):
    found = CO.collocations(spark.createDataFrame(rows, SCHEMA), longest, least, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, least, top, longest)


def sentences(rng, words, count):
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "! "]) for _ in range(count))


@pytest.mark.parametrize("longest", [3, 4])
def test_random_sentences(spark, longest):
    rng = random.Random(11)
    words = ["New", "york", "été", "\x85x", "of", "the", "The", "a", "a", *prose(rng, 8).split()]
    rows = [(i, sentences(rng, words, rng.choice([0, 1, 2, 300])), rng.choice(["en", "de", None, "und"]), "x", 1) for i in range(40)]
    check(spark, rows + rows[:9], 6, longest=longest)
    check(spark, rows, 3, top=7, longest=longest)


def test_odd_rows(spark):
    check(spark, [(r[0], r[1], r[2], None, None) for r in odd_rows()], 2)
    check(spark, [], 2)
    check(spark, [(1, None, None, None, None), (2, " .\n", "en", None, None)], 2)


def test_counts_hold_with_a_full_bitmap(spark, monkeypatch):
    monkeypatch.setattr(CO, "frequent_bitmap", lambda *_: np.full(1 << (CO.BITMAP_BITS - 6), (1 << 64) - 1, dtype=np.uint64))
    rng = random.Random(12)
    check(spark, [(i, sentences(rng, prose(rng, 3).split() + ["of", "the"], 90), "en", None, None) for i in range(30)], 4)


def test_copies_share_their_chunks(spark):
    rng = random.Random(13)
    text = prose(rng, 5000)
    rows = [(i, prose(rng, rng.randint(1, 90)) + " " + text, "en", None, None) for i in range(30)]
    chunks = CO.dictionary(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(len(c.chunk) for c in chunks) < 2 * len(text)
    assert max(c.n for c in chunks) == 30
