"""Near duplicates and repeated passages, against plain versions without an index."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from accesslens.llm import passages, simhash
from accesslens.llm.tables import NO_ID
from tests.llm.cases import documents, odd_rows, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def plain_fingerprint(text: str) -> int:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS(text)]
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict, distance: int) -> dict:
    groups = {key: {key} for key in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for key in groups[b]:
                groups[key] = groups[a]
    return {key: min(k[0] for k in group) for key, group in groups.items()}


def test_components_of_odd_rows(spark):
    rows = sorted({(NO_ID if r[0] is None else r[0], r[1] or "") for r in odd_rows()})
    prints = {r: plain_fingerprint(r[1]) for r in rows}
    expected = sorted((r[0], prints[r], c) for r, c in components(prints, 3).items())
    got = simhash.near_duplicates(documents(spark)).distinct().collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == expected


def test_one_row_of_each_component_stays(spark):
    kept = simhash.drop_near_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns
    rows = kept.collect()
    assert [r.doc_id for r in rows if r.doc_id in (1, 2, 3)] == [1]
    assert sum(not (r.text or "").strip() for r in rows) == 1
    assert {20 + i for i in range(20)} <= {r.doc_id for r in rows}


def test_no_documents(spark):
    empty = documents(spark, [])
    assert simhash.near_duplicates(empty).collect() == []
    assert passages.without_repeated_passages(empty).collect() == []


def test_position_sets_leave_one_untouched():
    for distance in range(8):
        sets = simhash.position_sets(distance)
        assert all(any(not set(s) & set(d) for s in sets) for d in combinations(range(8), distance))
    assert len(simhash.position_sets(3)) == 14


def test_dense_posting_list_is_connected_like_all_its_pairs():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 1 << 22, 3000, dtype=np.uint64) * np.uint64(5))
    a, b = simhash.near_links(prints, 3)
    assert (np.bitwise_count(prints[:, None] ^ prints[None]) <= 3).sum() > len(a)

    def labels(x, y):
        found = np.arange(len(prints))
        while True:
            before = found.copy()
            np.minimum.at(found, x, found[y])
            np.minimum.at(found, y, found[x])
            if (before == found).all():
                return found

    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 3)
    assert (labels(np.searchsorted(prints, a), np.searchsorted(prints, b)) == labels(*near)).all()


def plain_cut(rows: list[tuple[int, str]], size: int) -> dict:
    first: dict = {}
    for doc, text in sorted(rows):
        words = WORDS(text)
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i:i + size]), doc)
    kept = {}
    for doc, text in rows:
        words = WORDS(text)
        gone = {j for i in range(len(words) - size + 1) if first[tuple(words[i:i + size])] < doc for j in range(i, i + size)}
        kept[doc, text] = [w for i, w in enumerate(words) if i not in gone]
    return kept


def cut_of(spark, rows: list[tuple], size: int) -> dict:
    docs = documents(spark, rows)
    plain, cut = passages.repeated_passages(docs, size)
    texts = {(NO_ID if r[0] is None else r[0], r[1] or "") for r in rows}
    digests = {(r.doc_id, r.digest): r.text for r in passages.texts(docs).collect()}
    kept = {(doc, text): WORDS(text) for doc, text in texts}
    for r in cut.collect():
        text = digests[r.doc_id, r.digest]
        assert r.n_removed == len(WORDS(text)) - len(WORDS(r.kept))
        kept[r.doc_id, text] = WORDS(r.kept)
    assert plain.count() == len(rows)
    return kept


def test_repeated_passages_of_odd_rows(spark):
    rows = odd_rows()
    texts = [(NO_ID if r[0] is None else r[0], r[1] or "") for r in rows]
    assert cut_of(spark, rows, 50) == plain_cut(texts, 50)


def test_overlapping_and_edited_passages(spark):
    rng = random.Random(11)
    pool = [prose(rng, 12) for _ in range(6)]
    made = [(i, " ".join(rng.choice(pool) for _ in range(rng.randint(1, 7))), "a", None, None, None) for i in range(60)]
    assert cut_of(spark, made, 20) == plain_cut([(r[0], r[1]) for r in made], 20)


def test_what_is_left_keeps_its_spacing(spark):
    shared = " ".join(f"w{i}" for i in range(50))
    rows = [(1, shared, "a", None, None, None), (2, f"one\ntwo  {shared} three\n\nfour", "a", None, None, None)]
    kept = {r.doc_id: r.text for r in passages.without_repeated_passages(documents(spark, rows)).collect()}
    assert kept == {1: shared, 2: "one\ntwo  three\n\nfour"}
