"""Packing loses no token and mixes sources; mixing meets its targets."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from accesslens.llm import mixing, packing
from accesslens.llm.tokens import WordTokenizer, vocabulary
from tests.llm.cases import documents, odd_rows


def test_words_are_encoded_as_whole_texts_are():
    content = vocabulary()
    own, plain = WordTokenizer(content), Tokenizer.from_str(content)
    texts = [r[1] or "" for r in odd_rows()] + [
        "İstanbul Σας ΑΣ. don't it's <|endoftext|> a<|endoftext|>b", "été ́x", "...!! 12,5 a1b2 ﬁ", "文字。 I'LL"]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, own.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("shard_tokens", [packing.SHARD_TOKENS, 9000])
def test_every_token_is_packed_once(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(packing, "SHARD_TOKENS", shard_tokens)
    rows = odd_rows()
    plain = Tokenizer.from_str(vocabulary())
    expected = sorted((r[0] is None, r[0] or 0, plain.encode(r[1] or "", add_special_tokens=False).ids + [2]) for r in rows)
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(documents(spark), vocabulary()).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id is None, p.doc_id or 0, p.doc_tokens].append((p.start, ids))
    total = sum(len(r[2]) for r in expected)
    for number, pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == 4096 or at.bit_count() == 1 and number >= total // 4096
    assert sorted(i for t in texts.values() for _, ids in t for i in ids) == sorted(i for r in expected for i in r[2])
    for flag, doc, ids in expected:
        pieces = sorted(texts[flag, doc, len(ids)])
        if sum(len(x) for _, x in pieces) == len(ids):  # ids of repeated rows come twice
            assert [i for _, x in pieces for i in x] == ids


def test_windows_hold_each_source_in_proportion(spark):
    rows = [(i, "one two three four five six seven " * 60, "a" if i % 4 else "b", None, None, None) for i in range(200)]
    docs = documents(spark, rows)
    source = {r[0]: r[2] for r in rows}
    held = defaultdict(lambda: defaultdict(int))
    pieces = packing.pack_documents(docs, vocabulary()).collect()
    for p in pieces:
        held[p.sequence_id][source[p.doc_id]] += p.length
    full = [h for h in held.values() if sum(h.values()) == 4096]
    assert len(full) == sum(p.length for p in pieces) // 4096
    assert all(abs(h["b"] - 1024) <= packing.LEAST_PIECE for h in full)


def test_no_documents_to_pack(spark):
    assert packing.pack_documents(documents(spark, []), vocabulary()).collect() == []
    assert mixing.mix(documents(spark, []), "1").collect() == []


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 37), "abc"[i % 3] if i % 10 else None, None, None, None) for i in range(600)]
    docs = documents(spark, rows)
    sized = mixing.sizes(docs)
    rates = mixing.with_seeds(sized, mixing.source_rates(sized, "array(5, 2, 1, 1)[place]", share=1.5))
    figures = {r.source: r for r in rates.collect()}
    assert sum(r.target for r in figures.values()) == pytest.approx(1.5 * sum(1 + i % 37 for i in range(600)))
    assert figures["a"].target == 2 * figures["a"].source_size
    assert figures["b"].target == pytest.approx(min(2 * figures["b"].source_size, 2 * figures["c"].target))
    taken = defaultdict(int)
    again = sorted(mixing.mix(docs, "array(5, 2, 1, 1)[place]", share=1.5).collect(), key=str)
    for r in again:
        taken[r.source] += len(r.text.split())
    for name, r in figures.items():
        assert taken[name] == pytest.approx(r.target, rel=0.02)
    assert again == sorted(mixing.mix(docs, "array(5, 2, 1, 1)[place]", share=1.5).collect(), key=str)


def test_mix_of_odd_rows_keeps_columns(spark):
    docs = documents(spark)
    mixed = mixing.mix(docs, "1", share=1.0)
    assert mixed.columns == docs.columns
    assert mixed.count() > 0
