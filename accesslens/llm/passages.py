"""Remove passages that an earlier document already has.

A passage is a run of ``size`` consecutive words.  Finding them takes three steps:

1. Confirm: of each passage, only the phrase with the least hash stands for it, so
   equal passages are represented by equal phrases and a document by a few of its
   phrases.  Phrases that stand for passages of different texts recur.
2. Locate: the recurring phrases of a shard of documents are compiled into an
   Aho-Corasick automaton.  The shard's texts stream through it, which finds every
   occurrence and with it the passages that could recur.
3. Compare: each such passage is looked up by its hash for the first document that
   has it.  Later documents lose its words.

Texts with the same words need no search: all but the first lose every passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import KEY, texts, whole_rows
from accesslens.llm.wordhash import run_hashes, sliding_min, word_bounds, word_hashes
from accesslens.session import new_run_dir, store

PASSAGE = 50
PHRASE = 8
#: Texts whose phrases go into one automaton, by their bytes.
SHARD_BYTES = 1 << 22


def _outlined(size: int, phrase: int):
    """Words, digest of the words, and the phrases that stand for passages, of each text."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                data = text.encode("utf-8")
                starts, ends = word_bounds(data)
                words = data.split()
                phrases = []
                if len(words) >= size:
                    hashes = run_hashes(word_hashes(data, starts, ends), phrase)
                    least = np.unique(sliding_min(hashes, size - phrase + 1))
                    at = np.flatnonzero(np.isin(hashes, least))
                    _, first = np.unique(hashes[at], return_index=True)
                    phrases = [{"hash": h, "words": b" ".join(words[i:i + phrase]).decode("utf-8")}
                               for h, i in zip(hashes[at[first]].view(np.int64).tolist(), at[first].tolist())]
                rows.append((len(words), sha256(b" ".join(words)).hexdigest(), phrases))
            yield pd.concat([pdf[KEY].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_words", "words_sha256", "phrases"])], axis=1)
    return scan


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        shard = pdf["text"].str.len().cumsum() // SHARD_BYTES
        for _, part in pdf.groupby(shard.to_numpy()):
            yield part


def _located(size: int, phrase: int):
    """Passages around each occurrence of the shard's recurring phrases, as 96 bits of hash and their first word."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _shards(batches):
            automaton = ahocorasick.Automaton()
            for found in pdf["phrases"]:
                for words in found:
                    automaton.add_word(f" {words} ", len(words) + 1)
            automaton.make_automaton()
            rows = []
            for text in pdf["text"]:
                data = text.encode("utf-8")
                words = data.split()
                line = b" " + b" ".join(words) + b" "
                plain = line.decode("utf-8")
                begins = np.array([end - length for end, length in automaton.iter(plain)], dtype=np.int64)
                # A word's number is the number of spaces before it.
                spaces = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), dtype=np.uint32) == 32)
                at = np.searchsorted(spaces, begins)
                near = np.zeros(len(words) + 2, dtype=np.int64)
                np.add.at(near, np.maximum(at - (size - phrase), 0), 1)
                np.add.at(near, at + 1, -1)
                count = max(len(words) - size + 1, 0)
                firsts = np.flatnonzero(np.cumsum(near)[:count] > 0)
                hashes = word_hashes(data, *word_bounds(data))
                rows.append((firsts.astype(np.int32), run_hashes(hashes, size)[firsts].view(np.int64),
                             (run_hashes(hashes, size, 1)[firsts] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pd.concat([pdf[[*KEY, "text"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["firsts", "h0", "h1"])], axis=1)
    return scan


def _cut(size: int):
    """Each text without the words of the passages that begin at ``firsts``."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for text, firsts in zip(pdf["text"], pdf["firsts"]):
                data = text.encode("utf-8")
                starts, ends = word_bounds(data)
                edge = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(edge, firsts, 1)
                np.add.at(edge, np.minimum(np.asarray(firsts) + size, len(starts)), -1)
                gone = np.cumsum(edge)[:-1] > 0
                # Each word goes with the space after it; what is left keeps its own spacing.
                turns = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                bounds = np.r_[starts, len(data)]
                kept, last = [], 0
                for a, b in zip(turns[0::2], turns[1::2]):
                    kept.append(data[last:bounds[a]])
                    last = bounds[b]
                left = b"".join([*kept, data[last:]])
                rows.append((int(gone.sum()), left.decode("utf-8"), sha256(b" ".join(left.split())).hexdigest()))
            yield pd.concat([pdf[KEY].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_removed", "kept", "kept_sha256"])], axis=1)
    return scan


def repeated_passages(docs: DataFrame, size: int = PASSAGE) -> tuple[DataFrame, DataFrame]:
    """What each document has, and what documents with repeated passages keep.

    The first result has ``doc_id``, ``digest``, ``n_words`` and ``words_sha256``
    (of the words joined by one space) of every document.  The second has
    ``n_removed``, ``kept`` (the remaining text) and ``kept_sha256`` of those that
    lose words: every word in a run of ``size`` words that also begins in a
    document with a smaller ``doc_id``.  Rows with the same ``doc_id`` take nothing
    from each other.
    """
    phrase = min(PHRASE, size)
    folder = new_run_dir(docs.sparkSession, "passages")
    rows = texts(docs)
    outlines = store(rows.mapInPandas(
        _outlined(size, phrase), "doc_id long, digest long, n_words long, words_sha256 string, "
                                 "phrases array<struct<hash: long, words: string>>"), folder, "outlines")
    plain = outlines.select(*KEY, "n_words", "words_sha256")
    again = (plain.filter(F.col("n_words") >= size).groupBy("words_sha256")
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last"))
    copies = store(plain.join(again, "words_sha256").filter("doc_id > first").select(*KEY, "n_words").distinct(),
                   folder, "copies")

    phrases = outlines.select(*KEY, F.xxhash64("words_sha256").alias("words_id"), F.inline("phrases"))
    recurring = phrases.groupBy("hash").agg(F.min("words_id").alias("a"), F.max("words_id").alias("b")).filter("a < b")
    wanted = (phrases.join(recurring.select("hash"), "hash").join(copies.select(*KEY), KEY, "left_anti")
              .groupBy(*KEY).agg(F.collect_set("words").alias("phrases")))
    located = store(rows.join(wanted, KEY).mapInPandas(
        _located(size, phrase), "doc_id long, digest long, text string, firsts array<int>, h0 array<long>, h1 array<int>"),
        folder, "located")

    passages = located.select(*KEY, F.inline(F.arrays_zip("firsts", "h0", "h1")))
    first = (passages.groupBy("h0", "h1").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .filter("first < last").select("h0", "h1", "first"))
    removed = (passages.join(first, ["h0", "h1"]).filter("doc_id > first")
               .groupBy(*KEY).agg(F.collect_set("firsts").alias("firsts")))
    cut = (located.select(*KEY, "text").dropDuplicates(KEY).join(removed, KEY)
           .mapInPandas(_cut(size), "doc_id long, digest long, n_removed long, kept string, kept_sha256 string"))
    nothing = copies.select(*KEY, F.col("n_words").alias("n_removed"), F.lit("").alias("kept"),
                            F.sha2(F.lit("").cast("binary"), 256).alias("kept_sha256"))
    return plain, store(cut.union(nothing), folder, "cut")


def without_repeated_passages(docs: DataFrame, size: int = PASSAGE) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; rows that keep no word are left out.

    A row that had no word before stays.
    """
    _, cut = repeated_passages(docs, size)
    changed = whole_rows(docs).join(cut.select(*KEY, "kept"), KEY, "left")
    return (changed.filter(F.col("kept").isNull() | (F.btrim("kept", F.lit(" \t\n\x0b\x0c\r")) != ""))
            .select(*[F.coalesce("kept", "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]))
