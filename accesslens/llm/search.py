"""Ranked lexical search by the Best Position Algorithm, block by block of documents.

A document's score for a query is the sum of the impacts of the query's terms:
rare terms weigh more, and a term counts less the longer the document is.  All
arithmetic but the logarithm is on integers, so scores are the same everywhere.

First every document is reduced to the query terms in it.  These rows are small;
blocks of them are then searched side by side.  In a block, each term has an
impact list, ordered by falling impact.  A query reads its lists from the top.
Each document met on the way is accessed directly: its impacts and its positions
in all of the query's lists are marked as seen.  A list's best position is the end
of the part seen without a gap, which is often far below the last position read.
No document still unseen can beat the sum of the impacts at the best positions, so
reading stops once the k-th score is above that sum; a tie does not stop it, as the
smaller ``doc_id`` would win.  The best of all blocks are merged at the end.

Queries are taken a thousand at a time, so what goes to the tasks has a bound.  A
NULL or empty text has no terms: such a document is never found, and such a query
finds nothing.  Of equal rows each counts and is ranked by itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import id_or_null, texts
from accesslens.llm.wordhash import ranges, word_bounds, word_hashes
from accesslens.session import new_run_dir, store

QUERY_BLOCK = 1000
#: Documents searched at once; their impact lists stay in memory.
DOC_BLOCK = 16384
#: Positions read from each list in the first round; each round reads twice as many as the one before.
FIRST_DEPTH = 16
#: Characters tokenised at once.
SLICE_CHARS = 1 << 21

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: ASCII characters other than letters and digits stand between terms.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX = "doc_id long, n long, terms binary, counts binary"
FOUND = "query int, doc_id long, score long"


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order; only A to Z are lower-cased."""
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in _TERM.findall(text or "")]


def _hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_bounds(data, BREAKS)
    return starts, word_hashes(data, starts, ends)


def _indexed(known: np.ndarray):
    """Each document as its number of terms and the query terms in it, by their place in ``known``."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pdf in batch.groupby((batch["text"].str.len().cumsum() // SLICE_CHARS).to_numpy()):
                encoded = [t.encode("utf-8").lower() for t in pdf["text"]]
                begins = np.cumsum([0] + [len(e) + 1 for e in encoded])
                starts, hashes = _hashes(b"\n".join(encoded))
                doc = np.searchsorted(begins, starts, side="right") - 1
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                keys, counts = np.unique(doc[hit] * len(known) + at[hit], return_counts=True)
                cuts = np.searchsorted(keys, np.arange(len(pdf) + 1) * len(known))
                terms, counts = (keys % len(known)).astype("<i4"), counts.astype("<i4")
                yield pd.DataFrame({
                    "doc_id": pdf["doc_id"].to_numpy(), "n": np.bincount(doc, minlength=len(pdf)),
                    "terms": [terms[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
                    "counts": [counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})
    return scan


def _totals(size: int):
    """Per task, how many documents hold each term; as terms -1 and -2 the documents with terms and all terms."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, length = np.zeros(size, dtype=np.int64), 0, 0
        for pdf in batches:
            holding += np.bincount(np.frombuffer(b"".join(pdf["terms"]), dtype="<i4"), minlength=size)
            documents, length = documents + int((pdf["n"] > 0).sum()), length + int(pdf["n"].sum())
        found = np.flatnonzero(holding)
        yield pd.DataFrame({"term": np.r_[found, -1, -2], "n": np.r_[holding[found], documents, length]})
    return scan


class ImpactLists:
    """A block of documents, by document and by term."""

    def __init__(self, pdf: pd.DataFrame, weights: np.ndarray, documents: int, length: int):
        sizes = [len(t) // 4 for t in pdf["terms"]]
        self.doc_id = pdf["doc_id"].to_numpy()
        self.first = np.cumsum([0, *sizes])
        self.term = np.frombuffer(b"".join(pdf["terms"]), dtype="<i4").astype(np.int64)
        count = np.frombuffer(b"".join(pdf["counts"]), dtype="<i4").astype(np.int64)
        doc = np.repeat(np.arange(len(pdf)), sizes)
        # The least value of m where there are no terms at all.
        m = 75 + 25 * pdf["n"].to_numpy() * documents // max(length, 1)
        self.impact = weights[self.term] * (1_000_000_000 * count // (1000 * count + 12 * m[doc]))
        order = np.lexsort((doc, -self.impact, self.term))
        self.list_doc, self.list_impact = doc[order], self.impact[order]
        self.place = np.empty_like(order)  # of each document's terms in their lists
        self.place[order] = np.arange(len(order))
        self.list_first = np.searchsorted(self.term[order], np.arange(len(weights) + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of the block with the highest scores above 0, and these scores."""
        times = np.zeros(len(self.list_first) - 1, dtype=np.int64)
        times[terms] = repeats
        begin, end = self.list_first[terms], self.list_first[terms + 1]
        best = begin.copy()  # the first position not seen
        seen = np.zeros(len(self.list_doc) + 1, dtype=bool)
        met = np.zeros(len(self.doc_id), dtype=bool)
        docs, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        read, depth = begin, FIRST_DEPTH
        while True:
            upto = np.minimum(read + depth, end)
            new = np.unique(self.list_doc[ranges(read, upto)])
            new = new[~met[new]]
            met[new] = True
            # Direct access: all impacts and positions of the new documents.
            sizes = self.first[new + 1] - self.first[new]
            entries = ranges(self.first[new], self.first[new + 1])
            owner = np.repeat(np.arange(len(new)), sizes)
            values = np.zeros(len(new), dtype=np.int64)
            np.add.at(values, owner, self.impact[entries] * times[self.term[entries]])
            seen[self.place[entries]] = True
            docs, scores = np.r_[docs, new], np.r_[scores, values]
            if len(docs) > k:
                top = np.lexsort((self.doc_id[docs], -scores))[:k]
                docs, scores = docs[top], scores[top]
            for i in np.flatnonzero(best < end):
                rest = seen[best[i]:end[i]]
                gap = int(rest.argmin())
                best[i] = end[i] if rest[gap] else best[i] + gap
            # The impact at the best position; a list seen to its end has nothing for other documents.
            threshold = int((np.where(best < end, self.list_impact[best - 1], 0) * repeats).sum())
            if threshold == 0 or len(docs) == k and scores.min() > threshold:
                break
            read, depth = upto, 2 * depth
        found = scores > 0
        return self.doc_id[docs[found]], scores[found]


def _searched(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int):
    def search(pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        lists = ImpactLists(pdf, weights, documents, length)
        if len(lists.term):
            for i, (terms, repeats) in enumerate(queries):
                doc_ids, scores = lists.best(terms, repeats, k)
                if len(doc_ids):
                    yield pd.DataFrame({"query": i, "doc_id": doc_ids, "score": scores})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0
        for pdf in batches:
            waiting.append(pdf)
            rows += len(pdf)
            if rows >= DOC_BLOCK:
                yield from search(pd.concat(waiting))
                waiting, rows = [], 0
        if waiting:
            yield from search(pd.concat(waiting))
    return scan


def _search_block(docs: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """The ``k`` best documents for each query, numbered by its place in the list."""
    spark = docs.sparkSession
    terms = sorted({t for q in queries for t in q})
    if not terms:
        return spark.createDataFrame([], FOUND + ", rank int")
    hashes = _hashes("\n".join(terms).encode("utf-8"))[1]
    order = np.argsort(hashes)
    known, number = hashes[order], {terms[j]: i for i, j in enumerate(order)}
    index = store(texts(docs).select("doc_id", "text").mapInPandas(_indexed(known), INDEX), new_run_dir(spark, "search"), "index")
    totals = dict(map(tuple, index.mapInPandas(_totals(len(known)), "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    documents, length = totals.get(-1, 0), totals.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(known))])
    numbered = [(np.array([number[t] for t in q], dtype=np.int64), np.array(list(q.values()), dtype=np.int64)) for q in queries]
    found = index.mapInPandas(_searched(numbered, weights, documents, length, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def ranked(docs: DataFrame, queries: DataFrame, k: int = 20, block: int = QUERY_BLOCK) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for the text of each query."""
    spark, schema = docs.sparkSession, queries.select(F.col("item_id"), F.lit(0).alias("query")).schema
    rows, found = queries.select("item_id", "text").toLocalIterator(), []
    while items := list(islice(rows, block)):
        best = _search_block(docs, [Counter(terms_of(r.text)) for r in items], k)
        names = spark.createDataFrame([(r.item_id, i) for i, r in enumerate(items)], schema)
        found.append(best.join(F.broadcast(names), "query").select("item_id", "rank", id_or_null(), "score"))
    if not found:
        return spark.createDataFrame([], schema).select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                                        F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found)
