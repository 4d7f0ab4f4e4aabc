"""Collocation mining over the prefix-free parse of a corpus.

Texts repeat themselves: copies, boilerplate, common passages.  So each text is cut
into chunks where its content says so, at pairs of words whose hash is a multiple of
``CHUNK_WORDS``, and equal passages are cut alike wherever they stand.  Each chunk
also takes in the first words of the next one, enough for every phrase to lie whole
in some chunk.  Distinct chunks form a dictionary with their frequencies; phrases are
counted there once per distinct chunk, times its frequency.  A phrase in the shared
words counts only in the chunk in which it begins.

Phrases are counted by length.  A phrase that occurs ``least`` times is made of
shorter ones that do, so each length first passes a bitmap of the frequent phrases
one word shorter.  The bitmap has a fixed size.  What it lets through in error is
counted like the rest and then fails the threshold, so counts are whole whatever the
size of the corpus.

A text is cut into pieces at punctuation and line ends; no phrase spans two pieces.
NULL and empty texts have none.  A NULL language counts as ``und``.  Equal rows count
each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.wordhash import mix, run_hashes, word_bounds, word_hashes
from accesslens.session import new_run_dir, store

#: Mean number of words in a chunk.
CHUNK_WORDS = 48
#: The bitmap of frequent phrases has 2**25 bits, 4 MB, at every size of the corpus.
BITMAP_BITS = 25
SLICE_BYTES = 1 << 21

_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(_ENDS) + b" ")


def plain_form(text: str) -> bytes:
    """Lower-case words with one space between, and one line per piece."""
    line = text.encode("utf-8").translate(_PLAIN)
    for many, one in ((b"  ", b" "), (b" \n", b"\n"), (b"\n ", b"\n"), (b"\n\n", b"\n")):
        while many in line:
            line = line.replace(many, one)
    return line.strip(b" \n")


def _slices(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Rows whose texts together have about ``SLICE_BYTES``."""
    for batch in batches:
        for _, pdf in batch.groupby((batch[column].str.len().cumsum() // SLICE_BYTES).to_numpy()):
            yield pdf


def _parsed(overlap: int):
    """Each text's chunks; ``shared`` is the number of words at the end that belong to the next chunk."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _slices(batches, "text"):
            forms = [plain_form(t) for t in pdf["text"]]
            data = b"\n".join(forms)
            starts, ends = word_bounds(data)
            if not len(starts):
                continue
            # The words of each text, and the pairs of words before which a chunk begins.
            texts = np.searchsorted(starts, np.cumsum([0] + [len(f) + 1 for f in forms]))
            pairs = run_hashes(word_hashes(data, starts, ends), 2)
            cuts = np.flatnonzero(pairs % np.uint64(CHUNK_WORDS) == 0)
            of_text = np.searchsorted(texts, cuts, side="right") - 1
            inside = (cuts > texts[of_text]) & (cuts + overlap < texts[of_text + 1])
            first = np.unique(np.r_[texts[:-1][np.diff(texts) > 0], cuts[inside]])
            last = np.r_[first[1:], len(starts)]
            shared = np.where(np.isin(last, texts), 0, overlap)
            langs = pdf["lang"].to_numpy()[np.searchsorted(texts, first, side="right") - 1]
            spans = zip(starts[first].tolist(), ends[last + shared - 1].tolist())
            yield pd.DataFrame({"lang": langs, "shared": shared, "chunk": [data[a:b] for a, b in spans]})
    return scan


def dictionary(docs: DataFrame, longest: int = 3) -> DataFrame:
    """Distinct chunks per language with their frequency ``n``."""
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return (rows.mapInPandas(_parsed(longest - 1), "lang string, shared int, chunk binary")
            .groupBy("lang", "shared", "chunk").agg(F.count(F.lit(1)).alias("n")))


def _slots(hashes: np.ndarray, lang: str) -> np.ndarray:
    """Places in the bitmap for phrases of one language."""
    salt = word_hashes(b"x" + lang.encode("utf-8"), np.array([0]), np.array([1 + len(lang.encode("utf-8"))]))
    return (mix(hashes ^ salt) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    return words if length == 1 else run_hashes(words, length)


def _counted(length: int, bitmap: np.ndarray | None):
    """Phrases of ``length`` words in distinct chunks, with their frequencies, summed within each slice."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in _slices(batches, "chunk"):
            for lang, pdf in piece.groupby("lang"):
                data = b"\n".join(pdf["chunk"])
                starts, ends = word_bounds(data)
                sizes = pdf["chunk"].str.len().to_numpy()
                chunk_ends = np.searchsorted(starts, np.cumsum(sizes + 1) - 1)
                chunk_starts = np.r_[0, chunk_ends[:-1]]
                last = np.repeat(chunk_ends - pdf["shared"].to_numpy(), chunk_ends - chunk_starts)
                times = np.repeat(pdf["n"].to_numpy(), chunk_ends - chunk_starts)
                count = len(starts) - length + 1
                if count < 1:
                    continue
                begins = np.arange(count)
                ok = begins < last[:count]
                # No end of a piece, nor of a chunk, between the phrase's words.
                breaks = np.r_[0, np.cumsum(np.frombuffer(data, dtype=np.uint8)[ends[:-1]] == 10)]
                ok &= breaks[length - 1:] == breaks[:count]
                words = word_hashes(data, starts, ends)
                if bitmap is not None:
                    frequent = _bits(bitmap, _slots(_phrase_hashes(words, length - 1), lang))
                    ok &= frequent[:count] & frequent[1:count + 1]
                begins = begins[ok]
                if not len(begins):
                    continue
                _, first, which = np.unique(_phrase_hashes(words, length)[ok], return_index=True, return_inverse=True)
                sums = np.zeros(len(first), dtype=np.int64)
                np.add.at(sums, which, times[begins])
                at = begins[first]
                phrases = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at + length - 1].tolist())]
                yield pd.DataFrame({"lang": [lang] * len(phrases), "phrase": phrases, "f": sums})
    return scan


def _bits(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1


def _marked(length: int):
    """The bitmap's words in which the phrases of this task have bits."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
        for batch in batches:
            for lang, pdf in batch.groupby("lang"):
                data = b" ".join(pdf["phrase"])
                words = word_hashes(data, *word_bounds(data))
                slots = _slots(_phrase_hashes(words, length)[::length], lang)
                np.bitwise_or.at(bitmap, slots >> 6, np.uint64(1) << (slots & 63).astype(np.uint64))
        place = np.flatnonzero(bitmap)
        yield pd.DataFrame({"place": place, "bits": bitmap[place].view(np.int64)})
    return scan


def frequent_bitmap(phrases: DataFrame, length: int) -> np.ndarray:
    """A set of phrases as a bitmap of fixed size; it may also contain phrases that are not in the set."""
    rows = (phrases.select("lang", "phrase").mapInPandas(_marked(length), "place long, bits long")
            .groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    bitmap[rows["place"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return bitmap


def phrase_counts(chunks: DataFrame, longest: int, least: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more, and each language's number of words."""
    totals, counts, bitmap = None, None, None
    for length in range(1, longest + 1):
        found = (chunks.mapInPandas(_counted(length, bitmap), "lang string, phrase binary, f long")
                 .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))
        if length == 1:
            words = store(found, folder, "words")
            totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
            found = words
        frequent = store(found.filter(F.col("f") >= least).withColumn("length", F.lit(length)), folder, f"phrases-{length}")
        if length < longest:
            bitmap = frequent_bitmap(frequent, length)
        counts = frequent if counts is None else counts.unionByName(frequent)
    return counts.withColumn("phrase", F.col("phrase").cast("string")), totals


def _joined(words: Column, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases per language whose words stand together more often than apart.

    ``a`` is a phrase's frequency, ``l`` and ``r`` those of its parts at the weakest cut, ``n`` the number of words
    in the language and ``score`` ``a * a / (l * r)`` in millionths, rounded down.  A phrase of which a longer one
    makes up half the occurrences or more is left out.
    """
    folder = new_run_dir(docs.sparkSession, "collocations")
    chunks = store(dictionary(docs, longest), folder, "chunks")
    counts, totals = phrase_counts(chunks, longest, least, folder)
    words = F.split("phrase", " ")
    candidates = counts.filter("length > 1").withColumn("words", words)
    cuts = candidates.select("lang", "phrase", "f", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", _joined(F.col("words"), F.lit(1), F.col("k")).alias("left"),
                        _joined(F.col("words"), F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("f"))
    scored = (parts.join(known.withColumnRenamed("part", "left").withColumnRenamed("f", "l"), ["lang", "left"])
              .join(known.withColumnRenamed("part", "right").withColumnRenamed("f", "r"), ["lang", "right"]))
    # A decimal holds the products, which may pass 64 bits.
    score = F.expr("1000000 * CAST(a AS decimal(15)) * CAST(a AS decimal(15)) div (CAST(l AS decimal(18)) * CAST(r AS decimal(18)))")
    weakest = (scored.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("length") - m + 1), lambda i: _joined(F.col("words"), i, m))))
    longer = (candidates.filter("length > 2").select("lang", F.explode(spans).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    apart = weakest.join(longer, ["lang", "phrase"], "left").filter("longer IS NULL OR 100 * longer < 50 * a")
    listed = apart.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]

    def first(rows: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)

    # The best of each part of a language come first, so that no task orders a whole language.
    best = first(first(listed, "lang", "part"), "lang")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
