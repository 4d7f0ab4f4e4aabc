"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each with a positive weight: how often it occurs.  In
each of ``samples`` draws every word gets a step and an offset on the logarithmic
scale of weights and a rank, all from a hash of the word.  Steps and ranks follow
gamma distributions.  The weight is rounded down to the word's own grid of steps,
and the word with the least rank for its rounded weight is picked.  Two texts agree
in a draw with a probability equal to their generalised Jaccard similarity: the sum
of the lesser weights over the sum of the greater ones.

The draws of a text are made with numpy, a few hundred words at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import KEY, texts
from accesslens.llm.wordhash import word_bounds, word_hashes

#: The standard error of a likeness is at most 0.5 / sqrt(SAMPLES), that is 0.044.
SAMPLES = 128
#: Words whose draws are made together.
CHUNK = 256
#: Exponential variables for 16 random bits; two of them make a gamma variable of shape 2.
_EXPONENTIAL = -np.log((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)
_BREAK = r"[ \t\n\x0B\f\r]+"


def words_of(text: Column) -> Column:
    """The words of a text, in order; NULL if it has none."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner != "", F.split(inner, _BREAK))


def _scattered(h: np.ndarray) -> np.ndarray:
    """64 bits that look independent even for related numbers."""
    h = h * _FACTORS[0]
    h ^= h >> np.uint64(32)
    h *= _FACTORS[1]
    h ^= h >> np.uint64(29)
    return h


def _sixteens(h: np.ndarray) -> np.ndarray:
    """The four 16-bit parts of each number, lowest first."""
    return h.astype("<u8", copy=False).view("<u2").reshape(*h.shape, 4)


def draws(words: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """What each draw picks from a set, as 32-bit numbers; an empty set has zeros.

    ``words`` are distinct 64-bit hashes, and ``weights`` may be any numbers above 0.
    """
    seeds = _scattered(np.arange(1, samples + 1, dtype=np.uint64))
    each = np.arange(samples)
    least, picked = np.full(samples, np.inf), np.zeros(samples, dtype=np.uint64)
    for i in range(0, len(words), CHUNK):
        some = words[i:i + CHUNK]
        bits = _scattered(some[:, None] + seeds)
        part, more = _sixteens(bits), _sixteens(bits * _FACTORS[2])
        step = _EXPONENTIAL[part[..., 0]] + _EXPONENTIAL[part[..., 1]]
        offset = part[..., 2] * np.float32(2.0 ** -16)
        level = np.floor(np.log(weights[i:i + CHUNK]).astype(np.float32)[:, None] / step + offset)
        rank = np.log(_EXPONENTIAL[more[..., 2]] + _EXPONENTIAL[more[..., 3]]) - step * (level - offset + 1)
        at = rank.argmin(axis=0)
        better = rank[at, each] < least
        least = np.where(better, rank[at, each], least)
        element = _scattered(some[at] + level[at, each].astype(np.int64).view(np.uint64))
        picked = np.where(better, element, picked)
    return (picked >> np.uint64(32)).astype(np.int64)


def text_draws(text: str, samples: int = SAMPLES) -> np.ndarray:
    """The draws of a text's words, weighted by how often they occur."""
    data = text.encode("utf-8")
    words, counts = np.unique(word_hashes(data, *word_bounds(data)), return_counts=True)
    return draws(words, counts, samples)


def fingerprints(rows: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """The rows' columns but ``text``, and ``draws``: one number per draw.

    Texts without a word all have the same draws, which no other text has.
    """
    @F.pandas_udf("array<long>")
    def drawn(text: pd.Series) -> pd.Series:
        return text.map(lambda t: text_draws(t or "", samples))

    return rows.select(*[c for c in rows.columns if c != "text"], drawn("text").alias("draws"))


def text_form(draws: Column) -> Column:
    """A fingerprint as a string: eight hex digits for each draw."""
    return F.array_join(F.transform(draws, lambda d: F.lpad(F.lower(F.hex(d)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of draws in which two fingerprints agree: an estimate of the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def in_ranges(rows: DataFrame, per_range: int = 500, most_ranges: int = 4096) -> DataFrame:
    """The rows with their ``range`` of ``doc_id``, and ``guest``: 0, or 1 for a copy that ends the range before.

    Documents are cut into ranges by approximate quantiles.  The guests are the
    first documents of the next range, and of the first one after the last, so
    that every document has its successor in its own range.
    """
    n = rows.count()
    if not n:
        return rows.select("*", F.lit(0).alias("range"), F.lit(0).alias("guest"))
    ranges = max(1, min(most_ranges, n // per_range))
    shares = [i / ranges for i in range(1, ranges)]
    found = rows.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares or [0.5], 10 * most_ranges)).first()
    bounds = sorted({found[0], *(found[1] if shares else [])})
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) - 1
    guest = F.when(F.col("doc_id").isin(bounds), F.array(F.struct(
        F.pmod(F.col("place") - 1, F.lit(len(bounds))).alias("range"), F.lit(1).alias("guest"))))
    return rows.withColumn("place", place).select(*rows.columns, F.inline(F.concat(
        F.array(F.struct(F.col("place").alias("range"), F.lit(0).alias("guest"))),
        F.coalesce(guest, F.array().cast("array<struct<range: int, guest: int>>")))))


def edited_likeness(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    In the copy, the second half of the text is replaced by as many characters
    from the start of the next document; the last is followed by the first.  Per
    document: ``n_chars``, ``edited_sha256``, ``draws``, ``edited_draws``,
    ``near_edited`` and ``near_next``, the likeness to the next document.

    Texts are dealt out once, by range; all later steps stay within the ranges.
    """
    order = Window.partitionBy("range").orderBy("guest", *KEY)
    placed = in_ranges(texts(docs)).select("*", F.row_number().over(order).alias("number"), F.lead("text").over(order).alias("next_text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next_text", F.lit(1), half))
    both = (placed.withColumn("n_chars", F.length("text")).withColumn("edited", edited)
            .select("range", "number", "guest", *KEY, F.col("n_chars").cast("long").alias("n_chars"), F.inline(F.array(
                F.struct(F.lit(None).cast("string").alias("sha256"), F.lit(0).alias("copy"), F.col("text").alias("text")),
                F.struct(F.sha2(F.col("edited").cast("binary"), 256).alias("sha256"), F.lit(1).alias("copy"), F.col("edited").alias("text"))))))
    # Each document is followed by its edited copy, and that by the next document.
    line = Window.partitionBy("range").orderBy("number", "copy")
    return (fingerprints(both, samples)
            .select("*", F.lead("sha256").over(line).alias("edited_sha256"), F.lead("draws").over(line).alias("edited_draws"),
                    F.lead("draws", 2).over(line).alias("next_draws"))
            .filter("guest = 0 AND copy = 0")
            .select(*KEY, "n_chars", "edited_sha256", "draws", "edited_draws",
                    likeness(F.col("draws"), F.col("edited_draws")).alias("near_edited"),
                    likeness(F.col("draws"), F.col("next_draws")).alias("near_next")))
