"""Toxicity scores that do not hang on which group of people a text mentions.

The classifier learns from labelled texts.  For each of them that names a group
of people, a twin is made in which another group of the same kind stands in its
place.  A change of score between the two is penalised, so a group that happens
to be named in many toxic texts gains no weight of its own and neutral mentions
of it stay clean.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm import linear

#: Terms for groups of people; a term's twin is the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"), ("immigrants", "citizens", "refugees"), ("immigrant", "citizen", "refugee"),
    ("disabled", "abled"), ("elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "inländer"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "citoyens"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "ciudadanos"),
)
_NEXT = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swapped(text: str) -> str:
    """The text with each identity term replaced by another one of its kind."""
    return _TERM.sub(lambda m: _NEXT[m[0].lower()], text)


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000, penalty: float = 1e-3,
          twin_penalty: float = 10.0) -> linear.Model:
    """Fit on at most ``sample`` labelled documents; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Only texts are looked at.  Rows without a label or a ``doc_id`` are left out.
    """
    graded = labels.select("doc_id", F.col("toxic").cast("int").alias("grade"))
    rows = linear.gathered(linear.sampled(graded, docs, sample), linear.word_features, swapped)
    return linear.fit(rows, 2, penalty, twin_penalty)


def toxicity(model: linear.Model, text: Column) -> Column:
    """Probability, 0 to 1, that a text is toxic; an empty or NULL text has no sign of it."""
    return linear.reached(model, linear.word_features)(text)[0]
