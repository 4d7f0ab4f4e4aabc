"""Expected quality grade of a text, by ordinal regression on graded ratings.

One set of weights over hashed features of the text gives a score; ordered
thresholds cut it into grades (a cumulative-link model).  A document is selected
by its tail probability: how likely it is to reach a grade at all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm import linear

#: A document is dropped only if it is less likely than this to reach the lowest grade worth keeping.
LEAST_PROBABILITY = 0.25


def features(text: str) -> np.ndarray:
    return np.concatenate([linear.word_features(text), linear.shape_features(text)])


def grades(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2: poor text; sound but toxic; sound and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def train(docs: DataFrame, ratings: DataFrame, levels: int = 3, sample: int = 8000, penalty: float = 1e-3) -> linear.Model:
    """Fit on at most ``sample`` rated documents; ``ratings`` has ``doc_id`` and ``grade``, from 0 to ``levels`` - 1."""
    return linear.fit(linear.gathered(linear.sampled(ratings, docs, sample), features), levels, penalty)


def tail_probabilities(model: linear.Model, text: Column) -> Column:
    """For each grade above 0, the probability that a text reaches it; their sum is the expected grade."""
    return linear.reached(model, features)(text)


def select(docs: DataFrame, model: linear.Model, grade: int = 1, least: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` whose text reaches ``grade`` with a probability of at least ``least``."""
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         tail_probabilities(model, F.col("text"))[grade - 1].alias("reached"))
    return judged.filter(F.col("reached") >= least).select("row.*")
