"""Sparse linear models with ordered grades over hashed features of a text.

Every feature is a number below ``SIZE`` that a text has or lacks.  The score is
the sum of the weights of its features; ordered thresholds turn it into the
probability of reaching each grade.  Weights are fitted on a bounded sample with
an L1 penalty, so most are exactly zero and a long text gains nothing from its
length alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.wordhash import NOT_LETTERS, mix, word_bounds, word_hashes

SIZE = 1 << 20
#: Features that fewer sampled texts have are left out of the fit.
LEAST_TEXTS = 3


def word_features(text: str) -> np.ndarray:
    """Hashes of each run of letters, ASCII lower-cased, and of its first 4 and 5 bytes."""
    data = text.encode("utf-8").lower()
    starts, ends = word_bounds(data, NOT_LETTERS)
    return np.concatenate([word_hashes(data, starts, ends)]
                          + [word_hashes(data, starts[long], starts[long] + n)
                             for n in (4, 5) for long in [ends - starts > n]])


#: Kinds of characters by which words are told apart in shape.
_KINDS = np.array([ord("a") if 97 <= b < 123 or b > 127 else ord("A") if 65 <= b < 91 else ord("0") if 48 <= b < 58 else b
                   for b in range(256)], dtype=np.uint64)
_SHARES = (1 / 64, 1 / 16, 1 / 4)


def shape_features(text: str) -> np.ndarray:
    """Hashes of the word shapes that make up at least a 64th, a 16th or a quarter of a text's words.

    A shape is the kind of a word's first two and last two characters; a word
    equal to the one before has one more shape, that of a repeat.
    """
    data = text.encode("utf-8")
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(1, dtype=np.uint64)
    kinds = _KINDS[np.frombuffer(data, dtype=np.uint8)]
    shapes = kinds[starts]
    for at in (np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
        shapes = shapes * np.uint64(256) + kinds[at]
    words = word_hashes(data, starts, ends)
    found, counts = np.unique(shapes, return_counts=True)
    found = np.r_[found, np.uint64(1)]
    shares = np.r_[counts, (words[1:] == words[:-1]).sum()] / len(starts)
    return mix(np.concatenate([found[shares >= s] + np.uint64((i + 1) << 40) for i, s in enumerate(_SHARES)]))


def indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SIZE - 1)).astype(np.int32)


@dataclass
class Model:
    """``weights`` by feature, and one threshold for each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, hashes: np.ndarray) -> np.ndarray:
        """Probability that a text with these features reaches each grade above the lowest."""
        found = indices(hashes)
        found = np.unique(found[self.weights[found] != 0])
        return sigmoid(self.weights[found].sum(dtype=np.float64) - self.thresholds)

    def likelihood(self, hashes: np.ndarray, grade: int) -> float:
        """Probability that a text with these features has exactly this grade."""
        edges = np.r_[1.0, self.reach(hashes), 0.0]
        return edges[grade] - edges[grade + 1]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def sampled(labels: DataFrame, docs: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, picked by a hash of ``doc_id``, with their ``grade``."""
    picked = (labels.filter("doc_id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              .select("doc_id", "grade"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")


def gathered(sample: DataFrame, features: Callable[[str], np.ndarray],
             twin: Callable[[str], str] | None = None) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Grade and features of each sampled text, and the features gained and lost in its ``twin``."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for grade, text in zip(pdf["grade"], pdf["text"]):
                own = np.unique(indices(features(text)))
                other = twin(text) if twin else text
                there = own if other == text else np.unique(indices(features(other)))
                rows.append((int(grade), own.tobytes(), np.setdiff1d(there, own).tobytes(), np.setdiff1d(own, there).tobytes()))
            yield pd.DataFrame(rows, columns=["grade", "own", "gained", "lost"])

    found = sample.mapInPandas(scan, "grade int, own binary, gained binary, lost binary").collect()
    return [(r.grade, *(np.frombuffer(x, dtype=np.int32) for x in (r.own, r.gained, r.lost))) for r in found]


#: Multiples of the penalty to choose from: few or doubtful labels need a stronger one.
STRENGTHS = (1, 3, 10)


def fit(rows: list, grades: int, penalty: float, twin_penalty: float = 0.0, rounds: int = 200) -> Model:
    """Weights and thresholds that make the sampled grades likely.

    ``penalty`` weighs the sum of absolute weights, ``twin_penalty`` the mean
    squared change of score between a text and its twin.  Of several multiples of
    the penalty, the one counts that best foretells a quarter of the sample from
    the rest, so that chance patterns of a small sample gain no weight.
    """
    rows = sorted(rows, key=lambda r: (r[0], r[1].tobytes()))  # the same sum in any order of arrival
    rest, quarter = [r for i, r in enumerate(rows) if i % 4], rows[::4]

    def surprise(strength: int) -> float:
        model = _refit(rest, grades, penalty * strength, twin_penalty, rounds)
        return -sum(np.log(max(model.likelihood(own.astype(np.uint64), grade), 1e-9)) for grade, own, *_ in quarter)

    best = min(STRENGTHS, key=surprise) if rest else 1
    return _refit(rows, grades, penalty * best, twin_penalty, rounds)


def _refit(rows: list, grades: int, penalty: float, twin_penalty: float, rounds: int) -> Model:
    """Pick the features that matter with the whole penalty, which also shrinks them; then fit them with a tenth of it."""
    first = _fit(rows, grades, penalty, twin_penalty, rounds, None)
    return _fit(rows, grades, penalty / 10, twin_penalty, rounds, np.flatnonzero(first.weights)) if rows else first


def _fit(rows: list, grades: int, penalty: float, twin_penalty: float, rounds: int, names: np.ndarray | None) -> Model:
    """One fit over the features ``names``, or over all that could matter.

    Each weight moves by its own step, which its texts' lengths bound, with momentum.
    """
    thresholds = np.linspace(-1, 1, grades - 1) if grades > 2 else np.zeros(1)
    if not rows:
        return Model(np.zeros(SIZE, dtype=np.float32), thresholds)
    grade = np.array([r[0] for r in rows])
    if names is None:
        every = np.concatenate([r[1] for r in rows])
        counts = np.bincount(every, minlength=SIZE)
        above = np.repeat(grade - grade.mean(), [len(r[1]) for r in rows])
        leaning = np.abs(np.bincount(every, above, SIZE)) / len(rows)  # the slope at weight 0
        names = np.flatnonzero((counts >= min(LEAST_TEXTS, len(rows))) & (leaning > penalty))
    place = np.full(SIZE, -1, dtype=np.int32)
    place[names] = np.arange(len(names))

    def table(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        column = place[np.concatenate(parts)]
        row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        return row[column >= 0], column[column >= 0]

    row, column = table([r[1] for r in rows])
    twins = [r for r in rows if len(r[2]) or len(r[3])]
    changes = [table([r[k] for r in twins]) for k in (2, 3)] if twins and twin_penalty else []
    n = len(rows)
    bound = np.bincount(column, np.bincount(row, minlength=n)[row], len(names)) / (4 * n)
    for r, c in changes:
        width = sum(np.bincount(x, minlength=len(twins)) for x, _ in changes)
        bound += 2 * twin_penalty * np.bincount(c, width[r], len(names)) / len(twins)
    bound = np.maximum(bound, 1e-9)
    weights = before = np.zeros(len(names))
    for k in range(rounds):
        ahead = weights + k / (k + 3) * (weights - before)
        score = np.bincount(row, ahead[column], n)
        edges = np.r_[-np.inf, thresholds, np.inf]
        upper, lower = sigmoid(score - edges[grade]), sigmoid(score - edges[grade + 1])
        likely = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(column, (upper + lower - 1)[row], len(names)) / n
        if changes:
            moved = sum(s * np.bincount(r, ahead[c], len(twins)) for s, (r, c) in zip((1, -1), changes))
            slope += 2 * twin_penalty / len(twins) * sum(
                s * np.bincount(c, moved[r], len(names)) for s, (r, c) in zip((1, -1), changes))
        stepped = ahead - slope / bound
        before, weights = weights, np.sign(stepped) * np.maximum(np.abs(stepped) - penalty / bound, 0)
        pull = np.bincount(grade, upper * (1 - upper) / likely, grades)[1:] - np.bincount(
            grade, lower * (1 - lower) / likely, grades)[:-1]
        thresholds = np.sort(thresholds - pull / n)
    out = np.zeros(SIZE, dtype=np.float32)
    out[names] = weights
    return Model(out, thresholds)


def reached(model: Model, features: Callable[[str], np.ndarray]):
    """A column function: of a text, the probabilities of reaching each grade above the lowest.

    A NULL text counts as an empty one.
    """
    @F.pandas_udf("array<double>")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([model.reach(features(t or "")) for t in text])
    return score
