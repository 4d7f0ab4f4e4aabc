"""Text quality from many weak rules instead of one that must pass.

Each rule looks at one property of a text and votes for it, votes against it or
abstains.  Expectation-maximisation over the votes of the whole corpus estimates
how accurate each rule is, without any label; the rules' weighted votes give the
probability that a text is good.  Only the number of texts per pattern of votes
goes to the driver, at most three to the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.fingerprints import words_of
from accesslens.llm.tables import KEY, texts
from accesslens.session import new_run_dir, store

#: Per rule, over the columns of :func:`measures`: when it votes for a text, and when against it.
RULES = {
    "word_length": ("word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words"),
    "symbols": ("20 * n_symbols < n_words", "5 * n_symbols > n_words"),
    "repeated_words": ("10 * n_repeat_words < n_words", "3 * n_repeat_words > n_words"),
    "repeated_lines": ("n_dup_lines = 0 AND n_lines > 1", "3 * n_dup_lines > n_lines"),
    "capitals": ("20 * n_capitals < n_words", "3 * n_capitals > n_words"),
    "doubled_marks": ("50 * n_doubled < n_words", "5 * n_doubled > n_words"),
    "lone_marks": ("50 * n_lone < n_words", "10 * n_lone > n_words"),
    "cells": ("50 * n_bars < n_words", "10 * n_bars > n_words"),
    "sentences": ("60 * n_sentences > n_words", "400 * n_sentences < n_words"),
}


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(runs: Column) -> Column:
    """Words inside runs of three that occur at least twice; ``runs`` has a hash for each run."""
    placed = F.sort_array(F.transform(runs, lambda g, i: F.struct(g.alias("run"), i.alias("at"))))
    again = bound(placed, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: (x["run"] == F.get(s, i - 1)["run"]) | (x["run"] == F.get(s, i + 1)["run"])),
        lambda x: x["at"])))
    new = bound(again, lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))))
    return F.aggregate(new, F.lit(0), lambda total, x: total + x)


def repeat_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of three that the text has twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = bound(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    return bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(_covered(r)))


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, for every document; all counts are 0 for an empty or NULL text."""
    none = F.array().cast("array<string>")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    found = texts(docs).select(*KEY, "text", bound(F.coalesce(words_of(F.col("text")), none), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        repeat_words(w).alias("n_repeat_words"))).alias("m"), bound(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"))
    counted = {"n_symbols": r"[#*$%&|<>]", "n_capitals": r"[A-Z]{3}", "n_doubled": r"[!?*$%&#]{2}",
               "n_sentences": r"[.!?][ \n]", "n_lone": r"(?<![^ \t-\r])[^\p{L}\p{N}\s]++(?![^ \t-\r])", "n_bars": r"[|\t]"}
    return found.select(*KEY, "m.*", "l.*", *[F.regexp_count("text", F.lit(p)).alias(n) for n, p in counted.items()]).select(
        *KEY, *[F.col(c).cast("long").alias(c) for c in
                ("n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", *counted)])


def votes(rules: dict[str, tuple[str, str]] = RULES) -> list[Column]:
    """One column per rule: 1 for a text, -1 against it, 0 if the rule abstains."""
    return [F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0).alias(name) for name, (good, bad) in rules.items()]


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Log-odds that a text is good before any vote, and what each rule's votes add to them.

    ``patterns`` has the number of texts per pattern of votes.  How often a rule
    votes each way on good and on poor texts, which is its accuracy, is estimated
    together with which texts are good, starting from the texts no rule is against.
    """
    rules = len(patterns[0][0]) if patterns else 0
    base, odds = 0.0, [{-1: -2.0, 0: 0.0, 1: 0.2} for _ in range(rules)]
    for _ in range(rounds if patterns else 0):
        counts = [[{-1: 1.0, 0: 1.0, 1: 1.0} for _ in range(rules)] for _ in range(2)]
        sizes = [1.0, 1.0]
        for pattern, n in patterns:
            good = 1 / (1 + math.exp(-base - sum(o[v] for o, v in zip(odds, pattern))))
            for kind, part in enumerate((n * (1 - good), n * good)):
                sizes[kind] += part
                for i, vote in enumerate(pattern):
                    counts[kind][i][vote] += part
        base = math.log(sizes[1] / sizes[0])
        odds = [{v: math.log(good[v] / sum(good.values()) / (poor[v] / sum(poor.values()))) for v in good}
                for poor, good in zip(*counts)]
    return base, odds


def quality(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """The measures of every document, each rule's vote and ``good``, the probability that the text is good."""
    measured = store(measures(docs), new_run_dir(docs.sparkSession, "rules"), "measures")
    voted = measured.select("*", *votes(rules))
    patterns = [(tuple(r[:-1]), r[-1]) for r in sorted(voted.groupBy(*rules).count().collect())]
    base, odds = estimate(patterns)
    score = F.lit(base)
    for name, added in zip(rules, odds):
        score += F.when(F.col(name) == 1, added[1]).when(F.col(name) == -1, added[-1]).otherwise(added[0])
    return voted.withColumn("good", 1 / (1 + F.exp(-score)))
