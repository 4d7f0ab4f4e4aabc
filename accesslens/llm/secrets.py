"""Secrets in texts: three known forms, and strings too random to be words.

Known forms are values assigned to names such as ``password``, access keys that
begin with ``AKIA``, and long runs of hexadecimal digits.  Random strings are found
by their Shannon entropy: a window of ``WINDOW`` characters slides over every long
run of a character class, and where the entropy of the characters in it reaches the
class's threshold, the window is a part of a secret.  Counts go on from window to
window, one character in and one out.  Runs on the allow-list, such as words
without digits, numbers, UUIDs and placeholders, are left alone.

A span is ``kind:start:end`` in characters, the end exclusive.  A NULL text counts
as an empty one, without spans; equal rows are scanned each by itself.  All of it is
built-in Spark functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import texts

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
#: Known forms in the order in which spans with one start are listed.
KNOWN = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}

WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """Characters that secrets of one encoding consist of, and the entropy in bits that makes a window suspicious."""

    name: str
    characters: str
    bits: float

    def runs(self) -> str:
        one = "[" + self.characters.replace("-", r"\-") + "]"
        return f"(?<!{one}){one}{{{WINDOW},}}"


CLASSES = [
    CharacterClass("random_hex", "0123456789abcdefABCDEF", 2.9),
    CharacterClass("random_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.8),
]
#: Runs that are no secrets however mixed they look.
ALLOWED = [
    r"^[^0-9]*\z",
    r"^[^A-Za-z]*\z",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z",
    "(?i)example|sample|placeholder|dummy|xxxx|0123456789|abcdefgh",
]

_SPANS = "array<struct<start:int,end:int>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, as text and place.

    Their places follow from the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("found"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.length(piece["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    return F.aggregate(F.filter(pieces, lambda p: p["match"].isNotNull()), start, add, lambda state: state["found"])


def random_parts(run: Column, kind: CharacterClass) -> Column:
    """Where the windows with enough entropy lie in a run, overlapping ones joined."""
    # With c characters of a kind among w, entropy is log2(w) - sum(c * log2(c)) / w.
    terms = F.lit([c * math.log2(c) if c else 0.0 for c in range(WINDOW + 1)])
    most = WINDOW * (math.log2(WINDOW) - kind.bits)
    codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(kind.characters), c))
    steps = F.transform(codes, lambda code, i: F.struct(
        code.alias("enters"), F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(0).alias("leaves"), (i + 1).alias("end")))
    start = F.struct(F.array_repeat(F.lit(0), len(kind.characters) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                     F.array().cast(_SPANS).alias("spans"))

    def slide(state: Column, step: Column) -> Column:
        counts, enters, leaves = state["counts"], step["enters"], step["leaves"]
        more, less = F.get(counts, enters), F.get(counts, leaves)
        change = F.get(terms, more + 1) - F.get(terms, more) + F.when(leaves > 0, F.get(terms, less - 1) - F.get(terms, less)).otherwise(0.0)
        total = state["sum"] + F.when(enters == leaves, 0.0).otherwise(change)
        moved = F.transform(counts, lambda c, i: c + F.when(i == enters, 1).otherwise(0) - F.when((i == leaves) & (i > 0), 1).otherwise(0))
        begin, spans = step["end"] - WINDOW, state["spans"]
        last = F.get(spans, F.size(spans) - 1)
        joins = last.isNotNull() & (last["end"] >= begin)
        kept = F.when(joins, F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0)))).otherwise(spans)
        span = F.struct(F.when(joins, last["start"]).otherwise(begin).alias("start"), step["end"].alias("end"))
        found = F.when((begin >= 0) & (total <= most + 1e-9), F.array_append(kept, span)).otherwise(spans)
        return F.struct(moved.alias("counts"), total.alias("sum"), found.alias("spans"))

    return F.aggregate(steps, start, slide, lambda state: state["spans"])


def _listed(found: Column, kind: str, place: int) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, separated by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan(docs: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Per document the spans of the known forms, one column each, and of ``random`` strings."""
    rows = texts(docs)
    for kind, pattern in KNOWN.items():
        rows = rows.withColumn(kind, matches(F.col("text"), pattern))
    rows = rows.withColumn("assign", F.filter("assign", lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 1)) >= LEAST_VALUE))
    harmless = "|".join(f"(?:{p})" for p in (ALLOWED if allowed is None else allowed))
    for kind in CLASSES:
        runs = matches(F.col("text"), kind.runs())
        rows = rows.withColumn(kind.name, F.filter(runs, lambda m: ~m["match"].rlike(harmless)) if harmless else runs)
    random = [_listed(F.flatten(F.transform(F.col(kind.name), lambda m: F.transform(
        random_parts(m["match"], kind), lambda p: F.struct((m["start"] + p["start"]).alias("start"), (m["start"] + p["end"]).alias("end"))))),
        kind.name, len(KNOWN) + i) for i, kind in enumerate(CLASSES)]
    known = [_listed(F.col(kind), kind, i).alias(kind) for i, kind in enumerate(KNOWN)]
    return rows.select("doc_id", "digest", *known, F.concat(*random).alias("random"))
