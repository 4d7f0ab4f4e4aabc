"""Near-duplicate documents by SimHash, found through an inverted index on byte positions.

A document's fingerprint has 64 bits, that is 8 bytes.  Two fingerprints that
differ in at most ``d`` bits differ in at most ``d`` bytes, so they share at
least ``8 - d`` bytes in the same positions: the guaranteed minimum.  The index
files each distinct fingerprint under a few sets of positions, chosen so that
whichever ``d`` bytes differ, one set is untouched.  Within a posting list the
shared positional bytes of each pair are tallied, pairs that reach the minimum
are kept, and only these are verified bit by bit.

Copies share a fingerprint and are indexed once.  A posting list gives links
that hold its near fingerprints together, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.tables import KEY, texts, whole_rows
from accesslens.operators.graph import connected_components
from accesslens.session import new_run_dir, store

SEED = 42
#: Posting lists longer than this are split by one more byte before pairs are tallied.
LIST_SIZE = 1024


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased.  A text of fewer words is one shingle; one without
    words has fingerprint 0.  A bit is set if more than half of the shingle
    hashes have it, repeats included.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    bits = np.packbits(2 * ones > len(hashes))
    return int(bits.view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``digest`` and ``fingerprint`` of every document."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf[["doc_id", "digest"]].assign(
                fingerprint=np.array([fingerprint(t, shingle_words) for t in pdf["text"]], dtype=np.int64))

    return texts(docs).mapInPandas(scan, "doc_id long, digest long, fingerprint long")


def position_sets(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``distance`` positions miss at least one set.

    Chosen greedily among the sets of one size; for a distance of 3 these are
    14 sets of four positions.
    """
    if not 0 <= distance < 8:
        raise ValueError("a distance of 0 to 7 bits can be indexed by bytes")
    size = min(4, 8 - distance)
    left = set(combinations(range(8), distance))
    chosen = []
    while left:
        best = max(combinations(range(8), size), key=lambda s: sum(not set(s) & set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if set(best) & set(x)}
    return chosen


def near_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that connect all pairs within ``distance`` bits."""
    octets = prints.view(np.uint8).reshape(-1, 8)
    if len(prints) > LIST_SIZE:
        varied = [p for p in range(8) if (octets[:, p] != octets[0, p]).any()]
        if len(varied) > distance:  # then a near pair shares one of these bytes as well
            ends = []
            for p in varied:
                order = np.argsort(octets[:, p], kind="stable")
                cuts = np.flatnonzero(np.diff(octets[order, p])) + 1
                ends += [near_links(prints[part], distance) for part in np.split(order, cuts) if len(part) > 1]
            return tuple(np.concatenate([e[i] for e in ends] or [prints[:0]]) for i in (0, 1))
    left, right = [], []
    for i in range(len(prints) - 1):
        shared = (octets[i + 1:] == octets[i]).sum(axis=1)
        kept = i + 1 + np.flatnonzero(shared >= 8 - distance)
        near = kept[np.bitwise_count(prints[kept] ^ prints[i]) <= distance]
        left.append(np.full(len(near), prints[i]))
        right.append(prints[near])
    a, b = np.concatenate(left), np.concatenate(right)
    return _forest(a, b) if len(a) > len(prints) else (a, b)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the first one of its component: as few as connect the same."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(names))
    while True:
        before = label.copy()
        np.minimum.at(label, x, label[y])
        np.minimum.at(label, y, label[x])
        label = label[label]
        if (label == before).all():
            return names[label], names


def _posting_links(distance: int):
    """Links within the posting lists of a partition, which lie one after another."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for pdf in batches:
            rest = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
            slot, block = rest["slot"].to_numpy(), rest["block"].to_numpy()
            cuts = np.flatnonzero((slot[1:] != slot[:-1]) | (block[1:] != block[:-1])) + 1
            if len(cuts):
                yield _links_of(rest["fingerprint"].to_numpy()[:cuts[-1]], cuts[:-1], distance)
                rest = rest.iloc[cuts[-1]:]
        if rest is not None:
            yield _links_of(rest["fingerprint"].to_numpy(), np.empty(0, dtype=int), distance)
    return scan


def _links_of(prints: np.ndarray, cuts: np.ndarray, distance: int) -> pd.DataFrame:
    """Links within each of the posting lists that ``cuts`` divide ``prints`` into."""
    prints = np.ascontiguousarray(prints).view(np.uint64)
    bounds = np.r_[0, cuts, len(prints)]
    ends = [near_links(prints[bounds[i]:bounds[i + 1]], distance) for i in np.flatnonzero(np.diff(bounds) > 1)]
    return pd.DataFrame({name: np.concatenate([e[i] for e in ends] or [prints[:0]]).view(np.int64)
                         for i, name in enumerate("ab")})


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``digest``, ``fingerprint``, ``component`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``distance`` bits, the document's own
    included.  ``component`` is one of the component's fingerprints and names it even
    if rows in several components share a ``doc_id``.
    """
    folder = new_run_dir(docs.sparkSession, "simhash")
    prints = store(with_fingerprints(docs, shingle_words), folder, "fingerprints")
    classes = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), folder, "classes")
    masks = []
    for slot, positions in enumerate(position_sets(distance)):
        mask = sum(0xFF << 8 * p for p in positions)
        mask -= (mask >> 63) << 64
        masks.append(F.struct(F.lit(slot).alias("slot"),
                              F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("block")))
    index = (classes.select("fingerprint", F.inline(F.array(*masks)))
             .repartition("slot", "block").sortWithinPartitions("slot", "block"))
    links = index.mapInPandas(_posting_links(distance), "a long, b long")
    linked = connected_components(links)
    named = (classes.join(linked, classes.fingerprint == linked.node, "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(named.join(least, "component").select("fingerprint", "component", "component_id"),
                        "fingerprint").select("doc_id", "digest", "fingerprint", "component", "component_id"))


def hex_fingerprint() -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex("fingerprint")), 16, "0")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of each component, with all its columns: the one with the smallest ``doc_id``.

    If several rows have that ``doc_id``, exactly one of them stays.
    """
    kept = (near_duplicates(docs, shingle_words, distance).filter("doc_id = component_id")
            .groupBy("doc_id", "component").agg(F.min("digest").alias("digest")).select(*KEY))
    return (whole_rows(docs).join(kept, KEY, "left_semi").dropDuplicates(KEY).select("row.*"))
