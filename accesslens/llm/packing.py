"""Pack token sequences so that every training window has the target mixture of sources.

Documents wait in one queue per source.  Windows are filled by deficit
round-robin: for each window a queue earns its share of the tokens, is served
what it has earned, and carries the rest, its deficit, to the next window.

The stream of windows is cut into shards that are packed side by side.  Each
shard gets an even share of every queue, by rounding that never adds up: after
``k`` shards a queue has given ``k`` shares to within a token, so deficits carry
across shards too.  Where a shard begins in the stream follows from the totals
alone, so a window may begin in one shard and end in the next, and only the end
of the last window could need padding.  That rest is cut at powers of two, at
which no padding is needed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import id_or_null, texts
from accesslens.llm.tokens import tokenizer_of
from accesslens.session import new_run_dir, store

WINDOW = 4096
END_ID = 2
#: A shard is packed by one task; it holds about this many tokens.
SHARD_TOKENS = 1 << 19
#: Characters tokenised at once.
SLICE_CHARS = 1 << 21
#: Rows of queue positions, under 100 bytes each, up to which they go to every task.
BROADCAST_ROWS = 200_000
#: A queue that has earned fewer tokens than this waits for the next window.
LEAST_PIECE = 64


def tokenized(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, followed by ``end_id``, and its place in its source's queue.

    ``start`` counts the tokens of the same source before it in the same
    ``batch``, which is the input partition it came from.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(vocabulary)
        end = np.array([end_id], dtype=tokenizer.dtype).tobytes()
        queued: dict[str | None, int] = {}
        for pdf in batches:
            for _, part in pdf.groupby((pdf["text"].str.len().cumsum() // SLICE_CHARS).to_numpy()):
                ids = [x + end for x in tokenizer.encode(part["text"].tolist())]
                counts, starts = [len(x) // tokenizer.width for x in ids], []
                for source, n in zip(part["source"], counts):
                    starts.append(queued.get(source, 0))
                    queued[source] = starts[-1] + n
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "source": part["source"].to_numpy(),
                                    "batch": TaskContext.get().partitionId(), "start": starts, "tokens": counts,
                                    "width": tokenizer.width, "ids": ids})

    return (texts(docs, F.col("source").cast("string").alias("source")).drop("digest")
            .mapInPandas(scan, "doc_id long, source string, batch long, start long, tokens long, width int, ids binary"))


def shares_before(tokens: int, shard: int, shards: int) -> int:
    """Of a run of ``tokens`` dealt out to ``shards`` in turn, how many go to the first ``shard`` ones."""
    return shard * (tokens // shards) + min(shard, tokens % shards)


def place(position: int, total: int, window: int = WINDOW) -> tuple[int, int, int]:
    """Sequence, offset in it and room left there for a position in a stream of ``total`` tokens."""
    full = total // window
    if position < full * window:
        return position // window, position % window, window - position % window
    sequence, start = full, full * window
    for bit in reversed(range(window.bit_length())):
        size = 1 << bit
        if (total - full * window) & size:
            if position < start + size:
                return sequence, position - start, start + size - position
            sequence, start = sequence + 1, start + size
    raise ValueError("the position is beyond the stream")


def _dealt(total: int, shards: int):
    """Cut each document at the shards' shares of its source's queue."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                def given(shard: int) -> int:
                    return (shares_before(r.before + r.queue, shard, shards) - shares_before(r.before, shard, shards))

                at, end = r.first + r.start, r.first + r.start + r.tokens
                while at < end:
                    shard = bisect_right(range(shards + 1), at, key=given) - 1
                    to = min(end, given(shard + 1))
                    cut = at - r.first - r.start
                    rows.append((shard, r.before, at, r.doc_id, cut, r.tokens, r.width,
                                 r.ids[cut * r.width:(cut + to - at) * r.width]))
                    at = to
            yield pd.DataFrame(rows, columns=["shard", "queue", "position", "doc_id", "start", "doc_tokens", "width", "ids"])
    return scan


def fill(queues: list[deque], shares: list[float], begin: int, end: int, total: int,
         window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin over ``queues`` of ``[item, tokens]`` for the stream from ``begin`` to ``end``.

    Yields item, its first token, length, sequence and offset.
    """
    left = [sum(n for _, n in q) for q in queues]
    used = [0] * len(queues)  # of the queue's first item
    deficit = [0.0] * len(queues)
    turn, at = 0, begin
    while at < end:
        sequence, offset, room = place(at, total, window)
        room = min(room, end - at)
        at += room
        active = [i for i in range(len(queues)) if left[i]]
        weight = sum(shares[i] for i in active)
        for i in active:
            deficit[i] += room * (shares[i] / weight if weight else 1 / len(active))
        turn += 1
        order = active[turn % len(active):] + active[:turn % len(active)]
        while room:
            for i in order:
                take = min(int(deficit[i] + 1e-6), left[i], room)
                if take <= 0 or take < min(LEAST_PIECE, left[i], room):
                    continue
                deficit[i] -= take
                left[i] -= take
                room -= take
                while take:
                    item, size = queues[i][0]
                    n = min(take, size - used[i])
                    yield item, used[i], n, sequence, offset
                    offset, take, used[i] = offset + n, take - n, used[i] + n
                    if used[i] == size:
                        queues[i].popleft()
                        used[i] = 0
            if room:  # small deficits are left: the greatest is served ahead of time
                order = [max((i for i in active if left[i]), key=deficit.__getitem__)]
                least = min(LEAST_PIECE, left[order[0]], room)
                deficit[order[0]], owed = max(deficit[order[0]], least), least - deficit[order[0]]
                if owed > 0:
                    later = [i for i in active if left[i] and i != order[0]]
                    for i in later:
                        deficit[i] -= owed / len(later)


def _packed(total: int, shards: int, weights: dict[int, float] | None):
    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["queue", "position"], kind="stable")
        queues, shares = [], []
        lengths = pdf["ids"].str.len().to_numpy() // pdf["width"].to_numpy()
        places = pdf["queue"].to_numpy()
        for name in np.unique(places):
            rows = np.flatnonzero(places == name)
            queues.append(deque(zip(rows.tolist(), lengths[rows].tolist())))
            shares.append(float(lengths[rows].sum()) if weights is None else weights.get(int(name), 0.0))
        ids = [np.frombuffer(x, dtype=f"<u{w}").astype("<u4").tobytes() for x, w in zip(pdf["ids"], pdf["width"])]
        begin, end = (shares_before(total, key[0] + i, shards) for i in (0, 1))
        pieces = list(fill(queues, shares, begin, end, total))
        item, cut, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces))
        return pd.DataFrame({
            "doc_id": pdf["doc_id"].to_numpy()[item], "start": pdf["start"].to_numpy()[item] + cut, "length": length,
            "doc_tokens": pdf["doc_tokens"].to_numpy()[item], "sequence_id": sequence, "offset": offset,
            "ids": [ids[i][4 * a:4 * (a + n)] for i, a, n in zip(item.tolist(), cut.tolist(), length.tolist())]})
    return pack


def pack_documents(docs: DataFrame, vocabulary: str, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Pieces of documents laid out in windows of 4096 tokens; every token lies in exactly one.

    Per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (unsigned 32-bit little-endian).  A document ends with id 2, so an
    empty or NULL text is one token.

    ``weights`` gives target proportions by source.  Without them each source's
    share of all tokens is its target, which every window meets to within
    ``LEAST_PIECE`` tokens a source.  With them, windows meet the targets while all
    sources last, and the rest share what remains; a source without a weight
    comes last.
    """
    folder = new_run_dir(docs.sparkSession, "packing")
    rows = store(tokenized(docs, vocabulary), folder, "tokens")
    sums = rows.groupBy("source", "batch").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    first = sums.select("source", "batch", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    by_source = sums.groupBy("source").agg(F.sum("tokens").alias("queue"))
    above = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    queues = store(by_source.select(F.col("source").alias("of"), "queue",
                                    F.coalesce(F.sum("queue").over(above), F.lit(0)).alias("before")), folder, "queues")
    total = queues.agg(F.sum("queue")).first()[0] or 0
    shards = max(1, total // SHARD_TOKENS)
    by_place = None
    if weights is not None:  # as many entries as the caller gave
        named = queues.filter(F.col("of").isNull() | F.col("of").isin([s for s in weights if s is not None]))
        by_place = {r.before: float(weights.get(r.of, 0.0)) for r in named.collect()}
    starts = store(first.join(queues, F.col("source").eqNullSafe(F.col("of")))
                   .select("of", F.col("batch").alias("of_batch"), "first", "queue", "before"), folder, "starts")
    if starts.count() <= BROADCAST_ROWS:  # else Spark would move all ids before it sees how small the other side is
        starts = F.broadcast(starts)
    queued = (rows.join(starts, (F.col("batch") == F.col("of_batch")) & F.col("source").eqNullSafe(F.col("of")))
              .select("doc_id", "start", "tokens", "width", "ids", "first", "queue", "before"))
    dealt = queued.mapInPandas(_dealt(total, shards), "shard long, queue long, position long, doc_id long, start long, "
                                                      "doc_tokens long, width int, ids binary")
    packed = dealt.groupBy("shard").applyInPandas(
        _packed(total, shards, by_place),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return packed.withColumn("doc_id", id_or_null())
