"""Approximate summaries with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1%
relative standard deviation; quantiles use Greenwald-Khanna
(``percentile_approx``) with rank error 1/10,000 of the group.  Both are
mergeable sketches, so they aggregate map-side and never gather a group.

Readers per post are kept as sketches that can be stored and merged later, so
the readers of a year follow from its weeks without reading any request again.
They hold few readers exactly and in little room, as most posts have few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.text import request_path
from accesslens.functions.timeparse import event_time, local_date
from accesslens.operators.posts import POST_KEYS

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
#: A sketch has 2**12 registers at most: 1.6% relative standard deviation.
READER_SKETCH_BITS = 12
PATH_BUCKETS = 1 << 16


def approx_distinct_clients(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("geoip.ip").isNotNull())
            .groupBy(F.col("geoip.country_code2").alias("country_code"))
            .agg(F.approx_count_distinct("geoip.ip", DISTINCT_RSD).cast("double").alias("clients")))


def approx_bytes_quantiles(events: DataFrame) -> DataFrame:
    size = F.col("bytes").try_cast("long")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (events.filter(F.col("response").isNotNull() & size.isNotNull())
            .groupBy("response").agg(q.alias("_q"))
            .select("response", *[F.get("_q", i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_distinct_agents_by_day(events: DataFrame, offset: str = "+09:00") -> DataFrame:
    day = local_date(event_time("timestamp"), offset)
    return (events.filter(F.col("user_agent").isNotNull())
            .groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("user_agent", DISTINCT_RSD).cast("double").alias("agents")))


def reader_sketches(hits: DataFrame) -> DataFrame:
    """A mergeable sketch of each post's distinct client addresses."""
    return hits.groupBy(*POST_KEYS).agg(F.hll_sketch_agg("geoip.ip", F.lit(READER_SKETCH_BITS)).alias("sketch"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per post from those of several periods; a reader in more than one counts once."""
    return sketches.groupBy(*POST_KEYS).agg(F.hll_union_agg("sketch").alias("sketch"))


def readers_estimated(sketches: DataFrame) -> DataFrame:
    """The estimated number of readers behind each sketch."""
    return sketches.select(*POST_KEYS, F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)).cast("double").alias("readers"))


def heavy_paths(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Paths holding more than ``support`` of all requests, with their exact counts.

    Most paths are rare, and counting each would shuffle them all.  So requests are
    first counted in ``PATH_BUCKETS`` buckets of hashed paths.  A frequent path makes
    its bucket heavy, and fewer than two buckets per ``support`` can be; only paths
    in these are then counted one by one.  The cut is at three quarters of the
    support, which keeps every path above it and none below half of it.
    """
    paths = events.filter(F.col("request").isNotNull()).select(request_path("request").alias("path"))
    bucket = F.pmod(F.xxhash64("path"), F.lit(PATH_BUCKETS))
    buckets = paths.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("hits")).collect()
    least = 0.75 * support * sum(b.hits for b in buckets)
    heavy = [b.bucket for b in buckets if b.hits > least]
    counts = paths.filter(bucket.isin(heavy)).groupBy("path").agg(F.count(F.lit(1)).alias("hits"))
    return counts.filter(F.col("hits") > least).select("path", F.col("hits").cast("double").alias("hits"))
