"""Mix document sources to target weights by repeating and thinning documents.

Words are summed per source; each source's share of the mix gives a repetition
rate.  Every document is then taken ``floor(rate)`` times, plus once more with a
probability equal to the rate's fraction.  That last draw is a hash of the
document and a seed, so any executor, and any rerun, draws the same; each source
has its own seed, chosen so that its words come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import KEY, texts, whole_rows
from accesslens.session import new_run_dir, store


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, r"[ \t\n\x0B\f\r]+"))).cast("long")


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``source`` and ``size`` in words of every document."""
    return texts(docs, "source").select(*KEY, "source", word_count(F.col("text")).alias("size"))


def source_rates(sized: DataFrame, weight: str, share: float = 1.0, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` words and ``rate`` for each source.

    ``weight`` is a SQL expression over ``source`` and ``place``, the source's place
    from 0 in code-point order, NULL last.  The mix holds ``share`` times all
    words, split by weight.  No source gives more than ``most`` times its own
    words; what it cannot give, the others share by weight.  Sources without
    words or without a positive weight give none.  The windows run over one row
    per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    placed = (totals.withColumn("place", F.row_number().over(order) - 1)
              .withColumn("weight", F.greatest(F.coalesce(F.expr(weight), F.lit(0)), F.lit(0)).cast("double"))
              .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(share))
              .withColumn("limit", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(most)).otherwise(F.lit(0.0))))
    # Sources reach their limits in the order of limit / weight while the level rises.
    rising = Window.orderBy(F.col("limit") / F.nullif("weight", F.lit(0.0)), "place")
    earlier = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    full = placed.withColumn("full", (F.col("wanted") - earlier) * F.col("weight") >= F.col("limit") * later)
    given = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(
        (F.col("wanted") - given) * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))
    return (full.withColumn("target", F.coalesce(target, F.lit(0.0)))
            .select("source", "source_size", "target",
                    F.coalesce(F.least(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(most)), F.lit(0.0)).alias("rate")))


def copies(rate: Column, seed: Column) -> Column:
    """How often a document is taken: the whole part of ``rate``, plus a draw for its fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, *KEY), 11) * F.lit(2.0 ** -53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _of_source(rows: DataFrame, figures: DataFrame) -> DataFrame:
    """Join figures of each source to its rows; NULL is a source like any other."""
    return rows.join(figures.withColumnRenamed("source", "of_source"),
                     F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def with_seeds(sized: DataFrame, rates: DataFrame, seeds: int = 32) -> DataFrame:
    """``rates`` with a ``seed`` per source: of ``seeds`` draws, the one whose words come nearest the target.

    A single draw over a few documents of unequal length can miss the target by a tenth or more.
    """
    sums = [F.sum(F.col("size") * copies(F.col("rate"), F.lit(k))).alias(f"sum{k}") for k in range(seeds)]
    drawn = _of_source(sized, rates).groupBy("source", "source_size", "target", "rate").agg(*sums)
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"sum{k}") - F.col("target")), F.lit(k).alias("seed"))
                                    for k in range(seeds)]))
    return drawn.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed"))


def taken(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """Each document of ``sized`` with its source's figures and ``copies``, which may be 0."""
    return _of_source(sized, rates).withColumn("copies", copies(F.col("rate"), F.col("seed")))


def mix(docs: DataFrame, weight: str, share: float = 1.0, most: float = 2.0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    folder = new_run_dir(docs.sparkSession, "mixing")
    sized = store(sizes(docs), folder, "sizes")
    rates = store(with_seeds(sized, source_rates(sized, weight, share, most)), folder, "rates")
    rows = whole_rows(docs).withColumn("source", F.col("row.source"))
    return (taken(rows, rates.select("source", "rate", "seed")).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*"))
