"""Live counters over arriving documents and lines.

The counters keep no watermark: documents are never dropped for arriving
late, so their state holds every key seen (10-minute windows per class,
countries, (address, minute) pairs, (file, line text) pairs).  The keys
are small for the first three; line de-duplication keeps one entry per
distinct line, which is what exact de-duplication without a lateness bound
costs.  Use the RocksDB state store provider for large states.

Each drain writes only the keys its batches changed (update mode) to a
changelog table, one folder per micro-batch; ``current`` reads the latest
value per key.  ``compact`` writes these values as one table per call, from
which ``current`` starts afterwards, so a read costs one row per key and the
few batches since, however long the log has grown.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.functions.timeparse import event_time, truncated
from accesslens.operators.classify import Rule, any_rule

WINDOW_SECONDS = 600


def _labelled(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each located document labelled on its own (no de-duplication)."""
    s, h = any_rule(rules, "Search"), any_rule(rules, "Hack")
    labels = F.array_compact(F.array(
        F.when(s, F.lit("Search")), F.when(h, F.lit("Hack")), F.when(~(s | h), F.lit("User"))))
    return (documents.filter(F.col("geoip.ip").isNotNull())
            .withColumn("traffic_class", F.explode(labels)))


def class_counts(documents: DataFrame, rules: list[Rule], window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Labelled documents per (window start, class); windows align to the epoch."""
    t = event_time("timestamp")
    start = F.timestamp_seconds(F.floor(F.unix_seconds(t) / window_seconds) * window_seconds)
    return (_labelled(documents, rules).withColumn("window_start", start)
            .filter(F.col("window_start").isNotNull())
            .groupBy("window_start", "traffic_class").agg(F.count(F.lit(1)).alias("hits")))


def country_counts(documents: DataFrame) -> DataFrame:
    """Located documents per country; a NULL code forms a group counting 0."""
    return (documents.filter(F.col("geoip.ip").isNotNull())
            .groupBy(F.col("geoip.country_code2").alias("country_code"),
                     F.col("geoip.country_name").alias("country_name"))
            .agg(F.count(F.col("geoip.country_code2")).alias("hits")))


def attack_bursts(documents: DataFrame, rules: list[Rule], threshold: int = 30) -> DataFrame:
    """(address, UTC minute) pairs with at least ``threshold`` Hack documents."""
    t = event_time("timestamp")
    hack = _labelled(documents, rules).filter(F.col("traffic_class") == F.lit("Hack"))
    counts = (hack.withColumn("minute", truncated(t, 60)).filter(F.col("minute").isNotNull())
              .groupBy(F.col("geoip.ip").alias("ip"), "minute").agg(F.count(F.lit(1)).alias("hits")))
    return counts.filter(F.col("hits") >= threshold)


def first_copies(lines: DataFrame) -> DataFrame:
    """Per (file, exact line text), the copy with the least line_id."""
    first = F.min(F.struct("line_id", "line_no", "landed_at"))
    return (lines.groupBy("file_path", "message").agg(first.alias("_first"))
            .select(F.col("_first.line_id").alias("line_id"), "file_path",
                    F.col("_first.line_no").alias("line_no"), "message",
                    F.col("_first.landed_at").alias("landed_at")))


def drain_updates(aggregated: DataFrame, changelog: str, checkpoint: str) -> None:
    """Run an aggregation over what has landed; write changed keys per micro-batch, then stop.

    Each micro-batch lands in its own ``batch_id=<n>`` folder and overwrites
    it, so a batch retried after a failure replaces its own output.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog}/batch_id={batch_id}")

    query = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _snapshots(changelog: str) -> str:
    """Where compacted values lie: beside the batches, one folder ``upto=<last batch>`` per call."""
    return f"{changelog}-compacted"


def _last_snapshot(spark: SparkSession, changelog: str) -> int | None:
    try:
        found = spark.read.parquet(_snapshots(changelog))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return found.agg(F.max("upto")).first()[0]


def current(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """The latest value of every key in a changelog."""
    log, upto = spark.read.parquet(changelog), _last_snapshot(spark, changelog)
    if upto is not None:
        known = spark.read.schema(log.drop("batch_id").schema).parquet(f"{_snapshots(changelog)}/upto={upto}")
        log = log.filter(F.col("batch_id") > upto).unionByName(known.withColumn("batch_id", F.lit(upto)))
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*keys, *value_cols))


def compact(spark: SparkSession, changelog: str, keys: list[str]) -> None:
    """Store the latest value of every key, for :func:`current` to start from; call it between drains.

    Earlier batches are no longer read afterwards and may be deleted by whoever owns the log.
    """
    last = spark.read.parquet(changelog).agg(F.max("batch_id")).first()[0]
    if last is not None and last != _last_snapshot(spark, changelog):
        current(spark, changelog, keys).write.mode("overwrite").parquet(f"{_snapshots(changelog)}/upto={last}")
