"""A lasting history of the event store, merged week by week.

The history holds each logged request once, in folders by day of request.  An
ingest that was replayed, or a log file delivered in two weeks, stores the same
line again: such copies differ only in their id, time of storage and file.  The
copy of the earliest run stays, and ``copies`` says how many there were.

Merging is idempotent and does not depend on the order of the weeks: each run's
number of copies is kept by itself (``seen``), and the copy to keep is a minimum.
Equal rows have the same time of request, so a merge touches only the days that
the new week has; all others stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.timeparse import event_time, event_time_sql, local_date
from accesslens.schemas import EVENTS
from accesslens.session import store

#: What tells copies of one line apart; all other columns are equal.
STORAGE_COLUMNS = ("doc_id", "ingested_at", "log_file")

HISTORY = T.StructType(EVENTS.fields + [
    T.StructField("run_date", T.DateType()),
    T.StructField("seen", T.MapType(T.DateType(), T.LongType())),
    T.StructField("event_day", T.DateType()),
])


def content_digest(columns: list[str]) -> Column:
    """SHA-256 of the given columns; NULL, an empty text and a struct of NULLs all differ."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*columns), exact), 256)


def _day() -> Column:
    """The day of request on the site's calendar."""
    return local_date(event_time("timestamp"), "+09:00")


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The history with ``copies``, the number of copies in all runs."""
    copies = F.aggregate(F.map_values("seen"), F.lit(0).cast("long"), lambda a, b: a + b)
    return spark.read.schema(HISTORY).parquet(target).withColumn("copies", copies)


def _on_days(history: DataFrame, days: list[dt.date | None]) -> DataFrame:
    known = [d for d in days if d is not None]
    chosen = F.col("event_day").isin(known)
    return history.filter(chosen | F.col("event_day").isNull() if None in days else chosen)


def merged(old: DataFrame, events: DataFrame, run_date: dt.date) -> DataFrame:
    """One row per group of copies in the history's rows and one run's event store: the earliest, with every run's larger count.

    Whole rows are shuffled once.  Copies are combined before that, so a line stored very often costs one row per task.
    """
    date = F.lit(run_date)
    new = events.select(*EVENTS.fieldNames(), date.alias("run_date"), F.lit(None).cast(HISTORY["seen"].dataType).alias("seen"),
                        _day().alias("event_day"))
    same = F.unhex(content_digest([f.name for f in EVENTS if f.name not in STORAGE_COLUMNS]))
    # Rows compare by their first fields, so each field is shuffled once and not again as a sort key.
    order = ["run_date", "ingested_at", "doc_id", "log_file"]
    row = F.struct(*order, *[c for c in HISTORY.fieldNames() if c not in (*order, "seen")])
    groups = (old.select(*new.columns).unionAll(new).select(same.alias("content"), row.alias("row"), "seen")
              .groupBy("content")
              .agg(F.min("row").alias("row"), F.first("seen", ignorenulls=True).alias("before"),
                   F.count_if(F.col("seen").isNull()).alias("n")))
    counted = F.map_zip_with(F.coalesce("before", F.create_map().cast("map<date,bigint>")), F.create_map(date, F.col("n")),
                             lambda _, x, y: F.greatest(x, y))
    return (groups.select("row.*", F.when(F.col("n") > 0, counted).otherwise(F.col("before")).alias("seen"))
            .select(*HISTORY.fieldNames()))


def replace_days(days: DataFrame, target: str) -> None:
    """Put whole days into the history in place of what it has of them."""
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(target)


def merge_week(events: DataFrame, target: str, run_date: dt.date, folder: str) -> DataFrame:
    """Merge one run's event store into the history at ``target`` and return the history.

    The merged days are first written whole to ``folder``, a new one for each call.  Should replacing them in the
    history be cut off, :func:`replace_days` with that table finishes it.
    """
    spark = events.sparkSession
    # One folder of the history per day: as many as a partitioned table can have.
    days = [r.event_day for r in events.select(_day().alias("event_day")).distinct().collect()]
    try:
        old = _on_days(spark.read.schema(HISTORY).parquet(target), days)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        old = spark.createDataFrame([], HISTORY)
    replace_days(store(merged(old, events, run_date), folder, "days"), target)
    return read_history(spark, target)


_SHARED_SQL = ", ".join(f'"{f.name}"' for f in EVENTS if f.name not in STORAGE_COLUMNS)

EVENT_HISTORY_SQL = f"""
WITH runs AS (
  SELECT *, (SELECT min(CAST(ingested_at + INTERVAL 9 HOUR AS DATE)) FROM prior_access_events) AS run_date
  FROM prior_access_events
  UNION ALL BY NAME
  SELECT *, (SELECT min(CAST(ingested_at + INTERVAL 9 HOUR AS DATE)) FROM access_events) AS run_date
  FROM access_events),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_SHARED_SQL} ORDER BY run_date, ingested_at, doc_id) AS place,
         count(*) OVER (PARTITION BY {_SHARED_SQL}) AS copies
  FROM runs)
SELECT doc_id, run_date, CAST({event_time_sql('"timestamp"')} + INTERVAL 9 HOUR AS DATE) AS event_day, copies
FROM numbered WHERE place = 1
"""
