"""Streaming ingest: drains stop, restarts neither repeat nor lose, replays rebuild."""

import datetime as dt
import os
from accesslens.schemas import LOG_LINES
from accesslens.streaming import live as SL
from tests.fixtures import LINES, geo_ranges


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, LOG_LINES).write.parquet(os.path.join(folder, name))


def line_rows(ids, path="/l/access.log"):
    t = dt.datetime(2026, 3, 9, 3)
    return [(i, path, i + 1, LINES[i], t) for i in ids]


def test_compacted_counters_go_on(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")

    def batch(number, rows):
        spark.createDataFrame(rows, "country string, hits long").write.parquet(f"{log}/batch_id={number}")

    def now():
        return sorted(map(tuple, SL.current(spark, log, ["country"]).collect()))

    batch(0, [("KR", 1), ("US", 5)])
    batch(1, [("KR", 3)])
    SL.compact(spark, log, ["country"])
    assert now() == [("KR", 3), ("US", 5)]
    SL.compact(spark, log, ["country"])
    batch(2, [("US", 6), ("JP", 1)])
    assert now() == [("JP", 1), ("KR", 3), ("US", 6)]
    SL.compact(spark, log, ["country"])
    assert now() == [("JP", 1), ("KR", 3), ("US", 6)]
    assert spark.read.parquet(f"{log}-compacted/upto=2").count() == 3
