"""Shared stages of the analysis, built lazily from a data folder.

Each function returns a plan, not data: nothing runs until a report is
written or collected, and Catalyst prunes every scan to the columns the
report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import classify as C
from accesslens.operators import posts as P
from accesslens.sources import tables


def rules(spark: SparkSession, tables_dir: str) -> list[C.Rule]:
    return C.load_rules(tables.traffic_rules(spark, tables_dir))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.distinct_requests(tables.access_events(spark, tables_dir))


def classified(spark: SparkSession, tables_dir: str, exclusive: bool = False) -> DataFrame:
    return C.classify(requests(spark, tables_dir), rules(spark, tables_dir), exclusive=exclusive)


def hack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.hack_traffic(requests(spark, tables_dir), rules(spark, tables_dir))


def matched(spark: SparkSession, tables_dir: str, match: str = "substring") -> DataFrame:
    return P.match_posts(classified(spark, tables_dir), tables.board_posts(spark, tables_dir), match)


def post_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.post_hits(classified(spark, tables_dir), tables.board_posts(spark, tables_dir))
