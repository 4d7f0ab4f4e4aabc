"""The stages of the analysis as named tables, open to SQL.

Once opened, every stage answers ``spark.sql("SELECT ... FROM <stage>")`` in the same session, so
questions that no report asks can be put to the very rows the reports count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import classify as C
from accesslens.operators import posts as P
from accesslens.session import store


def analysis_stages(events: DataFrame, posts: DataFrame, rules: list[C.Rule], folder: str) -> dict[str, DataFrame]:
    """Every stage by name, from stored events to post hits.

    Requests and their labels are stored in ``folder``, as all later stages start from them.
    """
    requests = store(C.distinct_requests(events), folder, "requests")
    classified = store(C.classify(requests, rules), folder, "classified")
    return {
        "events": events,
        "requests": requests,
        "classified": classified,
        "posts": P.distinct_posts(posts),
        "matched": P.match_posts(classified, posts),
        "post_hits": P.post_hits(classified, posts),
    }


def open_to_sql(stages: dict[str, DataFrame]) -> None:
    """Make each stage a view of its name in its session; a view opened earlier under that name is replaced."""
    for name, rows in stages.items():
        rows.createOrReplaceTempView(name)


def view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """The number of rows of each named view, empty ones included."""
    counts = spark.sql(f"SELECT '{names[0]}' AS stage, count(*) AS row_count FROM {names[0]}")
    for name in names[1:]:
        counts = counts.union(spark.sql(f"SELECT '{name}' AS stage, count(*) AS row_count FROM {name}"))
    return counts
