"""Published reports: one JSON Lines file per report, filed by run date.

Layout: ``<root>/<report>/run_date=<yyyy-mm-dd>/part-*.json``.  Publishing a
run date again replaces that date's folder of each report, with an empty one if
the report has no rows, and leaves every other date untouched.  JSON omits NULL
fields; readers use an explicit schema, so they come back as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.schemas import REPORT_ROWS

# The dashboard shows these four reports, in this order.
DASHBOARD_ORDER = ["Hack", "Content", "Country", "Classfication"]

PUBLISHED_ROWS = T.StructType(REPORT_ROWS.fields + [T.StructField("run_date", T.DateType())])


def write_report(report: DataFrame, path: str, run_date: dt.date | None = None) -> None:
    """Write a small report as a single JSON Lines file (under its run date if given)."""
    folder = path if run_date is None else f"{path}/run_date={run_date}"
    report.coalesce(1).write.mode("overwrite").json(folder)


def is_published(spark: SparkSession, root: str, run_date: dt.date, names: list[str] | None = None) -> bool:
    """Whether the store has all the named reports of a run date, empty ones included."""
    try:
        for name in names or DASHBOARD_ORDER:
            spark.read.schema(REPORT_ROWS).json(f"{root}/{name}/run_date={run_date}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def publish_reports(reports: dict[str, DataFrame], root: str, run_date: dt.date) -> None:
    """File each named report under ``root/<name>/run_date=<date>``."""
    for name, report in reports.items():
        write_report(report, f"{root}/{name}", run_date)


def read_reports(spark: SparkSession, root: str, run_date: dt.date,
                 names: list[str] | None = None) -> DataFrame:
    """Rows of the named reports for one run date; the date filter prunes partitions."""
    names = names or DASHBOARD_ORDER
    frames = [spark.read.schema(PUBLISHED_ROWS).option("basePath", f"{root}/{n}").json(f"{root}/{n}")
              for n in names]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.filter(F.col("run_date") == F.lit(run_date))


def load_dashboard(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """The dashboard's four reports for one run date, with their display order."""
    order = F.array_position(F.array(*[F.lit(n) for n in DASHBOARD_ORDER]), F.col("report")).cast("int")
    rows = read_reports(spark, root, run_date, DASHBOARD_ORDER)
    return rows.select(order.alias("report_order"), *[c for c in REPORT_ROWS.fieldNames()])


def compare_reports(spark: SparkSession, root: str, before: dt.date, now: dt.date) -> DataFrame:
    """Every item of the two snapshots with its count in each; NULL where a snapshot lacks it."""
    item = [c for c in REPORT_ROWS.fieldNames() if c not in ("rank", "hits")]
    both = read_reports(spark, root, before).unionByName(read_reports(spark, root, now))
    counts = both.groupBy(*item).agg(
        F.max(F.when(F.col("run_date") == F.lit(now), F.col("hits"))).alias("hits"),
        F.max(F.when(F.col("run_date") == F.lit(before), F.col("hits"))).alias("previous_hits"))
    return counts.withColumn("change", F.col("hits") - F.col("previous_hits"))
