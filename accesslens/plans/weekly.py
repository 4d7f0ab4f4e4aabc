"""The weekly jobs: ingest, catalogue, analysis, export and publishing.

Shared stages that several reports read (labelled requests, post hits) are
written once as Parquet under the run's folder and read back: later reports
start from stored files, lineage stays short, and a lost executor costs a
re-read rather than a recomputation of the de-duplication and the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.timeparse import event_time
from accesslens.operators import classify as C
from accesslens.operators import parse as PA
from accesslens.operators import posts as P
from accesslens.operators import reports as R
from accesslens.operators.enrich import with_os
from accesslens.operators.geo import with_geo
from accesslens.schemas import REPORT_ROWS
from accesslens.sources import reports as RS
from accesslens.sources.events import write_events
from accesslens.sources.posts import read_posts, write_posts

INGEST_COLUMNS = ["line_id", "parse_ok", "clientip", "event_time", "verb", "request", "response",
                  "bytes", "user_agent", "country_code", "os"]


# --------------------------------------------------------------------- ingest

def ingest_events(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Parse, date, locate and label the OS of each selected line.

    The result carries both the ingest columns and the event-store columns
    the analysis reads (``geoip`` struct, time text, agent, OS, request), so
    the analysis can run on what the ingest stored.  Works on batch and
    streaming inputs alike (the geo table joins as a static side).  Lines of
    text files have no ``line_id``; they keep their ``message`` instead.
    """
    selected = PA.select_log_files(lines)
    parsed = PA.parse_access_log(selected)
    located = with_os(with_geo(parsed, ranges, ip="clientip", target="geoip"))
    return located.select(
        "line_id" if "line_id" in lines.columns else "message", "file_path", "parse_ok", "clientip", "ident", "auth",
        F.col("raw_time").alias("timestamp"), event_time("raw_time").alias("event_time"),
        "verb", "request", "httpversion", "rawrequest", "response", "bytes", "referrer", "user_agent",
        "geoip", F.col("geoip.country_code2").alias("country_code"),
        "os", "os_major", "os_minor")


def weekly_log_ingest(lines: DataFrame, ranges: DataFrame, target: str, run_date: dt.date) -> DataFrame:
    """Ingest one week's delivered lines into the store under ``run_date``.

    Rerunning a date replaces that date only.  Returns the stored rows of
    that date, read back.
    """
    events = ingest_events(lines, ranges).withColumn("run_date", F.lit(run_date))
    write_events(events, target)
    stored = lines.sparkSession.read.schema(events.schema).parquet(target)
    return stored.filter(F.col("run_date") == F.lit(run_date))


# ------------------------------------------------------------------ catalogue

def build_catalogue(pages: DataFrame, target: str) -> DataFrame:
    """Extract the catalogue from listing pages and replace the stored one."""
    posts = P.extract_posts(pages).select("uid", "postnum", "postname", "views")
    write_posts(posts, target)
    return read_posts(pages.sparkSession, target)


# ------------------------------------------------------------------- analysis

def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a shared stage once and continue from the stored files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ranked(report: DataFrame, name: str, order: list) -> DataFrame:
    """A report in long form: its own columns, the others NULL, and a 1-based rank.

    Reports are small (top-k lists, one row per country or class), so the
    ranking window sees a handful of rows.
    """
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    cols = []
    for field in REPORT_ROWS.fields:
        if field.name == "report":
            cols.append(F.lit(name).alias("report"))
        elif field.name == "rank":
            cols.append(rank.alias("rank"))
        elif field.name in report.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return report.select(*cols)


def _by_hits(*keys):
    return [F.desc("hits")] + [F.asc_nulls_last(k) for k in keys]


def analysis_stages(events: DataFrame, posts: DataFrame, rules: list[C.Rule], folder: str):
    """Labelled requests and post hits, each stored once for the reports."""
    labelled = stage(C.classify(C.distinct_requests(events), rules), f"{folder}/classified")
    hits = stage(P.post_hits(labelled, posts), f"{folder}/post_hits")
    return labelled, hits


def analysis_v3(events: DataFrame, posts: DataFrame, rules: list[C.Rule], folder: str) -> dict[str, DataFrame]:
    """Country traffic, class totals, top 10 attack agents and top 20 posts."""
    labelled, hits = analysis_stages(events, posts, rules, folder)
    return {
        "Country": ranked(R.country_traffic(events), "Country", _by_hits("country_code", "country_name")),
        "Classfication": ranked(R.class_totals(labelled), "Classfication", _by_hits("traffic_class")),
        "Hack": ranked(R.top_attack_agents(labelled, 10), "Hack", _by_hits("country_code", "user_agent")),
        "Content": ranked(R.top_posts(hits, 20), "Content", _by_hits("postname", "postnum", "uid")),
    }


def analysis_v2(events: DataFrame, posts: DataFrame, rules: list[C.Rule], folder: str
                ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Top attack agents, user countries, 10 posts, country-class and country-post pairs.

    Also returns the post hits, for the detail export.
    """
    labelled, hits = analysis_stages(events, posts, rules, folder)
    reports = {
        "Hack": ranked(R.top_attack_agents(labelled, 10), "Hack", _by_hits("country_code", "user_agent")),
        "User": ranked(R.top_user_countries(labelled, 10), "User", _by_hits("country_code")),
        "Content": ranked(R.top_posts(hits, 10), "Content", _by_hits("postname", "postnum", "uid")),
        "Class": ranked(R.top_country_classes(hits, 5), "Class", _by_hits("country_code", "traffic_class")),
        "Korea": ranked(R.top_country_posts(hits, 10), "Korea",
                        _by_hits("country_code", "uid", "postname", "postnum")),
    }
    return reports, hits


def export_post_hits(hits: DataFrame, target: str, run_date: dt.date) -> DataFrame:
    """Every post hit as JSON under its run date (not coalesced: it grows with traffic)."""
    dated = hits.withColumn("run_date", F.lit(run_date))
    (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").json(target))
    schema = dated.schema
    stored = hits.sparkSession.read.schema(schema).json(target)
    return stored.filter(F.col("run_date") == F.lit(run_date))


def publish(reports: dict[str, DataFrame], root: str, run_date: dt.date) -> DataFrame:
    """File the reports as one dated snapshot and return the snapshot, read back."""
    RS.publish_reports(reports, root, run_date)
    spark = next(iter(reports.values())).sparkSession
    return RS.read_reports(spark, root, run_date, list(reports))
