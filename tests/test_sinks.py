"""Stored outputs: reruns replace only their own date, JSON keeps text as written."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from accesslens.plans import jobs as J
from accesslens.plans import weekly as W
from accesslens.schemas import REPORT_ROWS
from accesslens.sources import reports as RS
from accesslens.sources.posts import read_posts, write_posts
from tests.conftest import scale_dir
from tests.fixtures import geo_ranges, posts


def report(spark, hits):
    return spark.createDataFrame([("Hack", 1, "KR", None, None, '"x"', None, None, None, hits)],
                                 "report string, rank int, country_code string, country_name string, "
                                 "traffic_class string, user_agent string, postname string, postnum string, "
                                 "uid string, hits bigint")


def test_publish_rerun_replaces_only_its_date(spark, scratch_dir):
    root = os.path.join(scratch_dir, "reports")
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    RS.publish_reports({"Hack": report(spark, 5)}, root, d1)
    RS.publish_reports({"Hack": report(spark, 7)}, root, d2)
    RS.publish_reports({"Hack": report(spark, 9)}, root, d2)
    first = RS.read_reports(spark, root, d1, ["Hack"]).collect()
    second = RS.read_reports(spark, root, d2, ["Hack"]).collect()
    assert [r.hits for r in first] == [5]
    assert [r.hits for r in second] == [9]
    files = glob.glob(os.path.join(root, "Hack", "run_date=2026-03-09", "part-*.json"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert "postname" not in text and '"hits":9' in text


def test_dashboard_order(spark, scratch_dir):
    root = os.path.join(scratch_dir, "reports")
    day = dt.date(2026, 3, 9)
    base = report(spark, 1)
    reports = {n: base.withColumn("report", F.lit(n)) for n in ["Country", "Classfication", "Content", "Hack"]}
    RS.publish_reports(reports, root, day)
    got = sorted((r.report_order, r.report) for r in RS.load_dashboard(spark, root, day).collect())
    assert got == [(1, "Hack"), (2, "Content"), (3, "Country"), (4, "Classfication")]


def test_catalogue_json_is_utf8_and_replaced(spark, scratch_dir):
    path = os.path.join(scratch_dir, "catalogue")
    write_posts(posts(spark), path)
    write_posts(posts(spark).limit(2), path)
    assert read_posts(spark, path).count() == 2
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(path, "part-*")))
    assert "첫 글" in text and "\\u" not in text


def test_export_rerun(spark, scratch_dir):
    target = os.path.join(scratch_dir, "export")
    hits = spark.createDataFrame([("a", 1)], "request string, n int")
    W.export_post_hits(hits, target, dt.date(2026, 3, 2))
    W.export_post_hits(hits, target, dt.date(2026, 3, 9))
    got = W.export_post_hits(hits, target, dt.date(2026, 3, 9))
    assert got.count() == 1
    assert spark.read.json(target).count() == 2


def test_two_weeks_of_reports_stay_side_by_side(spark):
    folder = scale_dir("sf0.001")
    changes = J.week_over_week_reports(spark, folder).collect()
    root = J.report_store(spark, folder)
    weeks = [RS.read_reports(spark, root, dt.date(2026, 3, day)).collect() for day in (2, 9)]
    item = [c for c in REPORT_ROWS.fieldNames() if c not in ("rank", "hits")]
    before, now = ({tuple(r[c] for c in item): r.hits for r in week} for week in weeks)
    assert before and now
    assert {tuple(r[c] for c in item): (r.hits, r.previous_hits) for r in changes} == {
        k: (now.get(k), before.get(k)) for k in before.keys() | now.keys()}
    assert len(J.load_dashboard_reports(spark, folder).collect()) == len(weeks[1])


def test_an_empty_report_replaces_a_full_one(spark, scratch_dir):
    day = dt.date(2026, 3, 9)
    assert not RS.is_published(spark, scratch_dir, day, ["Hack"])
    for rows in (report(spark, 5), report(spark, 5).limit(0)):
        RS.publish_reports({"Hack": rows}, scratch_dir, day)
    assert RS.is_published(spark, scratch_dir, day, ["Hack"])
    assert RS.read_reports(spark, scratch_dir, day, ["Hack"]).count() == 0
