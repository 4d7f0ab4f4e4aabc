"""Stages opened to SQL, from a JSON dump of the event store."""

import os

from accesslens.operators import classify as C
from accesslens.plans import stages as ST
from accesslens.sources.tables import access_events
from tests import fixtures


def opened(spark, events, folder):
    posts = fixtures.posts(spark)
    stages = ST.analysis_stages(events, posts, C.load_rules(fixtures.rules_df(spark)), folder)
    ST.open_to_sql(stages)
    return {r.stage: r.row_count for r in ST.view_counts(spark, list(stages)).collect()}


def test_views_answer_sql(spark, scratch_dir):
    counts = opened(spark, fixtures.events(spark), scratch_dir)
    assert counts["events"] == len(fixtures.EVENT_ROWS) and counts["posts"] == 5
    assert counts["requests"] == 14
    hack = spark.sql("SELECT count(*) AS n FROM classified WHERE traffic_class = 'Hack'").first().n
    assert hack == spark.sql("SELECT * FROM classified").filter("traffic_class = 'Hack'").count() > 0
    assert spark.sql("SELECT DISTINCT area FROM post_hits").count() == 2


def test_empty_stages_have_a_count(spark, scratch_dir):
    assert set(opened(spark, fixtures.events(spark).limit(0), scratch_dir).values()) == {0, 5}
