"""The analysis on hand-built events and posts: labels, joins and every report."""

import pytest
from pyspark.sql import functions as F

from accesslens.operators import classify as C
from accesslens.operators import posts as P
from accesslens.operators import reports as R
from accesslens.plans import jobs as J
from tests.conftest import scale_dir
from tests.fixtures import events, posts, rules_df


@pytest.fixture(scope="module")
def stages(spark):
    ev = events(spark)
    rules = C.load_rules(rules_df(spark))
    requests = C.distinct_requests(ev)
    labelled = C.classify(requests, rules)
    hits = P.post_hits(labelled, posts(spark))
    return ev, rules, requests, labelled, hits


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_sizes(stages):
    ev, _, requests, labelled, hits = stages
    assert ev.count() == 16
    assert C.located(ev).count() == 15
    assert requests.count() == 14
    assert labelled.count() == 13
    assert hits.count() == 10


def test_labels(stages):
    _, _, _, labelled, _ = stages
    got = sorted((r.geoip.ip, r.user_agent or "", r.request or "", r.traffic_class) for r in labelled.collect())
    by_request = {}
    for ip, ua, req, cls in got:
        by_request.setdefault((ip, ua, req), []).append(cls)
    assert by_request[("198.51.100.1", '"bingbot/2.0"', "/index.php?uid=7")] == ["Hack", "Search"]
    assert by_request[("198.51.100.2", '"Googlebot/2.1"', "/")] == ["User"]
    assert by_request[("203.0.113.1", '"Java/1.8"', "/")] == ["User"]
    assert by_request[("203.0.113.1", "Java/1.8", "/")] == ["Hack"]
    assert by_request[("192.0.2.2", '"Mozilla/5.0"', "/wp-content/a.css")] == ["Hack"]
    assert ("192.0.2.3", "", "/") not in by_request
    assert by_request[("192.0.2.3", "", "/phpmyadmin/")] == ["Hack"]
    assert by_request[("192.0.2.5", '"Yeti/1.1"', "")] == ["Search"]
    assert ("192.0.2.6", '"Mozilla/5.0"', "") not in by_request


def test_exclusive_labels(stages):
    _, rules, requests, _, _ = stages
    got = C.classify(requests, rules, exclusive=True)
    assert got.count() == 12
    assert got.filter("request = '/index.php?uid=7'").first().traffic_class == "Hack"


def test_country_traffic(stages):
    ev = stages[0]
    assert rows(R.country_traffic(ev), "country_code", "hits") == [("KR", 8), ("CN", 3), ("US", 3), (None, 0)]


def test_class_totals(stages):
    got = dict(rows(R.class_totals(stages[3]), "traffic_class", "hits"))
    assert got == {"Hack": 5, "User": 5, "Search": 3}


def test_top_attack_agents(stages):
    got = rows(R.top_attack_agents(stages[3]), "country_code", "user_agent", "hits")
    assert got == [("CN", '"Baiduspider"', 1), ("CN", "Java/1.8", 1), ("KR", '"Mozilla/5.0"', 1),
                   ("US", '"bingbot/2.0"', 1), ("KR", None, 0)]


def test_top_posts(stages):
    got = rows(R.top_posts(stages[4]), "uid", "hits")
    assert got == [("7", 4), ("1", 3), ("12", 2), ("123", 1)]


def test_top_user_countries(stages):
    got = rows(R.top_user_countries(stages[3]), "country_code", "hits")
    assert got == [("KR", 2), ("CN", 1), ("US", 1), (None, 0)]


def test_top_country_classes(stages):
    got = rows(R.top_country_classes(stages[4]), "country_code", "traffic_class", "hits")
    assert got == [("KR", "User", 4), ("CN", "Hack", 3), ("US", "Search", 2), ("US", "Hack", 1)]


def test_top_country_posts(stages):
    got = rows(R.top_country_posts(stages[4]), "country_code", "uid", "hits")
    assert got == [("US", "7", 3), ("KR", "1", 2), ("CN", "1", 1), ("CN", "12", 1), ("CN", "123", 1),
                   ("KR", "12", 1), ("KR", "7", 1)]


def test_top_attacked_posts(stages):
    got = rows(R.top_attacked_posts(stages[4]), "uid", "hits")
    assert got == [("123", 1), ("7", 1), ("12", 1), ("1", 1)]


def test_country_board_share(stages):
    got = rows(R.country_board_share(stages[4]), "country_code", "hits", "share")
    assert got == [("KR", 4, 0.4), ("CN", 3, 0.3), ("US", 3, 0.3)]


def test_unread_and_coverage(spark, stages):
    matched = P.match_posts(stages[3], posts(spark))
    unread = rows(P.unread_posts(posts(spark), matched), "uid")
    assert unread == [("900",)]
    cov = P.crawl_coverage(posts(spark), matched).first()
    assert (cov.posts, cov.crawled) == (5, 1)


def test_rule_hits(stages):
    _, rules, requests, _, _ = stages
    got = dict(rows(C.rule_hit_counts(requests, rules), "pattern", "hits"))
    assert got["bingbot"] == 2 and got["Java"] == 1 and got["GoogleBot"] == 0 and len(got) == 24


def test_more_than_ten_thousand_rules(spark):
    rules = [C.Rule(i, "Hack", "user_agent", "contains", f"bot-{i:05d}") for i in range(12_000)]
    rows = [("bot-11999", "/"), ("browser", "/"), (None, "/")]
    asked = spark.createDataFrame(rows, "user_agent string, request string")
    assert {(r.user_agent, r.traffic_class) for r in C.classify(asked, rules).collect()} == {
        ("bot-11999", "Hack"), ("browser", "User")}
    assert [r.rule_id for r in C.rule_hit_counts(asked, rules).filter("hits > 0").collect()] == [11_999]


@pytest.mark.parametrize("zone", ["Asia/Seoul", "Asia/Kolkata"])
def test_days_and_hours_do_not_follow_the_session_zone(spark, zone):
    folder = scale_dir("sf0.001")

    def rows():
        return [sorted(map(repr, job(spark, folder).select(
            *[F.unix_seconds(c).alias(c) if t == "timestamp" else F.col(c) for c, t in job(spark, folder).dtypes]).collect()))
            for job in (J.traffic_by_hour, J.daily_country_class, J.late_lines)]

    expected = rows()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
