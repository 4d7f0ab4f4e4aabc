"""What changed signatures would do to the labels."""

from accesslens.operators.classify import Rule
from accesslens.operators.rulechange import rule_change_impact
from tests.oracle import spark_rows
from tests.test_plans import plan

RULES = [Rule(1, "Search", "user_agent", "contains", "Googlebot"), Rule(2, "Hack", "user_agent", "prefix", "Java"),
         Rule(3, "Hack", "request", "contains", "wp-")]


def impact(spark, rows):
    requests = spark.createDataFrame([((ip,), agent, request) for ip, agent, request in rows],
                                     "geoip struct<ip:string>, user_agent string, request string")
    return rule_change_impact(requests.distinct(), RULES)


def test_unknown_texts_quotes_and_repeats(spark):
    """The requests are made up for the test."""
    rows = [("1", '"Java/1.8"', "/"), ("1", '"Java/1.8"', "/"), ("1", '"Java/1.8"', "/x"), (None, '"Java/1.8"', "/"),
            ("1", "GOOGLEBOT", "/WP-a"), ("2", "GOOGLEBOT", "/wp-a"), ("1", None, "/WP-a"), ("1", None, "/"), ("1", None, None),
            ("1", "googlebot", None), ("1", '"', "/"), ("1", "", ""), ("1", "Java", "/"), ("1", "ÉCOLE", "/")]
    assert sorted(spark_rows(impact(spark, rows)), key=str) == sorted([
        ('"Java/1.8"', "User", "Hack", 3, 1), ("GOOGLEBOT", "User", "Hack,Search", 1, 1), ("GOOGLEBOT", "Hack", "Hack,Search", 1, 1),
        (None, None, "Hack", 1, 1), ("googlebot", None, "Search", 1, 1)], key=str)


def test_texts_are_folded_once_for_all_signatures(spark):
    """Agent and request are put in lower case once each where requests are filtered, however many signatures there are."""
    assert plan(impact(spark, [("1", "a", "/")])).count("translate(") == 2
