"""What a change of the traffic signatures would do to the labels, before it is made."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.text import ascii_lower
from accesslens.operators.classify import REQUESTS_SQL, Rule, any_rule
from accesslens.operators.clients import BARE_AGENT_SQL, bare_agent


def labels(rules: list[Rule], texts: Column | None = None) -> Column:
    """All labels of a request as one text; NULL if it has none."""
    search, hack = any_rule(rules, "Search", texts), any_rule(rules, "Hack", texts)
    return (F.when(search & hack, "Hack,Search").when(hack, "Hack").when(search, "Search")
            .when(~(search | hack), "User"))


def rule_change_impact(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    """Agents whose requests get other labels once case is ignored and agents are read without their quotes."""
    folded = [replace(r, pattern="".join(c.lower() if c.isascii() else c for c in r.pattern)) for r in rules]
    texts = F.struct(ascii_lower(bare_agent()).alias("user_agent"), ascii_lower("request").alias("request"))
    # In a filter, Spark works out a computed text anew for every pattern it is tested for.
    # A lambda's argument is worked out once, so the labels are those of an array's only element.
    after = F.get(F.transform(F.array(texts), lambda t: labels(folded, t)), 0)
    then = requests.select(F.col("geoip.ip").alias("ip"), F.col("user_agent").alias("agent"), labels(rules).alias("before"),
                           after.alias("after"))
    return (then.filter(~F.col("before").eqNullSafe(F.col("after")))
            .groupBy(F.col("agent").alias("user_agent"), "before", "after")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("clients")))


# Reference SQL (DuckDB): every request against every rule, under both readings.
_FOLDED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_HIT = "CASE WHEN mode = 'contains' THEN contains({0}, {1}) ELSE starts_with({0}, {1}) END"
_LABELS = """CASE WHEN bool_or({0}) FILTER (WHERE cls = 'Search') AND bool_or({0}) FILTER (WHERE cls = 'Hack') THEN 'Hack,Search'
                  WHEN bool_or({0}) FILTER (WHERE cls = 'Hack') THEN 'Hack' WHEN bool_or({0}) FILTER (WHERE cls = 'Search') THEN 'Search'
                  WHEN count(*) FILTER (WHERE {0} IS NULL OR {0}) = 0 THEN 'User' END"""
RULE_CHANGE_IMPACT_SQL = f"""
WITH fields AS (
  SELECT r.*, t.traffic_class AS cls, mode, pattern,
         CASE WHEN field = 'user_agent' THEN user_agent ELSE request END AS old,
         CASE WHEN field = 'user_agent' THEN {BARE_AGENT_SQL} ELSE request END AS new
  FROM ({REQUESTS_SQL}) r CROSS JOIN traffic_rules t),
hits AS (SELECT *, {_HIT.format('old', 'pattern')} AS a, {_HIT.format(_FOLDED.format('new'), _FOLDED.format('pattern'))} AS b FROM fields),
labelled AS (SELECT geoip, user_agent, os, request, "timestamp", {_LABELS.format('a')} AS before, {_LABELS.format('b')} AS after
             FROM hits GROUP BY ALL)
SELECT user_agent, before, after, count(*) AS hits, count(DISTINCT geoip.ip) AS clients
FROM labelled WHERE before IS DISTINCT FROM after GROUP BY 1, 2, 3
"""
