"""Request de-duplication and traffic classification.

A request is a distinct combination of location, agent, OS, request text
and time text among located events.  Signatures from a rule table label
each request ``Search`` (search crawlers), ``Hack`` (hostile bots and
admin-path probes) or ``User`` (no signature holds).  Labels overlap: a
crawler asking for ``index.php`` is both Search and Hack.

Rules are matched case-sensitively and literally, in SQL's three-valued
logic: a test on a NULL field is unknown, so a request with a NULL agent or
request is never ``User``; it keeps a bot label only when another test is
true.  The rule table is configuration: it is read once, and the patterns of
each class, field and mode become one array that is tested per request, so
labelling is a single pass with no join and an expression that stays small
however many rules there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_COLUMNS = ["geoip", "user_agent", "os", "request", "timestamp"]
CLASSES = ("Search", "Hack", "User")
RULE_FIELDS = ("user_agent", "request")
RULE_MODES = ("contains", "prefix")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    traffic_class: str
    field: str
    mode: str
    pattern: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read and validate a rule table ``(rule_id, traffic_class, field, mode, pattern)``."""
    rows = rules.select("rule_id", "traffic_class", "field", "mode", "pattern").collect()
    out = []
    for r in rows:
        if r.field not in RULE_FIELDS or r.mode not in RULE_MODES or r.pattern is None:
            raise ValueError(f"unsupported traffic rule {r}")
        out.append(Rule(int(r.rule_id), r.traffic_class, r.field, r.mode, r.pattern))
    return sorted(out, key=lambda rule: rule.rule_id)


def _holds(value: Column, mode: str, pattern: Column) -> Column:
    return value.contains(pattern) if mode == "contains" else value.startswith(pattern)


def matches_any(value: Column, mode: str, patterns: list[str]) -> Column:
    """Whether ``value`` contains, or starts with, one of the patterns; NULL for a NULL value."""
    return F.exists(F.lit(patterns), lambda p: _holds(value, mode, p))


def any_rule(rules: list[Rule], traffic_class: str, texts: Column | None = None) -> Column:
    """OR of the class's tests (three-valued); FALSE when the class has none.

    The columns named in the rules are tested, or the fields of the struct ``texts``.
    """
    patterns: dict[tuple[str, str], list[str]] = {}
    for r in rules:
        if r.traffic_class == traffic_class:
            patterns.setdefault((r.field, r.mode), []).append(r.pattern)
    tests = [matches_any(F.col(field) if texts is None else texts[field], mode, found) for (field, mode), found in patterns.items()]
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def located(events: DataFrame) -> DataFrame:
    """Events whose client address was located (``geoip.ip`` present)."""
    return events.filter(F.col("geoip.ip").isNotNull())


def distinct_requests(events: DataFrame) -> DataFrame:
    """Located events reduced to distinct (geoip, agent, os, request, time text).

    Method, status, size, referrer and document id are ignored, so replayed
    documents and repeats within one second collapse.
    """
    return located(events).select(*REQUEST_COLUMNS).distinct()


def _is_search(rules):
    return any_rule(rules, "Search")


def _is_hack(rules):
    return any_rule(rules, "Hack")


def search_traffic(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    return requests.filter(_is_search(rules)).withColumn("traffic_class", F.lit("Search"))


def hack_traffic(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    return requests.filter(_is_hack(rules)).withColumn("traffic_class", F.lit("Hack"))


def user_traffic(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    """Requests for which every test is false; unknown tests keep a request out."""
    s, h = _is_search(rules), _is_hack(rules)
    return requests.filter(~(s | h)).withColumn("traffic_class", F.lit("User"))


def classify(requests: DataFrame, rules: list[Rule], exclusive: bool = False) -> DataFrame:
    """Label requests in one pass.

    Default: one row per request and label that holds (bag union of the
    three classes).  ``exclusive=True``: one label per request, Hack first,
    then Search, then User.
    """
    cols = requests.columns
    # The two class tests are computed once per request; the User test
    # reuses them instead of evaluating every signature again.
    flagged = requests.withColumn("_s", _is_search(rules)).withColumn("_h", _is_hack(rules))
    s, h = F.col("_s"), F.col("_h")
    if exclusive:
        label = (F.when(h, F.lit("Hack")).when(s, F.lit("Search"))
                 .when(~(s | h), F.lit("User")))
        return (flagged.select(*cols, label.alias("traffic_class"))
                .filter(F.col("traffic_class").isNotNull()))
    labels = F.array_compact(F.array(
        F.when(s, F.lit("Search")), F.when(h, F.lit("Hack")), F.when(~(s | h), F.lit("User"))))
    return flagged.select(*cols, F.explode(labels).alias("traffic_class"))


def label_overlap(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    """Requests carrying both the Search and the Hack label."""
    return requests.filter(_is_search(rules) & _is_hack(rules))


def rule_hit_counts(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    """How many requests each rule matches, every rule listed, in one pass."""
    schema = "rule_id int, traffic_class string, field string, mode string, pattern string"
    table = requests.sparkSession.createDataFrame(
        [(r.rule_id, r.traffic_class, r.field, r.mode, r.pattern) for r in rules], schema)
    found = []
    for field, mode in sorted({(r.field, r.mode) for r in rules}):
        patterns = F.lit(sorted({r.pattern for r in rules if (r.field, r.mode) == (field, mode)}))
        hit = F.filter(patterns, lambda p: _holds(F.col(field), mode, p))
        found.append(F.transform(hit, lambda p: F.struct(
            F.lit(field).alias("field"), F.lit(mode).alias("mode"), p.alias("pattern"))))
    if not found:
        return table.select("rule_id", "traffic_class", "pattern", F.lit(0).cast("long").alias("hits"))
    every = F.concat(*[F.coalesce(f, F.array().cast("array<struct<field:string,mode:string,pattern:string>>")) for f in found])
    counts = requests.select(F.inline(every)).groupBy("field", "mode", "pattern").agg(F.count(F.lit(1)).alias("hits"))
    return table.join(counts, ["field", "mode", "pattern"], "left").select(
        "rule_id", "traffic_class", "pattern", F.coalesce("hits", F.lit(0)).alias("hits"))


# Reference SQL (DuckDB) over the raw tables.  The plain forms: a UNION ALL
# of three filters driven by the rule table, so the one-pass rewrite above
# is checked against something independent.
REQUESTS_SQL = """
SELECT DISTINCT geoip, user_agent, os, request, "timestamp"
FROM access_events WHERE geoip.ip IS NOT NULL
"""

RULE_TESTS_SQL = f"""
SELECT r.geoip, r.user_agent, r.os, r.request, r."timestamp", t.traffic_class AS cls,
       CASE WHEN t.mode = 'contains'
            THEN contains(CASE WHEN t.field = 'user_agent' THEN r.user_agent ELSE r.request END, t.pattern)
            ELSE starts_with(CASE WHEN t.field = 'user_agent' THEN r.user_agent ELSE r.request END, t.pattern)
       END AS hit
FROM ({REQUESTS_SQL}) r CROSS JOIN traffic_rules t
"""

REQUEST_FLAGS_SQL = f"""
SELECT geoip, user_agent, os, request, "timestamp",
       bool_or(hit) FILTER (WHERE cls = 'Search') IS TRUE AS is_search,
       bool_or(hit) FILTER (WHERE cls = 'Hack') IS TRUE AS is_hack,
       count(*) FILTER (WHERE hit IS NULL OR hit) = 0 AS is_user
FROM ({RULE_TESTS_SQL}) x
GROUP BY ALL
"""

SEARCH_TRAFFIC_SQL = f"""
SELECT geoip, user_agent, os, request, "timestamp", 'Search' AS traffic_class
FROM ({REQUEST_FLAGS_SQL}) f WHERE is_search
"""

HACK_TRAFFIC_SQL = f"""
SELECT geoip, user_agent, os, request, "timestamp", 'Hack' AS traffic_class
FROM ({REQUEST_FLAGS_SQL}) f WHERE is_hack
"""

USER_TRAFFIC_SQL = f"""
SELECT geoip, user_agent, os, request, "timestamp", 'User' AS traffic_class
FROM ({REQUEST_FLAGS_SQL}) f WHERE is_user
"""

CLASSIFIED_SQL = f"""
{SEARCH_TRAFFIC_SQL}
UNION ALL {HACK_TRAFFIC_SQL}
UNION ALL {USER_TRAFFIC_SQL}
"""

CLASSIFY_EXCLUSIVE_SQL = f"""
SELECT geoip, user_agent, os, request, "timestamp",
       CASE WHEN is_hack THEN 'Hack' WHEN is_search THEN 'Search' ELSE 'User' END AS traffic_class
FROM ({REQUEST_FLAGS_SQL}) f WHERE is_hack OR is_search OR is_user
"""

LABEL_OVERLAP_SQL = f"""
SELECT geoip, user_agent, os, request, "timestamp"
FROM ({REQUEST_FLAGS_SQL}) f WHERE is_search AND is_hack
"""

RULE_HIT_COUNTS_SQL = f"""
SELECT t.rule_id, t.traffic_class, t.pattern,
       (SELECT count(*) FROM ({REQUESTS_SQL}) r
        WHERE CASE WHEN t.mode = 'contains'
                   THEN contains(CASE WHEN t.field = 'user_agent' THEN r.user_agent ELSE r.request END, t.pattern)
                   ELSE starts_with(CASE WHEN t.field = 'user_agent' THEN r.user_agent ELSE r.request END, t.pattern)
              END) AS hits
FROM traffic_rules t
"""

DISTINCT_REQUESTS_SQL = REQUESTS_SQL

# Every located document with its labels, copies included: a label hangs on agent and request only.
LABELLED_EVENTS_SQL = f"""
SELECT e.*, f.traffic_class
FROM access_events e
JOIN (SELECT DISTINCT user_agent, request, traffic_class FROM ({CLASSIFIED_SQL}) c) f
  ON e.user_agent IS NOT DISTINCT FROM f.user_agent AND e.request IS NOT DISTINCT FROM f.request
WHERE e.geoip.ip IS NOT NULL
"""
