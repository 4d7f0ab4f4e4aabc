"""Per-client and per-document summaries of the event store.

Aggregations here are keyed by client address, status, country or host.
One scanner can send a large share of all documents, so every summary is
built from algebraic aggregates (counts, sums, min/max, distinct counts)
that Spark combines map-side before the shuffle: a hot key arrives at its
reducer as one partial row per map task, not as its raw rows.

Sessions need order within a client, which a plain window would sort in a
single task for a hot client.  They are built from per-second counts
instead: a client has at most one row per second of the covered period
(604,800 for a week), however many requests it sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.ipv4 import is_dotted_ipv4
from accesslens.functions.text import referrer_host
from accesslens.functions.timeparse import event_time, event_time_sql
from accesslens.operators.classify import LABELLED_EVENTS_SQL

PARSE_FAILURE_TAG = "_grokparsefailure"


def parsed_documents(events: DataFrame) -> DataFrame:
    """Documents whose line parsed (no parse-failure tag)."""
    return events.filter(~F.coalesce(F.array_contains("tags", PARSE_FAILURE_TAG), F.lit(False)))


def bytes_value():
    return F.col("bytes").try_cast("long")


def client_ip_profile(events: DataFrame) -> DataFrame:
    t = event_time("timestamp")
    return (parsed_documents(events).filter(F.col("clientip").isNotNull())
            .groupBy("clientip")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_if(F.col("response") == F.lit("404")).alias("not_found"),
                 F.count_distinct("request").alias("paths"),
                 F.count_distinct("user_agent").alias("agents"),
                 F.min(t).alias("first_seen"), F.max(t).alias("last_seen")))


def client_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits per (client, agent): a gap longer than ``gap_seconds`` starts a new one.

    Rows with equal times share a session.  The window runs over distinct
    seconds per key, pre-counted, so its partitions are bounded by time span.
    """
    per_second = (parsed_documents(events)
                  .select("clientip", "user_agent", event_time("timestamp").alias("t"))
                  .filter(F.col("clientip").isNotNull() & F.col("t").isNotNull())
                  .groupBy("clientip", "user_agent", "t").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("clientip", "user_agent").orderBy("t")
    gap = F.unix_micros("t") - F.unix_micros(F.lag("t").over(w))
    starts = per_second.withColumn(
        "_new", F.when(gap.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("clientip", "user_agent", "_session")
            .agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"),
                 F.sum("n").cast("long").alias("hits"))
            .drop("_session"))


def not_found_scanners(events: DataFrame, k: int = 20) -> DataFrame:
    return (events.filter((F.col("response") == F.lit("404")) & F.col("clientip").isNotNull())
            .groupBy("clientip")
            .agg(F.count(F.lit(1)).alias("not_found"), F.count_distinct("request").alias("paths"))
            .orderBy(F.desc("not_found"), F.asc("clientip"))
            .limit(k))


def unlocated_clients(events: DataFrame) -> DataFrame:
    ip = F.col("clientip")
    kind = (F.when(ip.contains(":"), F.lit("ipv6"))
            .when(is_dotted_ipv4(ip), F.lit("ipv4")).otherwise(F.lit("host")))
    return (events.filter(ip.isNotNull() & (F.col("geoip").isNull() | F.col("geoip.ip").isNull()))
            .groupBy("clientip").agg(F.count(F.lit(1)).alias("hits"))
            .select("clientip", kind.alias("kind"), "hits"))


def referrer_hosts(events: DataFrame) -> DataFrame:
    host = referrer_host("referrer")
    return (events.select(host.alias("host")).filter(F.col("host").isNotNull())
            .groupBy("host").agg(F.count(F.lit(1)).alias("hits")))


def response_status_summary(events: DataFrame) -> DataFrame:
    return (parsed_documents(events).groupBy("response")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(bytes_value()).alias("bytes_total")))


def bytes_by_country(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("geoip.ip").isNotNull())
            .groupBy(F.col("geoip.country_code2").alias("country_code"))
            .agg(F.count(F.lit(1)).alias("hits"), F.sum(bytes_value()).alias("bytes_total")))


COPY_EXCLUDED = ("doc_id", "ingested_at")


def collapse_replays(events: DataFrame) -> DataFrame:
    """One stored document per group of copies (equal but for doc_id and ingested_at).

    Keeps every column of the first stored copy (least ingested_at, then
    least doc_id) and adds ``copies``.  The copies' shared columns are the
    grouping key, so no join back is needed.
    """
    keys = [c for c in events.columns if c not in COPY_EXCLUDED]
    first = F.min(F.struct("ingested_at", "doc_id"))
    grouped = events.groupBy(*keys).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return grouped.select(F.col("_first.doc_id").alias("doc_id"), *keys,
                          F.col("_first.ingested_at").alias("ingested_at"), "copies")


def replayed_documents(collapsed: DataFrame) -> DataFrame:
    return collapsed.select("doc_id", F.col("ingested_at").alias("first_ingested"), "copies")


def bare_agent() -> Column:
    """The agent text without the quotes it may be stored in."""
    agent = F.col("user_agent")
    quoted = (F.length(agent) >= 2) & agent.startswith('"') & agent.endswith('"')
    return F.when(quoted, F.substring(agent, F.lit(2), F.length(agent) - 2)).otherwise(agent)


def agent_drift(events: DataFrame, prior: DataFrame) -> DataFrame:
    """Agents of this week that the week before did not know."""
    known = prior.select(bare_agent().alias("agent")).distinct()
    current = (events.filter(F.col("user_agent").isNotNull())
               .groupBy(bare_agent().alias("agent"))
               .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("clientip").alias("clients"),
                    F.min(event_time("timestamp")).alias("first_seen")))
    return current.join(known, "agent", "left_anti")


def attack_breakthroughs(hack: DataFrame) -> DataFrame:
    """Requests an attacker was refused (4xx) and that later went through (2xx).

    Answers are counted per second first, so the rows to order for one attacker
    and request are bounded by the time covered, not by the traffic.
    """
    answer = F.col("response")
    seconds = (hack.select(F.col("geoip.ip").alias("ip"), "request", event_time("timestamp").alias("t"),
                           answer.rlike(r"^4[0-9]{2}\z").alias("refused"), answer.rlike(r"^2[0-9]{2}\z").alias("passed"))
               .filter("request IS NOT NULL AND t IS NOT NULL AND (refused OR passed)")
               .groupBy("ip", "request", "t").agg(F.count_if("refused").alias("refused"), F.count_if("passed").alias("passed")))
    same = Window.partitionBy("ip", "request")
    refused = seconds.withColumn("first_refused", F.min(F.when(F.col("refused") > 0, F.col("t"))).over(same))
    through = refused.withColumn("first_success", F.min(F.when(
        (F.col("passed") > 0) & (F.col("t") > F.col("first_refused")), F.col("t"))).over(same))
    return (through.filter("t < first_success").groupBy("ip", "request", "first_refused", "first_success")
            .agg(F.sum("refused").alias("refusals")))


# Reference SQL (DuckDB).
PARSED_DOCS_SQL = "SELECT * FROM access_events WHERE NOT coalesce(list_contains(tags, '_grokparsefailure'), false)"

RESPONSE_STATUS_SUMMARY_SQL = f"""
SELECT response, count(*) AS hits, sum(TRY_CAST(bytes AS BIGINT)) AS bytes_total
FROM ({PARSED_DOCS_SQL}) d GROUP BY 1
"""

BYTES_BY_COUNTRY_SQL = """
SELECT geoip.country_code2 AS country_code, count(*) AS hits, sum(TRY_CAST(bytes AS BIGINT)) AS bytes_total
FROM access_events WHERE geoip.ip IS NOT NULL GROUP BY 1
"""

UNLOCATED_CLIENTS_SQL = """
SELECT clientip,
       CASE WHEN contains(clientip, ':') THEN 'ipv6'
            WHEN regexp_full_match(clientip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
                 AND list_bool_and(list_transform(string_split(clientip, '.'), lambda x: x::INT <= 255)) THEN 'ipv4'
            ELSE 'host' END AS kind,
       count(*) AS hits
FROM access_events WHERE clientip IS NOT NULL AND (geoip IS NULL OR geoip.ip IS NULL)
GROUP BY 1
"""

REFERRER_HOSTS_SQL = """
WITH r AS (SELECT regexp_replace(referrer, '^"|"$', '', 'g') AS ref FROM access_events)
SELECT lower(regexp_extract(ref, '://([^/?#:]*)', 1)) AS host, count(*) AS hits
FROM r WHERE contains(ref, '://') GROUP BY 1
"""

NOT_FOUND_SCANNERS_SQL = """
SELECT clientip, count(*) AS not_found, count(DISTINCT request) AS paths
FROM access_events WHERE response = '404' AND clientip IS NOT NULL
GROUP BY 1 ORDER BY not_found DESC, clientip ASC LIMIT 20
"""

REPLAYED_DOCUMENTS_SQL = """
SELECT arg_min(doc_id, (ingested_at, doc_id)) AS doc_id, min(ingested_at) AS first_ingested, count(*) AS copies
FROM access_events
GROUP BY message, clientip, ident, auth, "timestamp", verb, request, httpversion, rawrequest, response,
         bytes, referrer, user_agent, geoip, os, os_name, os_major, os_minor, name, major, device,
         date_object, tags, log_file
"""

CLIENT_IP_PROFILE_SQL = f"""
SELECT clientip, count(*) AS hits, count(*) FILTER (WHERE response = '404') AS not_found,
       count(DISTINCT request) AS paths, count(DISTINCT user_agent) AS agents,
       min({event_time_sql('"timestamp"')}) AS first_seen, max({event_time_sql('"timestamp"')}) AS last_seen
FROM ({PARSED_DOCS_SQL}) d WHERE clientip IS NOT NULL GROUP BY 1
"""

CLIENT_SESSIONS_SQL = f"""
WITH d AS (SELECT clientip, user_agent, {event_time_sql('"timestamp"')} AS t FROM ({PARSED_DOCS_SQL}) x),
o AS (SELECT *, lag(t) OVER (PARTITION BY clientip, user_agent ORDER BY t) AS prev
      FROM d WHERE clientip IS NOT NULL AND t IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY clientip, user_agent ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT clientip, user_agent, min(t) AS session_start, max(t) AS session_end, count(*) AS hits
FROM s GROUP BY clientip, user_agent, sid
"""

BARE_AGENT_SQL = """CASE WHEN length(user_agent) >= 2 AND user_agent LIKE '"%"'
                          THEN substr(user_agent, 2, length(user_agent) - 2) ELSE user_agent END"""

AGENT_DRIFT_SQL = f"""
SELECT {BARE_AGENT_SQL} AS agent, count(*) AS hits, count(DISTINCT clientip) AS clients,
       min({event_time_sql('"timestamp"')}) AS first_seen
FROM access_events WHERE user_agent IS NOT NULL GROUP BY 1
HAVING agent NOT IN (SELECT {BARE_AGENT_SQL} FROM prior_access_events WHERE user_agent IS NOT NULL)
"""

ATTACK_BREAKTHROUGHS_SQL = f"""
WITH h AS (SELECT geoip.ip AS ip, request, response, {event_time_sql('"timestamp"')} AS t
           FROM ({LABELLED_EVENTS_SQL}) e WHERE traffic_class = 'Hack' AND request IS NOT NULL),
r AS (SELECT ip, request, min(t) AS first_refused FROM h WHERE regexp_full_match(response, '4[0-9][0-9]') GROUP BY 1, 2),
s AS (SELECT r.ip, r.request, first_refused, min(t) AS first_success FROM r JOIN h USING (ip, request)
      WHERE regexp_full_match(response, '2[0-9][0-9]') AND t > first_refused GROUP BY 1, 2, 3)
SELECT s.ip, s.request, first_refused, first_success, count(*) AS refusals FROM s JOIN h USING (ip, request)
WHERE regexp_full_match(response, '4[0-9][0-9]') AND t < first_success GROUP BY 1, 2, 3, 4
"""
