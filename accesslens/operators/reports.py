"""Traffic and post reports.

Counting follows SQL's ``count(column)``, which skips NULLs, wherever a
report counts a column: a group whose key is NULL can exist with count 0.
Top-k reports sort by count descending and break ties by the other output
columns ascending (NULLs last), so every run returns the same rows; Spark
plans ``orderBy(...).limit(k)`` as a per-partition top-k
(``TakeOrderedAndProject``), never a full sort.

Shares divide by totals over an already-aggregated, bounded result
(countries, classes), so their windows see a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.text import request_path
from accesslens.functions.timeparse import event_time, event_time_sql, local_date, truncated
from accesslens.operators.classify import CLASSIFIED_SQL, HACK_TRAFFIC_SQL, LABELLED_EVENTS_SQL, located
from accesslens.operators.graph import ATTACKER_CLUSTERS_SQL_TEMPLATE
from accesslens.operators.posts import MATCH_POSTS_EXACT_SQL_TEMPLATE, MATCH_POSTS_SQL_TEMPLATE


def _code():
    return F.col("geoip.country_code2")



def country_traffic(events: DataFrame) -> DataFrame:
    """Located events per country, before de-duplication; busiest first."""
    return (located(events)
            .groupBy(_code().alias("country_code"), F.col("geoip.country_name").alias("country_name"))
            .agg(F.count(_code()).alias("hits"))
            .orderBy(F.desc("hits"), F.asc_nulls_last("country_code"), F.asc_nulls_last("country_name")))


def class_totals(classified: DataFrame) -> DataFrame:
    """Rows per traffic class; a request with two labels counts in both."""
    return classified.groupBy("traffic_class").agg(F.count("traffic_class").alias("hits"))


def top_attack_agents(classified: DataFrame, k: int = 10) -> DataFrame:
    """Busiest (country, agent) pairs among Hack rows; a NULL agent counts 0."""
    return (classified.filter(F.col("traffic_class") == F.lit("Hack"))
            .groupBy(_code().alias("country_code"), "user_agent")
            .agg(F.count("user_agent").alias("hits"))
            .orderBy(F.desc("hits"), F.asc_nulls_last("country_code"), F.asc_nulls_last("user_agent"))
            .limit(k))


def top_user_countries(classified: DataFrame, k: int = 10) -> DataFrame:
    """Countries sending the most User requests (requests, not people)."""
    return (classified.filter(F.col("traffic_class") == F.lit("User"))
            .groupBy(_code().alias("country_code"))
            .agg(F.count(_code()).alias("hits"))
            .withColumn("traffic_class", F.lit("User"))
            .orderBy(F.desc("hits"), F.asc_nulls_last("country_code"))
            .limit(k))


def top_posts(hits: DataFrame, k: int = 20) -> DataFrame:
    """Most-read posts over all labels; a request counts once per label."""
    return (hits.groupBy("postname", "postnum", "uid")
            .agg(F.count(F.lit(1)).alias("hits"))
            .orderBy(F.desc("hits"), F.asc_nulls_last("postname"), F.asc_nulls_last("postnum"),
                     F.asc_nulls_last("uid"))
            .limit(k))


def top_attacked_posts(hits: DataFrame, k: int = 10) -> DataFrame:
    """Posts most visited by Hack-labelled requests."""
    return top_posts(hits.filter(F.col("traffic_class") == F.lit("Hack")), k)


def top_country_classes(hits: DataFrame, k: int = 5) -> DataFrame:
    """Busiest (country, class) pairs by post reads."""
    return (hits.groupBy(_code().alias("country_code"), "traffic_class")
            .agg(F.count(F.lit(1)).alias("hits"))
            .select("country_code", "hits", "traffic_class")
            .orderBy(F.desc("hits"), F.asc_nulls_last("country_code"), F.asc_nulls_last("traffic_class"))
            .limit(k))


def top_country_posts(hits: DataFrame, k: int = 10) -> DataFrame:
    """Busiest (country, post) pairs in one global list (no country filter)."""
    return (hits.groupBy(_code().alias("country_code"), "uid", "postname", "postnum")
            .agg(F.count(F.lit(1)).alias("hits"))
            .orderBy(F.desc("hits"), F.asc_nulls_last("country_code"), F.asc_nulls_last("uid"),
                     F.asc_nulls_last("postname"), F.asc_nulls_last("postnum"))
            .limit(k))


def country_board_share(hits: DataFrame) -> DataFrame:
    """Each country's share of all post reads."""
    per_country = hits.groupBy(_code().alias("country_code")).agg(F.count(F.lit(1)).alias("hits"))
    total = F.sum("hits").over(Window.partitionBy())
    return (per_country.withColumn("share", F.col("hits") / total)
            .orderBy(F.desc("hits"), F.asc_nulls_last("country_code")))


def post_hits_by_area(hits: DataFrame) -> DataFrame:
    return hits.groupBy("uid", "postnum", "postname", "area").agg(F.count(F.lit(1)).alias("hits"))


def os_share_by_class(classified: DataFrame) -> DataFrame:
    """OS mix within each traffic class."""
    counts = classified.groupBy("traffic_class", "os").agg(F.count(F.lit(1)).alias("hits"))
    total = F.sum("hits").over(Window.partitionBy("traffic_class"))
    return counts.withColumn("share", F.col("hits") / total)


def traffic_by_hour(classified: DataFrame) -> DataFrame:
    """Rows per (UTC hour of the request time, class); NULL times form one group."""
    hour = truncated(event_time("timestamp"), 3600)
    return classified.groupBy(hour.alias("hour"), "traffic_class").agg(F.count(F.lit(1)).alias("hits"))


def status_class_timeline(labelled: DataFrame) -> DataFrame:
    """Refused (4xx) and failed (5xx) requests per UTC hour and class."""
    hour = truncated(event_time("timestamp"), 3600)
    return labelled.groupBy(hour.alias("hour"), "traffic_class").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("response").rlike(r"^4[0-9]{2}\z")).alias("client_errors"),
        F.count_if(F.col("response").rlike(r"^5[0-9]{2}\z")).alias("server_errors"))


def post_reader_countries(hits: DataFrame) -> DataFrame:
    """From how many countries each post is read, and whether only from abroad."""
    return hits.groupBy("uid", "postnum", "postname").agg(
        F.count_distinct(_code()).alias("countries"), F.every(F.col("area") != F.lit("KOREA")).alias("abroad_only"))


def traffic_map(classified: DataFrame) -> DataFrame:
    """Requests and clients per cell of one degree and class; requests without a valid position are left out."""
    lat, lon = F.col("geoip.latitude"), F.col("geoip.longitude")
    placed = classified.filter(lat.between(-90, 90) & lon.between(-180, 180))
    return placed.groupBy(F.floor(lat).cast("int").alias("cell_lat"), F.floor(lon).cast("int").alias("cell_lon"),
                          "traffic_class").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("geoip.ip").alias("clients"))


def traffic_spike_hours(hourly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours whose count exceeds the class mean by more than ``threshold`` population SDs."""
    w = Window.partitionBy("traffic_class")
    stats = (hourly.filter(F.col("hour").isNotNull())
             .withColumn("_mean", F.avg("hits").over(w))
             .withColumn("_sd", F.stddev_pop("hits").over(w)))
    return (stats.filter((F.col("_sd") > 0) & (F.col("hits") > F.col("_mean") + threshold * F.col("_sd")))
            .select("hour", "traffic_class", "hits",
                    ((F.col("hits") - F.col("_mean")) / F.col("_sd")).alias("z")))


def daily_country_class(classified: DataFrame, offset: str = "+09:00") -> DataFrame:
    """Rows per (site-local day, country, class)."""
    day = local_date(event_time("timestamp"), offset)
    return (classified.groupBy(day.alias("day"), _code().alias("country_code"), "traffic_class")
            .agg(F.count(F.lit(1)).alias("hits")))


def top_attack_ips(hack: DataFrame, k: int = 10) -> DataFrame:
    """Addresses sending the most Hack requests, with agent variety and active span."""
    t = event_time("timestamp")
    return (hack.groupBy(F.col("geoip.ip").alias("ip"))
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("user_agent").alias("agents"),
                 F.min(t).alias("first_seen"), F.max(t).alias("last_seen"))
            .orderBy(F.desc("hits"), F.asc_nulls_last("ip"))
            .limit(k))


def attack_paths(hack: DataFrame, k: int = 20) -> DataFrame:
    """Paths (query string removed) that Hack requests ask for most."""
    return (hack.filter(F.col("request").isNotNull())
            .groupBy(request_path("request").alias("path"))
            .agg(F.count(F.lit(1)).alias("hits"))
            .orderBy(F.desc("hits"), F.asc("path"))
            .limit(k))


# ------------------------------------------------------------ reference SQL
# DuckDB over the raw tables.  Sorting is by code point in both engines.

COUNTRY_TRAFFIC_SQL = """
SELECT geoip.country_code2 AS country_code, geoip.country_name AS country_name,
       count(geoip.country_code2) AS hits
FROM access_events WHERE geoip.ip IS NOT NULL
GROUP BY 1, 2
ORDER BY hits DESC, country_code ASC NULLS LAST, country_name ASC NULLS LAST
"""

CLASS_TOTALS_SQL = f"""
SELECT traffic_class, count(traffic_class) AS hits FROM ({CLASSIFIED_SQL}) c GROUP BY 1
"""

TOP_ATTACK_AGENTS_SQL = f"""
SELECT geoip.country_code2 AS country_code, user_agent, count(user_agent) AS hits
FROM ({CLASSIFIED_SQL}) c WHERE traffic_class = 'Hack'
GROUP BY 1, 2
ORDER BY hits DESC, country_code ASC NULLS LAST, user_agent ASC NULLS LAST
LIMIT 10
"""

TOP_USER_COUNTRIES_SQL = f"""
SELECT geoip.country_code2 AS country_code, count(geoip.country_code2) AS hits, 'User' AS traffic_class
FROM ({CLASSIFIED_SQL}) c WHERE traffic_class = 'User'
GROUP BY 1
ORDER BY hits DESC, country_code ASC NULLS LAST
LIMIT 10
"""

MATCH_POSTS_SQL = MATCH_POSTS_SQL_TEMPLATE.format(classified=CLASSIFIED_SQL)

MATCH_POSTS_EXACT_SQL = MATCH_POSTS_EXACT_SQL_TEMPLATE.format(classified=CLASSIFIED_SQL)

POST_HITS_SQL = f"""
SELECT m.*, CASE WHEN m.geoip.country_code2 = 'KR' THEN 'KOREA' ELSE 'OTHER' END AS area
FROM ({MATCH_POSTS_SQL}) m WHERE m.geoip.country_code2 IS NOT NULL
"""

AREA_LABELS_SQL = f"""
SELECT c.*, CASE WHEN c.geoip.country_code2 = 'KR' THEN 'KOREA' ELSE 'OTHER' END AS area
FROM ({CLASSIFIED_SQL}) c WHERE c.geoip.country_code2 IS NOT NULL
"""

TOP_POSTS_SQL = f"""
SELECT postname, postnum, uid, count(*) AS hits FROM ({POST_HITS_SQL}) h
GROUP BY 1, 2, 3
ORDER BY hits DESC, postname ASC NULLS LAST, postnum ASC NULLS LAST, uid ASC NULLS LAST
LIMIT 20
"""

TOP_ATTACKED_POSTS_SQL = f"""
SELECT postname, postnum, uid, count(*) AS hits FROM ({POST_HITS_SQL}) h
WHERE traffic_class = 'Hack'
GROUP BY 1, 2, 3
ORDER BY hits DESC, postname ASC NULLS LAST, postnum ASC NULLS LAST, uid ASC NULLS LAST
LIMIT 10
"""

TOP_COUNTRY_CLASSES_SQL = f"""
SELECT geoip.country_code2 AS country_code, count(*) AS hits, traffic_class
FROM ({POST_HITS_SQL}) h
GROUP BY 1, 3
ORDER BY hits DESC, country_code ASC, traffic_class ASC
LIMIT 5
"""

TOP_COUNTRY_POSTS_SQL = f"""
SELECT geoip.country_code2 AS country_code, uid, postname, postnum, count(*) AS hits
FROM ({POST_HITS_SQL}) h
GROUP BY 1, 2, 3, 4
ORDER BY hits DESC, country_code ASC, uid ASC, postname ASC, postnum ASC
LIMIT 10
"""

COUNTRY_BOARD_SHARE_SQL = f"""
SELECT geoip.country_code2 AS country_code, count(*) AS hits,
       count(*) / sum(count(*)) OVER () AS share
FROM ({POST_HITS_SQL}) h
GROUP BY 1
ORDER BY hits DESC, country_code ASC
"""

POST_HITS_BY_AREA_SQL = f"""
SELECT uid, postnum, postname, area, count(*) AS hits FROM ({POST_HITS_SQL}) h GROUP BY ALL
"""

OS_SHARE_BY_CLASS_SQL = f"""
SELECT traffic_class, os, count(*) AS hits,
       count(*) / sum(count(*)) OVER (PARTITION BY traffic_class) AS share
FROM ({CLASSIFIED_SQL}) c GROUP BY 1, 2
"""

TRAFFIC_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', {event_time_sql('"timestamp"')}) AS hour, traffic_class, count(*) AS hits
FROM ({CLASSIFIED_SQL}) c GROUP BY 1, 2
"""

TRAFFIC_SPIKE_HOURS_SQL = f"""
WITH h AS ({TRAFFIC_BY_HOUR_SQL}),
s AS (SELECT hour, traffic_class, hits,
             avg(hits) OVER (PARTITION BY traffic_class) AS m,
             stddev_pop(hits) OVER (PARTITION BY traffic_class) AS sd
      FROM h WHERE hour IS NOT NULL)
SELECT hour, traffic_class, hits, (hits - m) / sd AS z FROM s WHERE sd > 0 AND hits > m + 3 * sd
"""

DAILY_COUNTRY_CLASS_SQL = f"""
SELECT CAST(({event_time_sql('"timestamp"')}) + INTERVAL 9 HOUR AS DATE) AS day,
       geoip.country_code2 AS country_code, traffic_class, count(*) AS hits
FROM ({CLASSIFIED_SQL}) c GROUP BY 1, 2, 3
"""

TOP_ATTACK_IPS_SQL = f"""
SELECT geoip.ip AS ip, count(*) AS hits, count(DISTINCT user_agent) AS agents,
       min({event_time_sql('"timestamp"')}) AS first_seen, max({event_time_sql('"timestamp"')}) AS last_seen
FROM ({HACK_TRAFFIC_SQL}) h GROUP BY 1
ORDER BY hits DESC, ip ASC
LIMIT 10
"""

ATTACK_PATHS_SQL = f"""
SELECT split_part(request, '?', 1) AS path, count(*) AS hits
FROM ({HACK_TRAFFIC_SQL}) h WHERE request IS NOT NULL
GROUP BY 1 ORDER BY hits DESC, path ASC LIMIT 20
"""


ATTACKER_CLUSTERS_SQL = ATTACKER_CLUSTERS_SQL_TEMPLATE.format(hack=HACK_TRAFFIC_SQL)

STATUS_CLASS_TIMELINE_SQL = f"""
SELECT date_trunc('hour', {event_time_sql('"timestamp"')}) AS hour, traffic_class, count(*) AS hits,
       count(*) FILTER (WHERE regexp_full_match(response, '4[0-9][0-9]')) AS client_errors,
       count(*) FILTER (WHERE regexp_full_match(response, '5[0-9][0-9]')) AS server_errors
FROM ({LABELLED_EVENTS_SQL}) e GROUP BY 1, 2
"""

POST_READER_COUNTRIES_SQL = f"""
SELECT uid, postnum, postname, count(DISTINCT geoip.country_code2) AS countries,
       count(*) FILTER (WHERE area = 'KOREA') = 0 AS abroad_only
FROM ({POST_HITS_SQL}) h GROUP BY 1, 2, 3
"""

TRAFFIC_MAP_SQL = f"""
SELECT CAST(floor(geoip.latitude) AS INT) AS cell_lat, CAST(floor(geoip.longitude) AS INT) AS cell_lon, traffic_class,
       count(*) AS hits, count(DISTINCT geoip.ip) AS clients
FROM ({CLASSIFIED_SQL}) c
WHERE geoip.latitude BETWEEN -90 AND 90 AND geoip.longitude BETWEEN -180 AND 180 GROUP BY 1, 2, 3
"""
