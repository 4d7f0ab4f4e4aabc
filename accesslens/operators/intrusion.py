"""Attempts to smuggle code or paths into requests, and what intruders reached after a break-in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.text import ascii_lower
from accesslens.functions.timeparse import event_time, event_time_sql
from accesslens.operators.clients import ATTACK_BREAKTHROUGHS_SQL, COPY_EXCLUDED, bytes_value

_ESCAPE = "%[0-9A-Fa-f]{2}"
#: What the plain form of a request looks like, per kind of attempt.
ATTEMPTS = {"sql": "union select|' ?(or|and) ", "path": r"\.\./", "script": "<script"}


def _decoded_once(text: Column) -> Column:
    """Each escape becomes its byte; a '%' that begins none stays."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def plain_form(request: Column) -> Column:
    """A request with all escapes decoded, however often they were encoded, in lower case and with single spaces.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    spaced = F.replace(request, F.lit("+"), F.lit(" "))
    # Every pass shortens the text by two characters at least, so half its length is enough passes.
    decoded = F.aggregate(
        F.sequence(F.lit(1), (F.length(spaced) / 2 + 1).cast("int")), F.struct(spaced.alias("text"), F.lit(True).alias("more")),
        lambda s, _: F.when(s["more"], F.struct(
            F.when(s["text"].rlike(_ESCAPE), F.replace(_decoded_once(s["text"]), F.lit("+"), F.lit(" "))).otherwise(s["text"]).alias("text"),
            s["text"].rlike(_ESCAPE).alias("more"))).otherwise(s), lambda s: s["text"])
    return F.regexp_replace(ascii_lower(F.when(spaced.rlike(_ESCAPE), decoded).otherwise(spaced)), r"[ \t\r\n]+", " ")


def injection_attempts(events: DataFrame) -> DataFrame:
    """Per client and kind of attempt: how many requests, how many of them were answered, and the first one's time."""
    asked = (events.filter("clientip IS NOT NULL AND request IS NOT NULL")
             .select("clientip", "response", "timestamp", plain_form(F.col("request")).alias("plain")))
    kinds = F.array_compact(F.array(*[F.when(F.col("plain").rlike(p), F.lit(kind)) for kind, p in ATTEMPTS.items()]))
    return (asked.select("clientip", "response", "timestamp", F.explode(kinds).alias("kind")).groupBy("clientip", "kind")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("response").rlike(r"^2[0-9]{2}\z")).alias("answered"),
                 F.min(event_time("timestamp")).alias("first_seen")))


def intrusion_trails(events: DataFrame, breakthroughs: DataFrame) -> DataFrame:
    """What each intruder got from its first success on: per request the hits and bytes, replayed documents once.

    ``breakthroughs`` are refused requests that went through later, with ``ip`` and ``first_success``.
    """
    intruders = breakthroughs.groupBy("ip").agg(F.min("first_success").alias("breach_time"))
    answered = events.filter(F.col("response").rlike(r"^2[0-9]{2}\z")).withColumn("ip", F.col("geoip.ip"))
    taken = answered.join(intruders, "ip").withColumn("t", event_time("timestamp")).filter("t >= breach_time")
    return (taken.drop(*COPY_EXCLUDED).distinct().groupBy("ip", "request", "breach_time")
            .agg(F.min("t").alias("first_reached"), F.count(F.lit(1)).alias("hits"), F.sum(bytes_value()).alias("bytes_total")))


# Reference SQL (DuckDB).
INTRUSION_TRAILS_SQL = f"""
WITH intruders AS (SELECT ip, min(first_success) AS breach_time FROM ({ATTACK_BREAKTHROUGHS_SQL}) b GROUP BY 1),
documents AS (SELECT DISTINCT * EXCLUDE (doc_id, ingested_at) FROM access_events),
answered AS (SELECT geoip.ip AS ip, request, bytes, {event_time_sql('"timestamp"')} AS t FROM documents
             WHERE regexp_full_match(response, '2[0-9][0-9]'))
SELECT ip, request, breach_time, min(t) AS first_reached, count(*) AS hits, CAST(sum(TRY_CAST(bytes AS BIGINT)) AS BIGINT) AS bytes_total
FROM answered JOIN intruders USING (ip) WHERE t >= breach_time GROUP BY 1, 2, 3
"""
