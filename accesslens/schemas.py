"""Explicit schemas, so that no reader pays for schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

GEOIP = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("country_code2", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# One stored document per ingested log line (the event store).
EVENTS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("clientip", T.StringType()),
    T.StructField("ident", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("verb", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("httpversion", T.StringType()),
    T.StructField("rawrequest", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("bytes", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("geoip", GEOIP),
    T.StructField("os", T.StringType()),
    T.StructField("os_name", T.StringType()),
    T.StructField("os_major", T.StringType()),
    T.StructField("os_minor", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("major", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("date_object", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("log_file", T.StringType()),
])

# Raw lines as delivered: one row per line of a delivered file.
LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The post catalogue, as the scraper writes it: four strings.
POSTS = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("postnum", T.StringType()),
    T.StructField("postname", T.StringType()),
    T.StructField("views", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

GEO_RANGES = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("country_code2", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

TRAFFIC_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("traffic_class", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

# Long form shared by every published report: each report fills its own
# columns and leaves the others null.
REPORT_ROWS = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("traffic_class", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("postname", T.StringType()),
    T.StructField("postnum", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("hits", T.LongType()),
])

# What the ingest stores per kept line, in addition to the event-store
# columns: the line id, the parse flag and the parsed instant.
INGESTED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("parse_ok", T.BooleanType()),
    T.StructField("clientip", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("verb", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("response", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("os", T.StringType()),
])

TABLE_SCHEMAS = {
    "access_events": EVENTS,
    "prior_access_events": EVENTS,
    "log_lines": LOG_LINES,
    "board_posts": POSTS,
    "listing_pages": LISTING_PAGES,
    "geo_ranges": GEO_RANGES,
    "traffic_rules": TRAFFIC_RULES,
}
