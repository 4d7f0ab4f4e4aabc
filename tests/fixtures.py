"""Small hand-built inputs.  Every row here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from accesslens.schemas import GEOIP

# Raw lines: Combined, a POST with '-' size, escaped quotes, a '-' request,
# a Common-format line and a non-log line.
LINES = [
    '192.0.2.1 - - [07/Jan/2019:00:30:00 +0900] "GET /?page_id=33&uid=12 HTTP/1.1" 200 512 "-" "Mozilla/5.0"',
    '203.0.113.1 - admin [07/Jan/2019:00:30:01 +0900] "POST /wp-login.php HTTP/1.0" 404 - "-" "Java/1.8"',
    '192.0.2.2 - - [07/Jan/2019:00:30:02 +0900] "GET / HTTP/1.1" 200 9 "http://example.com/" "odd \\"quoted\\" agent"',
    '192.0.2.3 - - [07/Jan/2019:00:30:03 +0900] "-" 408 0 "-" "-"',
    '192.0.2.4 - - [07/Jan/2019:00:30:04 +0900] "GET / HTTP/1.1" 200 9',
    'not a log line',
]

KR = ("South Korea", 37.5, 127.0)
US = ("United States", 38.0, -97.0)
CN = ("China", 35.0, 105.0)
LOC = {"KR": KR, "US": US, "CN": CN}


def _geo(ip, code):
    if ip is None:
        return None
    if code is None:
        return (ip, None, None, None, None)
    name, lat, lon = LOC[code]
    return (ip, code, name, lat, lon)


# Enriched events: (ip, country, user_agent, request); row 2 repeats row 1.
EVENT_ROWS = [
    ("192.0.2.1", "KR", '"Mozilla/5.0"', "/?page_id=33&uid=12"),
    ("192.0.2.1", "KR", '"Mozilla/5.0"', "/?page_id=33&uid=12"),
    ("198.51.100.1", "US", '"bingbot/2.0"', "/?uid=7"),
    ("198.51.100.1", "US", '"bingbot/2.0"', "/index.php?uid=7"),
    ("198.51.100.2", "US", '"Googlebot/2.1"', "/"),
    ("203.0.113.1", "CN", '"Java/1.8"', "/"),
    ("203.0.113.1", "CN", "Java/1.8", "/"),
    ("203.0.113.2", "CN", '"Baiduspider"', "/?uid=123"),
    ("192.0.2.2", "KR", '"Mozilla/5.0"', "/wp-content/a.css"),
    ("192.0.2.3", "KR", None, "/"),
    ("192.0.2.3", "KR", None, "/phpmyadmin/"),
    (None, None, '"Mozilla/5.0"', "/?uid=7"),
    ("203.0.113.200", None, '"Mozilla/5.0"', "/?uid=7"),
    ("192.0.2.4", "KR", '"Mozilla/5.0"', "/?guid=7&uid=1&uid=1"),
    ("192.0.2.5", "KR", '"Yeti/1.1"', None),
    ("192.0.2.6", "KR", '"Mozilla/5.0"', None),
]

EVENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("geoip", GEOIP),
    T.StructField("user_agent", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])


def events(spark):
    rows = []
    for i, (ip, code, ua, req) in enumerate(EVENT_ROWS, start=1):
        second = 1 if i == 2 else i
        rows.append((f"d{i}", _geo(ip, code), ua, "Other", req, f"07/Jan/2019:00:00:{second:02d} +0900"))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


POSTS = [
    ("1", "1", "첫 글", "10"),
    ("12", "2", "Weekly news", "250"),
    ("123", "3", "Photos", "1,024"),
    ("7", "Notice", "Pinned", "99"),
    ("7", "Notice", "Pinned", "100"),
    ("900", "5", "Never read", "0"),
]


def posts(spark):
    return spark.createDataFrame(POSTS, "uid string, postnum string, postname string, views string")


# The rule set: search crawlers, hostile bots, Java clients, admin paths.
RULES = [
    (1, "Search", "user_agent", "contains", "bingbot"),
    (2, "Search", "user_agent", "contains", "GalaxyBot"),
    (3, "Search", "user_agent", "contains", "GoogleBot"),
    (4, "Search", "user_agent", "contains", "Googlebot-Image"),
    (5, "Search", "user_agent", "contains", "Yeti"),
    (6, "Search", "user_agent", "contains", "kakaotalk"),
    (7, "Search", "user_agent", "contains", "Scrapy"),
    (8, "Search", "user_agent", "contains", "KISA"),
    (9, "Search", "user_agent", "contains", "Knowledge AI"),
    (10, "Search", "user_agent", "contains", "serpstatbot"),
    (11, "Hack", "user_agent", "contains", "Baiduspider"),
    (12, "Hack", "user_agent", "contains", "MJ12bot"),
    (13, "Hack", "user_agent", "contains", "mj12bot"),
    (14, "Hack", "user_agent", "contains", "SemrushBot"),
    (15, "Hack", "user_agent", "contains", "DomainCrawler"),
    (16, "Hack", "user_agent", "contains", "MegaIndex.ru"),
    (17, "Hack", "user_agent", "contains", "AlphaBot"),
    (18, "Hack", "user_agent", "contains", "AhrefsBot"),
    (19, "Hack", "user_agent", "contains", "DotBot"),
    (20, "Hack", "user_agent", "contains", "backlink"),
    (21, "Hack", "user_agent", "prefix", "Java"),
    (22, "Hack", "request", "contains", "wp-"),
    (23, "Hack", "request", "contains", "phpmyadmin"),
    (24, "Hack", "request", "contains", "index.php"),
]


def rules_df(spark):
    return spark.createDataFrame(RULES, "rule_id int, traffic_class string, field string, mode string, pattern string")


def _ip(text):
    a, b, c, d = (int(x) for x in text.split("."))
    return a * 16777216 + b * 65536 + c * 256 + d


GEO_RANGES = [
    (_ip("192.0.2.0"), _ip("192.0.2.255"), "KR", "South Korea", 37.5, 127.0),
    (_ip("198.18.0.0"), _ip("198.19.255.255"), "JP", "Japan", 36.0, 138.0),
    (_ip("198.51.100.0"), _ip("198.51.100.255"), "US", "United States", 38.0, -97.0),
    (_ip("203.0.113.0"), _ip("203.0.113.127"), "CN", "China", 35.0, 105.0),
    (_ip("203.0.113.128"), _ip("203.0.113.255"), None, None, None, None),
]


def geo_ranges(spark):
    return spark.createDataFrame(
        GEO_RANGES,
        "ip_start bigint, ip_end bigint, country_code2 string, country_name string, latitude double, longitude double")


LISTING_PAGE = """<table>
<tr><td class="kboard-list-uid">No.</td><td>Title</td><td class="kboard-list-view">Views</td></tr>
<tr><td class="kboard-list-uid">2</td>
    <td><div><a href="/?pageid=1&amp;page_id=33&amp;uid=12"> Weekly <b>news</b>
    </a></div></td><td class="kboard-list-view">250</td></tr>
<tr><td class="kboard-list-uid">1</td>
    <td><div><a href="/?uid=1">Q&amp;A</a></div></td><td class="kboard-list-view">10</td></tr>
</table>
<div><a href="/?pageid=2">next</a></div>"""
