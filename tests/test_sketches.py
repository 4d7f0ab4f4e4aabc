"""Approximate summaries against exact ones, within the bounds they state."""

from pyspark.sql import functions as F

from accesslens.functions.text import request_path
from accesslens.functions.timeparse import event_time, local_date
from accesslens.operators import sketches as S
from accesslens.plans import inputs as I
from accesslens.sources import tables
from tests.conftest import scale_dir


def near(estimates, exact, error):
    assert set(estimates) == set(exact)
    close = [abs(estimates[k] - exact[k]) <= error * exact[k] for k in exact]
    assert sum(close) >= 0.95 * len(close)


def pairs(df, keys):
    return {tuple(r)[:keys]: tuple(r)[keys] for r in df.collect()}


def test_distinct_counts(spark):
    events = tables.access_events(spark, scale_dir("sf0.01"))
    clients = events.filter("geoip.ip IS NOT NULL").groupBy("geoip.country_code2").agg(F.count_distinct("geoip.ip"))
    near(pairs(S.approx_distinct_clients(events), 1), pairs(clients, 1), 0.05)
    agents = (events.filter("user_agent IS NOT NULL").groupBy(local_date(event_time("timestamp"))).agg(F.count_distinct("user_agent")))
    near(pairs(S.approx_distinct_agents_by_day(events), 1), pairs(agents, 1), 0.05)


def test_bytes_quantiles(spark):
    rows = [("200", str(i)) for i in range(1, 1001)] + [("404", "7"), ("404", None), ("304", "-")]
    found = S.approx_bytes_quantiles(spark.createDataFrame(rows, "response string, bytes string")).collect()
    assert {r.response: (r.p50, r.p90, r.p99) for r in found} == {"200": (500, 900, 990), "404": (7, 7, 7)}


def test_heavy_paths_have_exact_counts(spark):
    events = tables.access_events(spark, scale_dir("sf0.01"))
    counts = pairs(events.filter("request IS NOT NULL").groupBy(request_path("request")).count(), 1)
    total, found = sum(counts.values()), pairs(S.heavy_paths(events), 1)
    assert {k for k, n in counts.items() if n > 0.01 * total} <= set(found)
    assert found and all(counts[k] == n and n >= 0.005 * total for k, n in found.items())
    assert S.heavy_paths(events.limit(0)).collect() == []


def test_reader_sketches_merge(spark):
    hits = I.post_hits(spark, scale_dir("sf0.01")).select("uid", "postnum", "postname", "geoip").cache()
    exact = pairs(hits.groupBy("uid", "postnum", "postname").agg(F.count_distinct("geoip.ip")), 3)
    near(pairs(S.readers_estimated(S.reader_sketches(hits)), 3), exact, 0.05)
    halves = [S.reader_sketches(hits.filter(F.crc32("geoip.ip") % 3 != part)) for part in (0, 1)]
    near(pairs(S.readers_estimated(S.merged_sketches(halves[0].union(halves[1]))), 3), exact, 0.05)
    hits.unpersist()
