"""Injection attempts against a plain decoder, and event copies without addresses."""

import re

from pyspark.sql import functions as F

from accesslens.operators import intrusion as IN
from accesslens.operators import pseudonyms as PS
from accesslens.plans import jobs as J
from accesslens.plans import weekly as W
from accesslens.sources import tables
from tests.conftest import scale_dir
from tests.oracle import spark_rows


def plain(request: str) -> str:
    data = request.encode()
    while re.search(rb"%[0-9A-Fa-f]{2}", data):
        data = re.sub(rb"%([0-9A-Fa-f]{2})", lambda m: bytes([int(m[1], 16)]), data)
    return re.sub(r"[ \t\r\n]+", " ", data.decode("latin-1").replace("+", " ")).translate(
        {c: c + 32 for c in range(65, 91)})


def kinds(request: str) -> set:
    text = plain(request)
    tests = {"sql": "union select" in text or any(f"'{gap}{word} " in text for gap in ("", " ") for word in ("or", "and")),
             "path": "../" in text, "script": "<script" in text}
    return {kind for kind, found in tests.items() if found}


def test_attempts_are_found_however_encoded(spark):
    # Requests made up for the test.
    requests = ["/a?q=1' OR 1=1", "/a?q=1%27+or+1", "/a?q=1%2527%2520AND%25201", "/%2e%2e%2fetc", "/%%32e./x", "/a?q=UNION%0a%20select",
                "/%25252525252e./x", "/<ScRiPt>", "/%3cscript", "/%C3%27or 1", "/100%", "/a%zz../", "/a?q='%2Bor%2B1", "/plain", "",
                "/union  selec", "/é%E9' or x", "/%2525" * 300 + "2e./", "/%" + "25" * 3000 + "2e./"]
    rows = [(f"c{i}", r, "200" if i % 2 else "404", None) for i, r in enumerate(requests)] + [(None, "../", "200", None), ("n", None, "200", None)]
    found = IN.injection_attempts(spark.createDataFrame(rows, "clientip string, request string, response string, timestamp string"))
    assert {(r.clientip, r.kind, r.attempts, r.answered) for r in found.collect()} == {
        (f"c{i}", kind, 1, i % 2) for i, r in enumerate(requests) for kind in kinds(r)}


def test_attempts_in_stored_events(spark):
    folder = scale_dir("odd")
    expected = {}
    for r in tables.access_events(spark, folder).filter("clientip IS NOT NULL AND request IS NOT NULL").collect():
        for kind in kinds(r.request):
            expected[r.clientip, kind] = expected.get((r.clientip, kind), 0) + 1
    assert {(r.clientip, r.kind): r.attempts for r in J.injection_attempts(spark, folder).collect()} == expected


def test_copy_without_addresses_gives_the_same_reports(spark, scratch_dir):
    folder = scale_dir("odd")
    events, posts = tables.access_events(spark, folder), tables.board_posts(spark, folder)
    copy = PS.without_addresses(events, "made up for the test")
    assert copy.columns == events.columns and copy.count() == events.count()
    both = events.select("doc_id", "clientip", F.col("geoip.ip").alias("ip")).distinct().join(
        copy.select("doc_id", F.col("clientip").alias("c"), F.col("geoip.ip").alias("i"), "message"), "doc_id")
    names = {}
    for r in both.collect():
        for address, name in ((r.clientip, r.c), (r.ip, r.i)):
            assert names.setdefault(address, name) == name and (not address or address not in (r.message or "").split(" ")[0])
    assert len(set(names.values())) == len(names)
    rules = J.I.rules(spark, folder)
    for version in (W.analysis_v3, lambda *a: W.analysis_v2(*a)[0]):
        reports = [version(e, posts, rules, f"{scratch_dir}/{version.__name__}-{i}") for i, e in enumerate((events, copy))]
        for name in reports[0]:
            assert spark_rows(reports[0][name]) == spark_rows(reports[1][name])
