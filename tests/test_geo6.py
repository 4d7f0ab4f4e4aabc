"""IPv6 text and locations, against Python's own reading of addresses."""

import random
from ipaddress import IPv6Address, ip_address

from accesslens.functions.ipv6 import address_digits
from accesslens.operators.geo6 import locate_clients
from tests.fixtures import GEO_RANGES, geo_ranges

PLACE = "first string, last string, country_code2 string, country_name string, latitude double, longitude double"


def test_forms_of_an_address():
    same = ["2001:db8::a1", "2001:DB8::A1", "2001:0db8:0:0:0:0:0:00a1", "2001:db8:0::0:a1", "2001:db8::0.0.0.161", "2001:db8::000.0.0.161"]
    assert {address_digits(t) for t in same} == {"20010db80000000000000000000000a1"}
    bad = [None, "", "host", "1.2.3.4", "1::2::3", "1:2:3", "12345::", "::g", "fe80::1%eth0", "::1.2.3.400", "1:2:3:4:5:6:7:8:9"]
    assert {address_digits(t) for t in bad} == {None}


def ranges6(rng):
    """Ranges of very different sizes that do not overlap, cut at random points."""
    points = set()
    while len(points) < 400:
        near = rng.choice([0, 0x20010DB8 << 96, *points])
        points.add((near + rng.getrandbits(rng.randint(1, 127))) % (1 << 128))
    cuts = sorted(points)
    return [(a, b - 1, f"C{i}") for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if i % 3]


def test_ranges_with_any_bounds(spark):
    rng = random.Random(6)
    ranges = ranges6(rng)
    numbers = [n for a, b, _ in ranges for n in (a, b, (a + b) // 2, max(a - 1, 0))]
    texts = [rng.choice([str, lambda a: a.exploded.upper()])(IPv6Address(n)) for n in numbers]
    texts += ["::ffff:192.0.2.7", "::FFFF:c000:207", "192.0.2.7", "9.9.9.9", "host", "1::2::3", "203.0.113.200"]
    lines = spark.createDataFrame([(i, t + " - -") for i, t in enumerate(texts)] + [(-1, ""), (-2, texts[0])], "line_id long, message string")
    table = spark.createDataFrame([(f"{a:032x}", f"{b:032x}", c, None, None, None) for a, b, c in ranges], PLACE)

    def code(text):
        try:
            address = ip_address(text)
        except ValueError:
            return None
        four = getattr(address, "ipv4_mapped", address)
        known = ranges if four is None else [r[:3] for r in GEO_RANGES]
        number = int(four or address)
        return next((("in", c) for a, b, c in known if a <= number <= b), None)

    found = {r.line_id: r for r in locate_clients(lines, geo_ranges(spark), table).collect()}
    assert len(found) == len(texts) + 2 and found[-1].clientip is None and found[-2].clientip == texts[0]
    for i, text in enumerate(texts):
        geo = found[i].geoip
        assert (geo and ("in", geo.country_code2)) == code(text), text
        assert geo is None or geo.ip == text


def test_no_ranges(spark):
    lines = spark.createDataFrame([(1, "::1 - -")], "line_id long, message string")
    assert locate_clients(lines, geo_ranges(spark), spark.createDataFrame([], PLACE)).first().geoip is None
