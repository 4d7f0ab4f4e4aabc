"""The address cover against merging sibling blocks one by one."""

import random

from accesslens.operators.blocklist import address_cover, attack_blocklist
from accesslens.operators.classify import Rule


def plain_cover(addresses: dict[int, int]) -> set[tuple]:
    blocks = {(n, 0): (1, hits) for n, hits in addresses.items()}
    for bits in range(32):
        for start, size in [b for b in blocks if b[1] == bits]:
            other = (start ^ 1 << bits, bits)
            if (start, size) in blocks and other in blocks:
                (a, x), (b, y) = blocks.pop((start, size)), blocks.pop(other)
                blocks[min(start, other[0]), bits + 1] = (a + b, x + y)
    return {(start, bits, *sums) for (start, bits), sums in blocks.items()}


def cover(spark, addresses):
    rows = spark.createDataFrame(list(addresses.items()), "number long, hits long")
    return {(r.number, r.bits, r.addresses, r.hits) for r in address_cover(rows).collect()}


def test_cover_of_random_addresses(spark):
    rng = random.Random(5)
    addresses = {}
    for _ in range(60):
        start, length = rng.randrange(1 << 32), rng.choice([1, 2, 3, 8, 100, 700])
        addresses |= {min(n, (1 << 32) - 1): rng.randint(1, 9) for n in range(start, start + length)}
    addresses |= dict.fromkeys(range(5 << 16, (5 << 16) + 300), 1) | dict.fromkeys(range((5 << 16) - 77, 5 << 16), 2)
    assert cover(spark, addresses) == plain_cover(addresses)


def test_whole_blocks_merge_beyond_sixteen_bits(spark):
    addresses = spark.range(3 << 16, 8 << 16).selectExpr("id AS number", "1L AS hits")
    found = {(r.number >> 16, r.bits, r.addresses) for r in address_cover(addresses).collect()}
    assert found == {(3, 16, 1 << 16), (4, 18, 1 << 18)}


def test_only_agents_count_and_other_addresses_stay_as_they_are(spark):
    # Made-up clients: a bad bot, a browser that asks for an attacked path, no agent at all.
    rows = [("10.0.0.0", "bad/1", "/"), ("10.0.0.1", "bad/1", "/"), ("10.0.0.1", "bad/2", None), ("010.0.0.1", "bad/1", "/"),
            ("10.0.0.2", "browser", "/wp-login"), ("10.0.0.3", None, "/wp-login"), ("2001:db8::1", "bad/1", "/"),
            ("host.example", "bad/1", "/"), (None, "bad/1", "/"), ("300.0.0.1", "bad/1", "/")]
    events = spark.createDataFrame(rows, "clientip string, user_agent string, request string")
    rules = [Rule(1, "Hack", "user_agent", "prefix", "bad"), Rule(2, "Hack", "request", "contains", "wp-")]
    assert {tuple(r) for r in attack_blocklist(events, rules).collect()} == {
        ("10.0.0.0/31", 2, 4), ("2001:db8::1", 1, 1), ("host.example", 1, 1), ("300.0.0.1", 1, 1)}
