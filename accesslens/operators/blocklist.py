"""A web server's blocklist from the harmful bots in the logs, in as few address blocks as possible.

IPv4 addresses are covered exactly by CIDR blocks.  A block belongs to the
smallest such cover when all its addresses are listed and its parent's are not.
Blocks are found in two steps of 16 bits: first among the addresses of each /16,
then among the /16 blocks that are listed as a whole.  So no task ever orders
more than 65,536 rows, whatever the number of attackers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.ipv4 import ipv4_number, ipv4_text
from accesslens.operators.classify import Rule, any_rule

STEP_BITS = 16


def hostile_clients(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """Client addresses whose agent is a known harmful bot, with the number of documents from each.

    Signatures on the request text don't count: ordinary browsers ask for such paths, too.
    """
    agents = [r for r in rules if r.field == "user_agent"]
    return (events.filter(F.col("clientip").isNotNull() & any_rule(agents, "Hack"))
            .groupBy("clientip").agg(F.count(F.lit(1)).alias("hits")))


def _shifted(name: str, value: Column, bits: Column | int) -> Column:
    return F.call_function(name, value, bits if isinstance(bits, Column) else F.lit(bits))


def _merge_neighbours(blocks: DataFrame, bits: int) -> DataFrame:
    """Join aligned blocks of ``2**bits`` addresses into larger ones, up to ``2**(bits + 16)``."""
    at = _shifted("shiftright", F.col("number"), bits)
    group = _shifted("shiftright", F.col("at"), STEP_BITS)
    placed = blocks.withColumn("at", at).withColumn("group", group)
    # Neighbours without a gap share the difference of number and rank.
    runs = placed.withColumn("run", F.col("at") - F.row_number().over(Window.partitionBy("group").orderBy("at")))
    run = Window.partitionBy("group", "run")
    whole = runs.withColumn("first", F.min("at").over(run)).withColumn("last", F.max("at").over(run))

    def fits(k: Column) -> Column:
        start = _shifted("shiftleft", _shifted("shiftright", F.col("at"), k), k)
        return (start >= F.col("first")) & (start + _shifted("shiftleft", F.lit(1).cast("long"), k) - 1 <= F.col("last"))

    size = F.size(F.filter(F.lit(list(range(1, STEP_BITS + 1))), fits)) + bits
    start = _shifted("shiftleft", _shifted("shiftright", F.col("number"), F.col("bits")), F.col("bits"))
    return (whole.withColumn("bits", size).groupBy(start.alias("number"), "bits")
            .agg(F.sum("addresses").alias("addresses"), F.sum("hits").alias("hits")))


def address_cover(addresses: DataFrame) -> DataFrame:
    """The fewest CIDR blocks that hold exactly the given IPv4 numbers.

    Takes distinct ``number`` with ``hits``; gives ``number``, the block's lowest
    address, ``bits``, the logarithm of its size, ``addresses`` and ``hits``.
    """
    small = _merge_neighbours(addresses.withColumn("addresses", F.lit(1).cast("long")), 0)
    full = F.col("bits") == STEP_BITS
    return small.filter(~full).unionByName(_merge_neighbours(small.filter(full).drop("bits"), STEP_BITS))


def attack_blocklist(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per block; IPv6 clients and host names are blocks of their own."""
    clients = hostile_clients(events, rules).withColumn("number", ipv4_number("clientip"))
    numbers = clients.filter("number IS NOT NULL").groupBy("number").agg(F.sum("hits").alias("hits"))
    blocks = address_cover(numbers).select(
        F.concat(ipv4_text("number"), F.lit("/"), (32 - F.col("bits")).cast("string")).alias("block"), "addresses", "hits")
    others = clients.filter("number IS NULL").select(F.col("clientip").alias("block"), F.lit(1).cast("long"), "hits")
    return blocks.union(others)


# Reference SQL (DuckDB): for every address the largest of its 33 blocks that is listed as a whole.
ATTACK_BLOCKLIST_SQL = """
WITH hostile AS (
  SELECT clientip, count(*) AS hits FROM access_events e
  WHERE clientip IS NOT NULL AND EXISTS (
    SELECT 1 FROM traffic_rules r WHERE r.traffic_class = 'Hack' AND r.field = 'user_agent'
       AND CASE WHEN r.mode = 'contains' THEN contains(e.user_agent, r.pattern) ELSE starts_with(e.user_agent, r.pattern) END)
  GROUP BY 1),
parts AS (
  SELECT clientip, hits, CASE WHEN regexp_full_match(clientip, '[0-9]{1,3}(\\.[0-9]{1,3}){3}')
                              THEN list_transform(string_split(clientip, '.'), lambda x: x::BIGINT) END AS o FROM hostile),
numbered AS (
  SELECT clientip, hits, CASE WHEN list_max(o) <= 255 THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS n FROM parts),
addresses AS (SELECT n, sum(hits) AS hits FROM numbered WHERE n IS NOT NULL GROUP BY 1),
blocks AS (
  SELECT k, n >> k AS prefix, count(*) AS addresses, sum(hits) AS hits FROM addresses, range(33) t(k)
  GROUP BY 1, 2 HAVING count(*) = 1::BIGINT << k),
largest AS (
  SELECT * FROM blocks b WHERE NOT EXISTS (SELECT 1 FROM blocks p WHERE p.k = b.k + 1 AND p.prefix = b.prefix >> 1))
SELECT format('{}.{}.{}.{}/{}', (prefix << k) >> 24, ((prefix << k) >> 16) & 255, ((prefix << k) >> 8) & 255,
              (prefix << k) & 255, 32 - k) AS block, addresses, CAST(hits AS BIGINT) AS hits FROM largest
UNION ALL SELECT clientip, 1, hits FROM numbered WHERE n IS NULL
"""
