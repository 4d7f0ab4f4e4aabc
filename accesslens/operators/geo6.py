"""Locations of IPv6 clients from a table of ranges with any bounds.

A range of IPv6 addresses may span any number of blocks of any fixed size, so
it can't be listed block by block.  Instead each range is filed once, under the
longest prefix of whole bytes that its first and last address share.  An address
is looked up under its own prefixes of the lengths that the table has, at most
17, and the bounds decide.  Ranges never overlap, so at most 255 of them share
a prefix without sharing one byte more, and no key gets hot by its ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.ipv6 import MAPPED_PREFIX, ipv6_digits, mapped_digits
from accesslens.operators.geo import LOCATION_FIELDS, client_address, with_geo

LENGTHS = list(range(2, 33, 2))


def _shared_prefix(first: Column, last: Column) -> Column:
    """The number of leading digits, in whole bytes, that two addresses have in common."""
    return 2 * F.size(F.filter(F.lit(LENGTHS), lambda n: F.substring(first, F.lit(1), n) == F.substring(last, F.lit(1), n)))


def locations6(clients: DataFrame, ranges: DataFrame) -> DataFrame:
    """``clientip`` and location fields of each distinct IPv6 client in a range from ``first`` to ``last``.

    Bounds are written as 32 hexadecimal digits, as :func:`accesslens.functions.ipv6.ipv6_digits` gives them.
    An IPv4 address in IPv6 form lies only in ranges that begin with such an address.
    """
    filed = ranges.select("first", "last", *LOCATION_FIELDS, _shared_prefix(F.col("first"), F.col("last")).alias("length"))
    lengths = [r.length for r in filed.select("length").distinct().collect()]
    addresses = clients.filter(F.col("clientip").contains(":")).select("clientip").distinct()
    keyed = (addresses.withColumn("digits", ipv6_digits("clientip"))
             .withColumn("length", F.explode(F.lit(lengths).cast("array<int>"))))

    def prefix(c: str) -> Column:
        return F.substring(F.col(c), F.lit(1), F.col("length"))

    found = keyed.withColumn("prefix", prefix("digits")).join(filed.withColumn("prefix", prefix("first")), ["length", "prefix"])
    same_kind = F.col("first").startswith(MAPPED_PREFIX) == F.col("digits").startswith(MAPPED_PREFIX)
    inside = F.col("digits").between(F.col("first"), F.col("last"))
    return found.filter(inside & same_kind).select("clientip", *LOCATION_FIELDS)


def locate_clients(lines: DataFrame, ranges: DataFrame, ranges6: DataFrame) -> DataFrame:
    """``line_id``, ``clientip`` and ``geoip`` of each raw line, by IPv4 or IPv6 ranges.

    An IPv4 address in IPv6 form is located as the IPv4 address.  ``geoip.ip`` is the address as the log wrote it.
    """
    clients = lines.select("line_id", client_address().alias("clientip"))
    mapped = ranges.select(mapped_digits("ip_start").alias("first"), mapped_digits("ip_end").alias("last"), *LOCATION_FIELDS)
    found = locations6(clients, ranges6.unionByName(mapped)).withColumnRenamed("clientip", "known")
    # Other clients match nothing; keys of their own keep their lines from meeting in one task.
    key = F.when(F.col("clientip").contains(":"), F.col("clientip")).otherwise(F.concat(F.lit("-"), F.col("line_id").cast("string")))
    joined = with_geo(clients, ranges).withColumn("key", key).join(found, F.col("key") == F.col("known"), "left")
    six = F.struct(F.col("clientip").alias("ip"), *LOCATION_FIELDS)
    return joined.select("line_id", "clientip", F.coalesce("geoip", F.when(F.col("known").isNotNull(), six)).alias("geoip"))
