"""An event store without client addresses, fit to be given away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pseudonym(address: Column, secret: str) -> Column:
    """The name that stands for an address under ``secret``; NULL and empty text stay as they are.

    It is a keyed hash: without the secret nobody can find an address by trying all of them.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}\n"), address), 256)
    name = F.concat(F.lit("client-"), F.sha2(F.concat(F.lit(f"{secret}\n"), inner), 256))
    return F.when(address != "", name).otherwise(address)


def without_addresses(events: DataFrame, secret: str) -> DataFrame:
    """All events and columns, with pseudonyms in ``clientip``, in ``geoip.ip`` and at the start of ``message``."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    start = F.substring_index("message", " ", 1)
    rest = F.substring(F.col("message"), F.length(start) + 1, F.length("message"))
    return events.withColumns({
        "message": F.concat(pseudonym(start, secret), rest), "clientip": pseudonym(F.col("clientip"), secret),
        "geoip": F.col("geoip").withField("ip", pseudonym(F.col("geoip.ip"), secret))})
