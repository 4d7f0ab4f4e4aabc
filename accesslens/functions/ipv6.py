"""IPv6 text to its 128-bit number, written as 32 hexadecimal digits.

Digits of equal length compare like the numbers they write, and a prefix of
whole bytes is a prefix of the text; Spark has no 128-bit integer.
"""

from __future__ import annotations

import re
from ipaddress import IPv6Address

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions.columns import col

#: The 96 bits before the IPv4 address in an address of the form '::ffff:a.b.c.d'.
MAPPED_PREFIX = "0" * 20 + "ffff"
_OCTET_ZEROS = re.compile(r"(?<=[:.])0{1,2}(?=[0-9]{1,2}(\.|$))")


def address_digits(text: str | None) -> str | None:
    """The digits of an address in any valid form; None for any other text."""
    if text is None or "%" in text:
        return None
    try:
        return IPv6Address(_OCTET_ZEROS.sub("", text) if "." in text else text).packed.hex()
    except ValueError:
        return None


def ipv6_digits(ip: str | Column) -> Column:
    """:func:`address_digits` of a column.

    It runs in Python workers, so apply it to distinct addresses; as it counts as
    nondeterministic, Spark leaves it there instead of moving it ahead of the grouping.
    """
    def digits(addresses: pd.Series) -> pd.Series:
        return addresses.map(address_digits)

    return F.pandas_udf(digits, "string").asNondeterministic()(col(ip))


def mapped_digits(number: str | Column) -> Column:
    """The IPv6 form of a 32-bit IPv4 number."""
    return F.concat(F.lit(MAPPED_PREFIX), F.lpad(F.lower(F.hex(col(number))), 8, "0"))
