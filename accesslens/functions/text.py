"""Request paths, query parameters and referrer hosts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions.columns import col


def ascii_lower(text: str | Column) -> Column:
    """A to Z in lower case; all other characters as they are."""
    return F.translate(col(text), ascii_uppercase, ascii_lowercase)


def request_path(request: str | Column) -> Column:
    """The request up to, not including, its first '?', or all of it."""
    return F.substring_index(col(request), "?", 1)


def unquote(text: str | Column) -> Column:
    """Remove one surrounding double quote at each end, as the log wrote it."""
    return F.regexp_replace(col(text), r'^"|"$', "")


def referrer_host(referrer: str | Column) -> Column:
    """Lower-cased host after the first '://', up to '/', '?', '#' or ':'.

    NULL when the unquoted referrer has no '://'.
    """
    r = unquote(referrer)
    host = F.regexp_extract(r, r"://([^/?#:]*)", 1)
    return F.when(r.contains("://"), F.lower(host))


def query_params(request: str | Column) -> Column:
    """Array of (name, value) structs of the query string, neither decoded.

    The query string is everything after the first '?'; pieces are split on
    '&' and a piece's name ends at its first '='.  Pieces without '=' have a
    NULL value.  No '?' gives an empty array.
    """
    r = col(request)
    query = F.when(r.contains("?"), F.substring(r, F.instr(r, "?") + 1, 1 << 30))
    pieces = F.split(query, "&")
    return F.coalesce(F.transform(pieces, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("name"),
        F.when(p.contains("="), F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("value"),
    )), F.array().cast("array<struct<name:string,value:string>>"))
