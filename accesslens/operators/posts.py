"""Board posts: catalogue extraction from listing pages and post attribution.

Attribution joins labelled requests to the posts they read.  The original
rule is a substring test with no boundary: a request reads post ``u`` when
it contains ``uid=<u>`` anywhere ('uid=123' reads posts 1, 12 and 123;
'guid=7' reads 7).  Run as written that is a nested-loop join of every
request with every post.  Here it is an exact equi-join instead: for every
occurrence of ``uid=`` the text that follows is cut to its prefixes of the
lengths that catalogue uids have, and a post matches exactly when its uid is
one of those prefixes.  Each request expands to (occurrences x uid lengths)
candidate keys, de-duplicated before the join, and the join is a hash join on
the uid string.  Its hash table is always made of posts, never of requests: a
report that needs few columns of the requests makes them look small, however
many there are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.html import ListingPage
from accesslens.functions.text import query_params

POST_KEYS = ["uid", "postnum", "postname"]
HOME_AREA, FOREIGN_AREA = "KOREA", "OTHER"
#: Catalogues of up to this many rows are sent to every task; larger ones are dealt out by uid.
SMALL_CATALOGUE = 100_000


def distinct_posts(posts: DataFrame) -> DataFrame:
    """The catalogue without repeats; rows differing only in ``views`` merge."""
    return posts.select(*POST_KEYS).distinct()


def uid_lengths(posts: DataFrame) -> list[int]:
    """The lengths that catalogue uids have, ascending: a few numbers, however many posts there are."""
    return sorted(posts.agg(F.collect_set(F.length("uid"))).first()[0])


def uid_candidates(request: Column, lengths: list[int]) -> Column:
    """The prefixes of the given lengths of the text after each 'uid=' in ``request``.

    The lookahead keeps each match to the four characters of 'uid=', so
    overlapping and repeated occurrences are all found.
    """
    following = F.regexp_extract_all(request, F.lit(f"(?s)uid=(?=(.{{0,{max(lengths, default=0)}}}))"), 1)
    every = F.lit(lengths).cast("array<int>")
    prefixes = F.transform(following, lambda s: F.transform(
        F.filter(every, lambda n: n <= F.length(s)), lambda n: F.substring(s, 1, n)))
    return F.array_distinct(F.flatten(prefixes))


def exact_uid_values(request: Column) -> Column:
    """Values of query parameters named exactly 'uid', without repeats."""
    params = query_params(request)
    return F.array_distinct(F.transform(
        F.filter(params, lambda p: (p["name"] == F.lit("uid")) & p["value"].isNotNull()),
        lambda p: p["value"]))


def match_posts(labelled: DataFrame, posts: DataFrame, match: str = "substring") -> DataFrame:
    """One row per labelled request and distinct post it reads.

    ``match='substring'`` keeps the original boundary-free rule;
    ``match='exact'`` requires a query parameter ``uid`` whose whole value
    equals the post's uid.
    """
    catalogue = distinct_posts(posts).hint("broadcast" if posts.count() <= SMALL_CATALOGUE else "shuffle_hash")
    if match == "substring":
        keys = uid_candidates(F.col("request"), uid_lengths(posts))
    elif match == "exact":
        keys = exact_uid_values(F.col("request"))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    expanded = labelled.withColumn("_uid_key", F.explode(keys))
    joined = expanded.join(catalogue, expanded["_uid_key"] == catalogue["uid"], "inner")
    return joined.drop("_uid_key")


def with_area(df: DataFrame, home: str = "KR") -> DataFrame:
    """Tag home-country and foreign rows; rows without a country are dropped."""
    code = F.col("geoip.country_code2")
    return (df.filter(code.isNotNull())
            .withColumn("area", F.when(code == F.lit(home), F.lit(HOME_AREA))
                        .otherwise(F.lit(FOREIGN_AREA))))


def post_hits(labelled: DataFrame, posts: DataFrame, match: str = "substring") -> DataFrame:
    """Requests joined to the posts they read, with their area.

    The country filter runs before the join so the expansion never sees
    requests that cannot reach the result.
    """
    with_country = labelled.filter(F.col("geoip.country_code2").isNotNull())
    return with_area(match_posts(with_country, posts, match))


# ---------------------------------------------------------------- catalogue

NUMBER_CELL, VIEW_CELL = "kboard-list-uid", "kboard-list-view"


def link_uid(href: Column) -> Column:
    """Text after the first '=' of the href's third '&'-piece, up to any next '='."""
    piece = F.get(F.split(href, "&"), 2)
    return F.when(piece.contains("="), F.get(F.split(piece, "="), 1))


LISTED = "array<struct<href:string,postname:string,postnum:string,views:string>>"


def _listed(pages: pd.Series) -> pd.Series:
    """Title links of each page, in order, with the number and view cells of their rows."""
    def rows(html: str | None) -> list[dict]:
        page = ListingPage(html or "", (NUMBER_CELL, VIEW_CELL))
        numbers, views = ([*page.cells[c][1:], *[None] * len(page.links)] for c in (NUMBER_CELL, VIEW_CELL))
        return [{"href": href, "postname": text, "postnum": number, "views": seen}
                for (href, text), number, seen in zip(page.links, numbers, views)]
    return pages.map(rows)


def _page_links(pages: DataFrame) -> DataFrame:
    links = pages.select("page_id", F.posexplode(F.pandas_udf(_listed, LISTED)("html")).alias("position", "link"))
    return links.select("page_id", F.col("position").cast("int").alias("position"), "link.*",
                        link_uid(F.col("link.href")).alias("uid"))


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per title link per page: page_id, position, href, uid, link text."""
    return _page_links(pages).select("page_id", "position", "href", "uid", "postname")


def extract_posts(pages: DataFrame) -> DataFrame:
    """Catalogue rows: link i pairs with number cell i+1 and view cell i+1.

    The first cell of each kind is the header.  A missing paired cell gives
    NULL for that field instead of failing the page.
    """
    return _page_links(pages).select("page_id", "position", "uid", "postnum", "postname", "views")


def catalogue_conflicts(posts: DataFrame) -> DataFrame:
    """uids that appear with more than one (postnum, postname) pair."""
    return (posts.groupBy("uid")
            .agg(F.count_distinct(F.struct("postnum", "postname")).alias("variants"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.col("variants") > 1))


def unread_posts(posts: DataFrame, matched: DataFrame) -> DataFrame:
    """Distinct catalogue posts that no matched request touched."""
    read = matched.select(*POST_KEYS).distinct()
    catalogue = distinct_posts(posts)
    cond = [catalogue[k].eqNullSafe(read[k]) for k in POST_KEYS]
    return catalogue.join(read, cond, "left_anti")


def crawl_coverage(posts: DataFrame, matched: DataFrame) -> DataFrame:
    """Share of distinct posts reached by at least one Search request."""
    catalogue = distinct_posts(posts)
    crawled = (matched.filter(F.col("traffic_class") == F.lit("Search"))
               .select(*POST_KEYS).distinct().withColumn("_crawled", F.lit(True)))
    cond = [catalogue[k].eqNullSafe(crawled[k]) for k in POST_KEYS]
    joined = catalogue.join(crawled, cond, "left")
    totals = joined.agg(F.count(F.lit(1)).alias("posts"),
                        F.count_if(F.col("_crawled")).alias("crawled"))
    return totals.select(
        "posts", "crawled",
        F.when(F.col("posts") > 0, F.col("crawled") / F.col("posts")).alias("share"))


def post_views_vs_hits(posts: DataFrame, hits: DataFrame) -> DataFrame:
    """Shown view counter (largest, commas removed) against measured post hits."""
    digits = F.regexp_replace("views", ",", "")
    shown = (posts.groupBy(*POST_KEYS)
             .agg(F.max(F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("long"))).alias("shown_views")))
    measured = hits.groupBy(*POST_KEYS).agg(F.count(F.lit(1)).alias("_hits"))
    cond = [shown[k].eqNullSafe(measured[k]) for k in POST_KEYS]
    joined = shown.join(measured, cond, "left")
    return joined.select(*[shown[k] for k in POST_KEYS], "shown_views",
                         F.coalesce(F.col("_hits"), F.lit(0)).cast("long").alias("hits"))


# Reference SQL (DuckDB): the substring join as written, with LIKE-free
# position tests so '%' or '_' in a uid stay literal.
MATCH_POSTS_SQL_TEMPLATE = """
SELECT c.*, p.uid, p.postnum, p.postname
FROM ({classified}) c
JOIN (SELECT DISTINCT uid, postnum, postname FROM board_posts) p
  ON contains(c.request, 'uid=' || p.uid)
"""

MATCH_POSTS_EXACT_SQL_TEMPLATE = """
SELECT c.*, p.uid, p.postnum, p.postname
FROM ({classified}) c
JOIN (SELECT DISTINCT uid, postnum, postname FROM board_posts) p
  ON position('?' IN c.request) > 0
 AND list_contains(
       list_transform(
         list_filter(string_split(substr(c.request, position('?' IN c.request) + 1), '&'),
                     lambda x: position('=' IN x) > 0 AND split_part(x, '=', 1) = 'uid'),
         lambda x: substr(x, position('=' IN x) + 1)),
       p.uid)
"""
