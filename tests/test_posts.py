"""Post attribution and catalogue extraction."""

import html
import random
import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.operators import posts
from accesslens.operators.posts import extract_links, extract_posts, match_posts, uid_candidates
from tests.fixtures import LISTING_PAGE
from tests.test_plans import plan


def labelled(spark, requests):
    rows = [((f"10.0.0.{i}", "KR", "South Korea", 0.0, 0.0), "ua", "Other", r, "t", "User")
            for i, r in enumerate(requests)]
    return spark.createDataFrame(rows, "geoip struct<ip:string,country_code2:string,country_name:string,"
                                       "latitude:double,longitude:double>, user_agent string, os string, "
                                       "request string, timestamp string, traffic_class string")


def catalogue(spark, uids):
    return spark.createDataFrame([(u, f"n{u}", f"p{u}", "1") for u in uids],
                                 "uid string, postnum string, postname string, views string")


def pairs(df):
    return sorted((r.request, r.uid) for r in df.collect())


def test_substring_rule(spark):
    reqs = ["/?uid=123", "/?guid=7", "/?uid=0012", "/?uid=1&uid=1", "/x", None, "/?uid=uid=7"]
    got = pairs(match_posts(labelled(spark, reqs), catalogue(spark, ["1", "12", "123", "7", "document"])))
    assert got == [("/?guid=7", "7"), ("/?uid=1&uid=1", "1"), ("/?uid=123", "1"), ("/?uid=123", "12"),
                   ("/?uid=123", "123"), ("/?uid=uid=7", "7")]


def test_one_long_uid_adds_one_key_per_request(spark):
    long = "9" * 5000
    reqs = ["/?uid=" + long, "/?uid=12" + "x" * 6000]
    got = pairs(match_posts(labelled(spark, reqs), catalogue(spark, [long, "12", "9"])))
    assert got == sorted([(reqs[0], long), (reqs[0], "9"), (reqs[1], "12")])
    assert len(spark.range(1).select(uid_candidates(F.lit(reqs[0]), [1, 2, 5000])).first()[0]) == 3


def test_exact_rule(spark):
    reqs = ["/?uid=123", "/?guid=7", "/?a=1&uid=7&uid=7", "/uid=7", "/?uid=12x", "/?uid"]
    got = pairs(match_posts(labelled(spark, reqs), catalogue(spark, ["12", "123", "7"]), match="exact"))
    assert got == [("/?a=1&uid=7&uid=7", "7"), ("/?uid=123", "123")]


@pytest.mark.parametrize("small", [0, 100])
def test_the_hash_table_is_made_of_posts(spark, monkeypatch, small):
    monkeypatch.setattr(posts, "SMALL_CATALOGUE", small)
    matched = match_posts(labelled(spark, ["/b?uid=12", "/b?uid=12&a"]), catalogue(spark, ["1", "12", "7"]))
    assert "BuildRight" in plan(matched.groupBy("uid").count())
    assert pairs(matched) == [("/b?uid=12", "1"), ("/b?uid=12", "12"), ("/b?uid=12&a", "1"), ("/b?uid=12&a", "12")]


uid_text = st.text(alphabet="12uid=&?x%_", max_size=6)


@settings(max_examples=20, deadline=None)
@given(reqs=st.lists(st.text(alphabet="12uid=&?x%_/", max_size=18), min_size=1, max_size=12),
       uids=st.lists(uid_text, min_size=1, max_size=6, unique=True))
def test_equi_join_equals_substring_join(spark, reqs, uids):
    got = pairs(match_posts(labelled(spark, reqs), catalogue(spark, uids)))
    want = sorted((r, u) for r in reqs for u in uids if ("uid=" + u) in r)
    assert got == sorted(set(want))


def test_listing_page(spark):
    pages = spark.createDataFrame([(1, "u", LISTING_PAGE)], "page_id long, url string, html string")
    got = [(r.uid, r.postnum, r.postname, r.views) for r in extract_posts(pages).orderBy("position").collect()]
    assert got == [("12", "2", "Weekly news", "250"), (None, "1", "Q&A", "10")]


def test_link_uid_piece(spark):
    page = '<td><div><a href="/?pageid=1&amp;page_id=33&amp;mod=document&amp;uid=7">t</a></div></td>'
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    r = extract_links(pages).first()
    assert r.href == "/?pageid=1&page_id=33&mod=document&uid=7" and r.uid == "document"


def test_links_are_found_by_structure(spark):
    page = ("""<table><tr><td class='kboard-list-uid'>no</td></tr><tr><td class='x kboard-list-uid'>5<td>text"""
            """<div>New: <b>!</b><a data-href="/no" href="/?a&amp;b&amp;uid=5">One &hellip;</a> <a href="">Two &copy;</a></div></td>"""
            """<td><div><p><a href="/deep">not direct</a></p></div></td><td><div><a href="/open">never closed""")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None)], "page_id long, url string, html string")
    assert [(r.href, r.uid, r.postname) for r in extract_links(pages).orderBy("position").collect()] == [
        ("/?a&b&uid=5", "5", "One \u2026"), ("", None, "Two \u00a9")]
    assert [r.postnum for r in extract_posts(pages).orderBy("position").collect()] == ["5", None]


class _Reference(HTMLParser):
    """A plain DOM walk over the listing markup, for comparison."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack, self.links, self.num, self.view = [], [], [], []
        self.current = None

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        parent = self.stack[-1][0] if self.stack else None
        grand = self.stack[-2][0] if len(self.stack) > 1 else None
        cell = None
        if tag == "td":
            classes = (attrs.get("class") or "").split()
            cell = "num" if "kboard-list-uid" in classes else "view" if "kboard-list-view" in classes else None
            if cell:
                (self.num if cell == "num" else self.view).append([])
        if tag == "a" and parent == "div" and grand == "td":
            self.current = {"href": attrs.get("href"), "text": []}
        self.stack.append((tag, cell))

    def handle_endtag(self, tag):
        if tag == "a" and self.current is not None:
            self.links.append(self.current)
            self.current = None
        while self.stack:
            t, _ = self.stack.pop()
            if t == tag:
                break

    def handle_data(self, data):
        if self.current is not None:
            self.current["text"].append(data)
        for t, cell in reversed(self.stack):
            if cell:
                (self.num if cell == "num" else self.view)[-1].append(data)
                break


def reference_posts(page):
    p = _Reference()
    p.feed(page)
    out = []
    for i, link in enumerate(p.links):
        pieces = link["href"].split("&")
        uid = pieces[2].split("=")[1] if len(pieces) > 2 and "=" in pieces[2] else None
        num = "".join(p.num[i + 1]).strip() if i + 1 < len(p.num) else None
        view = "".join(p.view[i + 1]).strip() if i + 1 < len(p.view) else None
        out.append((i, uid, num, "".join(link["text"]).strip(), view))
    return out


def test_generated_pages_match_dom_walk(spark):
    rnd = random.Random(11)
    words = ["garden", "공지", "Q&A", "a < b", "notes", "  spaced  out ", "😀", "x&y"]
    pages = []
    for page_id in range(8):
        rows = ['<tr><td class="kboard-list-uid">번호</td><td>제목</td><td class="kboard-list-view">조회</td></tr>']
        for k in range(rnd.randint(0, 6)):
            title = html.escape(" ".join(rnd.sample(words, 2)))
            uid = rnd.randint(1, 999)
            rows.append(f'<tr><td class="kboard-list-uid">{k}</td><td><div><a href="/?pageid={page_id}&amp;'
                        f'page_id=33&amp;uid={uid}&amp;mod=document">{title} <b>b</b></a></div></td>'
                        f'<td class="kboard-list-view">{rnd.randint(0, 9999):,}</td></tr>')
        body = "<table>" + "\n".join(rows) + "</table>"
        pages.append((page_id, "u", body))
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted((r.page_id, r.position, r.uid, r.postnum, r.postname, r.views)
                 for r in extract_posts(df).collect())
    want = sorted((pid, *row) for pid, _, body in pages for row in reference_posts(body))
    want = [(w[0], w[1], w[2], w[3], re.sub(r"^\s+|\s+$", "", w[4]), w[5]) for w in want]
    assert got == want
