"""Plan shape: built-in expressions only, equi-joins where the naive form nests loops."""

import contextlib
import io

from accesslens.plans import jobs as J
from tests.conftest import scale_dir


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_post_join_is_an_equi_join(spark):
    text = plan(J.post_hits(spark, scale_dir("sf0.001")))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_geo_join_is_an_equi_join(spark):
    text = plan(J.geo_lookup(spark, scale_dir("sf0.001")))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_python_in_core_plans(spark):
    folder = scale_dir("sf0.001")
    for job in (J.top_attack_agents, J.top_posts, J.parse_access_log, J.geo_lookup, J.client_sessions,
                J.country_traffic, J.reading_flow, J.attack_blocklist):
        text = plan(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_listing_pages_take_one_python_step(spark):
    text = plan(J.extract_posts(spark, scale_dir("sf0.001")))
    assert text.count("EvalPython") == 1


def test_scan_is_pruned(spark):
    text = plan(J.country_traffic(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<geoip:struct<ip:string,country_code2:string,country_name:string>>" in text
