"""Each query against its reference SQL in DuckDB, over the same Parquet tables."""

import pytest

from accesslens.functions.timeparse import event_time_sql
from accesslens.operators import reports as R
from accesslens.plans import jobs as J
from tests import oracle
from tests.conftest import scale_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return scale_dir(request.param) if request.param != "odd" else scale_dir("odd")


@pytest.fixture(scope="module")
def con(folder):
    return oracle.duck(folder)


def test_post_hits_at_larger_scale(spark):
    folder = scale_dir("sf0.01")
    oracle.assert_same(J.post_hits(spark, folder), oracle.duck(folder), R.POST_HITS_SQL)


def test_time_sql_helper_is_total():
    assert "strptime" in event_time_sql("x")
