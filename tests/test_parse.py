import datetime as dt
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.functions.timeparse import event_time


def test_event_time_forms(spark):
    df = spark.createDataFrame([("07/Jan/2019:00:30:00 +0900",), ("07/Jan/2019:00:30:00 -0130",),
                                ("1546788600",), ("31/Feb/2019:00:00:00 +0000",), ("bad",), (None,),
                                ("07/Jan/2019:00:30:00 +09:00",)], "t string")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    assert got == [dt.datetime(2019, 1, 6, 15, 30), dt.datetime(2019, 1, 7, 2, 0),
                   dt.datetime(2019, 1, 6, 15, 30), None, None, None, None]


safe_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters='"\\\n\r'),
                    max_size=40)
token = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=126, blacklist_characters='"\\[]'),
                min_size=1, max_size=12)


def test_epoch_text_is_judged_by_its_value(spark):
    rows = [("0000001546788600",), ("1546788600",), ("253402300799",), ("253402300800",), ("9" * 30,), ("-5",)]
    times = spark.createDataFrame(rows, "t string").select(event_time("t").cast("long")).collect()
    assert [r[0] for r in times] == [1546788600, 1546788600, 253402300799, None, None, None]
