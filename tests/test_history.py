"""The event history: merges are idempotent, order does not matter, and other days stay untouched."""

import datetime as dt
import os

from accesslens.schemas import EVENTS
from accesslens.sources import history as H
from tests.oracle import spark_rows
from tests.test_plans import plan

FIRST, SECOND = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
EMPTY_LOCATION = (None, None, None, None, None)


def week(spark, rows):
    """Events from (doc_id, day of March or None, request, geoip, stored at, file); all made up for the test."""
    def event(doc_id, day, request, geoip, hour, file):
        values = dict.fromkeys(EVENTS.fieldNames())
        values |= {"doc_id": doc_id, "message": request or "", "request": request, "geoip": geoip, "tags": [], "log_file": file,
                   "timestamp": None if day is None else f"{day:02d}/Mar/2026:01:00:00 +0900",
                   "ingested_at": dt.datetime(2026, 3, 9, hour)}
        return tuple(values.values())
    return spark.createDataFrame([event(*r) for r in rows], EVENTS)


def weeks(spark):
    old = week(spark, [("a", 1, "/x", None, 5, "f"), ("b", 1, "/x", None, 4, "g"), ("c", None, "", None, 4, "f"),
                       ("d", 2, "/late", None, 4, "f")])
    new = week(spark, [("A", 1, "/x", None, 1, "f"), ("e", 2, "/late ", None, 1, "f"), ("f", 3, None, None, 1, "f"),
                       ("g", 3, None, EMPTY_LOCATION, 1, "f"), ("h", None, "", None, 1, "f"), ("h", None, "", None, 1, "f")])
    return old, new


EXPECTED = sorted([("b", FIRST, dt.date(2026, 3, 1), 3), ("c", FIRST, None, 3), ("d", FIRST, dt.date(2026, 3, 2), 1),
                   ("e", SECOND, dt.date(2026, 3, 2), 1), ("f", SECOND, dt.date(2026, 3, 3), 1),
                   ("g", SECOND, dt.date(2026, 3, 3), 1)], key=str)


def rows(history):
    return sorted(spark_rows(history.select("doc_id", "run_date", "event_day", "copies")), key=str)


def test_merging_again_or_in_another_order_changes_nothing(spark, scratch_dir):
    old, new = weeks(spark)
    for name, order in (("ab", [(old, FIRST), (new, SECOND)]), ("ba", [(new, SECOND), (old, FIRST)])):
        target = os.path.join(scratch_dir, name)
        for turn, (events, date) in enumerate(order * 2):
            history = H.merge_week(events, target, date, os.path.join(scratch_dir, f"{name}-{turn}"))
            if turn:
                assert rows(history) == EXPECTED, (name, turn)
    whole = history.filter("doc_id = 'd'").first()
    assert whole.request == "/late" and whole.log_file == "f" and whole.tags == []


def test_other_days_are_not_rewritten(spark, scratch_dir):
    old, new = weeks(spark)
    target = os.path.join(scratch_dir, "history")
    H.merge_week(old.filter("doc_id <> 'c'"), target, FIRST, os.path.join(scratch_dir, "1"))
    before = set(os.listdir(os.path.join(target, "event_day=2026-03-02")))
    H.merge_week(new.filter("doc_id = 'A'"), target, SECOND, os.path.join(scratch_dir, "2"))
    assert set(os.listdir(os.path.join(target, "event_day=2026-03-02"))) == before


def test_whole_rows_are_shuffled_once_and_stored_without_their_digest(spark, scratch_dir):
    old, new = weeks(spark)
    target = os.path.join(scratch_dir, "history")
    H.merge_week(old, target, FIRST, os.path.join(scratch_dir, "1"))
    before = spark.read.schema(H.HISTORY).parquet(target)
    assert plan(H.merged(before, new, SECOND)).count("Exchange") == 1
    H.merge_week(new, target, SECOND, os.path.join(scratch_dir, "2"))
    assert set(spark.read.parquet(target).columns) == set(EVENTS.fieldNames()) | {"run_date", "seen", "event_day"}
    assert os.listdir(os.path.join(scratch_dir, "2")) == ["days"]


def test_merged_rows_are_stored_as_they_were_grouped(spark, scratch_dir):
    """Dealing them out by day before they are stored would shuffle every row a second time."""
    old, _ = weeks(spark)
    H.merge_week(old, os.path.join(scratch_dir, "history"), FIRST, os.path.join(scratch_dir, "1"))
    stored = os.listdir(os.path.join(scratch_dir, "1", "days"))
    assert stored and not [name for name in stored if name.startswith("event_day=")]


def test_the_copy_to_keep_is_chosen_by_time_of_storage_then_id_then_file(spark, scratch_dir):
    copies = week(spark, [("a", 1, "/x", None, 5, "a"), ("c", 1, "/x", None, 4, "a"), ("b", 1, "/x", None, 4, "z"),
                          ("b", 1, "/x", None, 4, "y"), ("b", 1, "/x", None, 4, "y"),
                          ("z", None, None, None, 4, "f"), (None, None, None, None, 4, "g")])
    history = H.merge_week(copies, os.path.join(scratch_dir, "history"), FIRST, os.path.join(scratch_dir, "1"))
    kept = spark_rows(history.select("doc_id", "log_file", "copies"))
    assert sorted(kept, key=str) == [("b", "y", 5), (None, "g", 2)]


def test_an_empty_week(spark, scratch_dir):
    old, _ = weeks(spark)
    target = os.path.join(scratch_dir, "history")
    assert rows(H.merge_week(old.limit(0), target, FIRST, os.path.join(scratch_dir, "1"))) == []
    assert len(rows(H.merge_week(old, target, FIRST, os.path.join(scratch_dir, "2")))) == 3
    assert len(rows(H.merge_week(old.limit(0), target, SECOND, os.path.join(scratch_dir, "3")))) == 3
