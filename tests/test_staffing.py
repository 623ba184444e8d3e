"""Calls at once and occupied time, across midnight and clock changes; versions of a value; change feeds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmend.functions.times import parse_utc, utc_wall_clock
from starmend.operators.feeds import changed_keys, table_changes
from starmend.operators.history import value_history
from starmend.operators.intervals import occupied_time, peak_concurrency
from starmend.schema import CONTACT_CENTERS


def spans(spark, rows):
    frame = spark.createDataFrame(rows, "k string, s string, e string")
    return frame.select("k", parse_utc("s").alias("s"), parse_utc("e").alias("e"))


def peaks(spark, rows):
    found = peak_concurrency(spans(spark, rows), "k", "s", "e").withColumn("at", utc_wall_clock("peak_start").cast("string"))
    return {(r["k"], str(r["day"])): (r["peak"], r["at"]) for r in found.collect()}


def times(spark, rows):
    found = occupied_time(spans(spark, rows), "k", "s", "e").collect()
    return {(r["k"], str(r["day"])): tuple(r)[2:] for r in found}


def test_peaks_by_hand(spark):
    assert peaks(
        spark,
        [
            # One call ends as the next begins; a repeated row counts twice.
            ("A", "2026-01-10T15:00:00Z", "2026-01-10T15:10:00Z"),
            ("A", "2026-01-10T15:10:00Z", "2026-01-10T15:20:00Z"),
            ("B", "2026-01-10T15:00:00Z", "2026-01-10T15:10:00Z"),
            ("B", "2026-01-10T15:05:00Z", "2026-01-10T15:20:00Z"),
            ("B", "2026-01-10T15:05:00Z", "2026-01-10T15:20:00Z"),
            # Midnight is at 05:00 UTC in winter: two calls carry over, one ends right then.
            ("C", "2026-01-11T04:50:00Z", "2026-01-11T05:10:00Z"),
            ("C", "2026-01-11T04:55:00Z", "2026-01-11T05:20:00Z"),
            ("C", "2026-01-11T04:58:00Z", "2026-01-11T05:00:00Z"),
            # Neither lasts.
            ("D", "2026-01-10T15:00:00Z", "2026-01-10T15:00:00Z"),
            ("D", "2026-01-10T15:00:00Z", None),
        ],
    ) == {
        ("A", "2026-01-10"): (1, "2026-01-10 15:00:00"),
        ("B", "2026-01-10"): (3, "2026-01-10 15:05:00"),
        ("C", "2026-01-10"): (3, "2026-01-11 04:58:00"),
        ("C", "2026-01-11"): (2, "2026-01-11 05:00:00"),
    }


def test_occupied_time_by_hand(spark):
    assert times(
        spark,
        [
            # Overlap, repetition and a gap: 20 + 10 minutes within 50.
            ("A", "2026-01-10T15:00:00Z", "2026-01-10T15:15:00Z"),
            ("A", "2026-01-10T15:05:00Z", "2026-01-10T15:20:00Z"),
            ("A", "2026-01-10T15:05:00Z", "2026-01-10T15:20:00Z"),
            ("A", "2026-01-10T15:40:00Z", "2026-01-10T15:50:00Z"),
            # The days of the clock changes last 25 and 23 hours.
            ("B", "2025-11-02T03:00:00Z", "2025-11-03T06:00:00Z"),
            ("C", "2026-03-08T05:00:00Z", "2026-03-09T04:00:00Z"),
        ],
    ) == {
        ("A", "2026-01-10"): (4, 30.0, 50.0),
        ("B", "2025-11-01"): (1, 60.0, 60.0),
        ("B", "2025-11-02"): (1, 1500.0, 1500.0),
        ("B", "2025-11-03"): (1, 60.0, 60.0),
        ("C", "2026-03-08"): (1, 1380.0, 1380.0),
    }


def test_a_busy_day_of_one_key_is_a_short_list(spark):
    """Half a million intervals of one key come down to one row per second before they are put in order."""
    rows = spark.range(500_000).select(
        F.lit("A").alias("k"),
        F.timestamp_seconds(1_768_050_000 + F.col("id") % 600).alias("s"),
        F.timestamp_seconds(1_768_050_000 + F.col("id") % 600 + 60).alias("e"),
    )
    r = peak_concurrency(rows, "k", "s", "e").first()
    # Of ids 0 to 499999, seconds 0 to 199 have 834 starts and the others 833.
    assert r["peak"] == 60 * 834


FILES = ["x_202601.csv", "x_202602.csv", "x_backfill.csv"]
SCHEMA = "contact_center_id string, contact_center_name string, location string"


def test_versions_by_hand(spark):
    snapshot = spark.createDataFrame([("A", "one", "x"), ("B", "b1", None), ("B", "b2", None), ("C", None, None), ("D", "d", None)], SCHEMA)
    changes = [
        ("A", "two", "x", "update", FILES[0]), ("A", "two", "x", "update", FILES[0]), ("A", "one", "x", " Update", FILES[1]), ("A", "one", "y", "add", FILES[2]),
        # One of B's two values stays. D goes, and comes back as it was. E is added and deleted in one file.
        ("B", "b2", None, "update", FILES[1]), ("D", None, None, "delete", FILES[0]), ("D", "d", None, "add", FILES[2]),
        ("E", "e", None, "add", FILES[1]), ("E", None, None, "delete", FILES[1]), ("F", None, None, "delete", FILES[0]),
    ]
    log = spark.createDataFrame(changes, SCHEMA + ", action string, source_file string")
    found = {tuple(r)[:4] for r in value_history(snapshot, log, CONTACT_CENTERS, "contact_center_name").collect()}
    assert found == {
        ("A", "one", None, FILES[0]), ("A", "two", FILES[0], FILES[1]), ("A", "one", FILES[1], None),
        ("B", "b1", None, FILES[1]), ("B", "b2", None, None), ("C", "Unknown", None, None),
        ("D", "d", None, FILES[0]), ("D", "d", FILES[2], None), ("E", "e", FILES[1], None),
    }
    months = {(r["from_file"], r["from_month"]) for r in value_history(snapshot, log, CONTACT_CENTERS, "contact_center_name").collect()}
    assert months == {(None, None), (FILES[0], "2026-01"), (FILES[1], "2026-02"), (FILES[2], None)}


@pytest.mark.parametrize("seed", [1, 2])
def test_a_feed_turns_old_into_new(spark, seed):
    import random

    source = random.Random(seed)
    # Few different rows, so that repeats, nulls and equal multisets all occur.
    draw = lambda: [(source.choice(["a", "b", "c", "d", "e", None]), source.choice([1.0, None]), source.choice(["x", "y"])) for _ in range(9)]
    old, new = draw(), draw()
    schema = "k string, n double, t string"
    feed = [tuple(r) for r in table_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "k").collect()]
    listed = {r[0] for r in feed}
    left = [r for r in old if r[0] not in listed]
    assert Counter(left + [r[:3] for r in feed if r[3] != "delete"]) == Counter(new)
    for key in {r[0] for r in old + new}:
        before, after = Counter(r for r in old if r[0] == key), Counter(r for r in new if r[0] == key)
        assert (key in listed) == (before != after)
        assert {r[3] for r in feed if r[0] == key} == ({("update" if before else "add") if after else "delete"} if before != after else set())


def test_versions_are_compared_without_moving_their_rows(spark):
    old = [("a", None, "x"), ("b", "p", "q"), ("b", "p", "q"), ("c", "s", "t"), (None, "u", "v"), ("d", "w", "w")]
    new = [("a", "x", None), ("b", "r", "q"), ("b", "r", "q"), ("c", "s", "t"), (None, "u", "v"), ("d", "w", "w"), ("d", "w", "w")]
    keys = changed_keys(spark.createDataFrame(old, "k string, m string, n string"), spark.createDataFrame(new, "k string, m string, n string"), "k")
    assert {tuple(r) for r in keys.collect()} == {("a", 1, 1), ("b", 2, 2), ("d", 1, 2)}
