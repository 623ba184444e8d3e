"""Time parsing and US Eastern labels, checked in three session time zones."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from starmend.functions.times import local_label, local_month, minutes_between, offset_minutes, parse_utc, utc_wall_clock

ZONES = ["UTC", "Asia/Tokyo", "America/Los_Angeles"]

CASES = [
    ("2025-11-02T05:59:59Z", "2025-11-02 01:59:59-04:00"),
    ("2025-11-02T06:00:00Z", "2025-11-02 01:00:00-05:00"),
    ("2026-03-08T06:59:59Z", "2026-03-08 01:59:59-05:00"),
    ("2026-03-08T07:00:00Z", "2026-03-08 03:00:00-04:00"),
    ("2025-10-01 10:36:27", "2025-10-01 06:36:27-04:00"),
    ("2025-10-01T10:36:27", "2025-10-01 06:36:27-04:00"),
    ("2025-10-01T06:06:37-05:00", "2025-10-01 07:06:37-04:00"),
    ("2026-01-01T03:00:00+00:00", "2025-12-31 22:00:00-05:00"),
    ("2024-02-29T12:00:00Z", "2024-02-29 07:00:00-05:00"),
    ("2026-02-30T10:00:00Z", None),
    ("2025-12-31T24:00:00Z", None),
    ("N/A", None),
    ("tbd", None),
    ("", None),
    ("01/02/2026 10:00", None),
    (" 2025-10-01T10:36:27Z", None),
    ("2025-10-01T10:36:27.5Z", None),
    (None, None),
]


@pytest.fixture(params=ZONES)
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_labels_and_bad_values(zoned):
    df = zoned.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = dict(df.select("t", local_label(parse_utc("t")).alias("l")).collect())
    assert got == {t: want for t, want in CASES}


def test_hourly_grid_matches_zoneinfo(zoned):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    hours = [start + dt.timedelta(minutes=30 * i) for i in range(0, 2 * 24 * 365 * 2)]
    texts = [h.strftime("%Y-%m-%dT%H:%M:%SZ") for h in hours]
    df = zoned.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(
        "t",
        local_label(parse_utc("t")).alias("l"),
        offset_minutes(parse_utc("t")).alias("o"),
        utc_wall_clock(parse_utc("t")).cast("string").alias("u"),
        local_month(parse_utc("t")).alias("m"),
    ).collect()
    ny = ZoneInfo("America/New_York")
    for r in out:
        inst = dt.datetime.strptime(r["t"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
        local = inst.astimezone(ny)
        off = int(local.utcoffset().total_seconds() // 60)
        sign = "-" if off < 0 else "+"
        label = local.strftime("%Y-%m-%d %H:%M:%S") + f"{sign}{abs(off) // 60:02d}:{abs(off) % 60:02d}"
        assert (r["l"], r["o"], r["u"], r["m"]) == (label, off, inst.strftime("%Y-%m-%d %H:%M:%S"), local.strftime("%Y-%m"))


def test_minutes_between_instants_across_clock_change(zoned):
    df = zoned.createDataFrame([("2026-03-08T06:30:00Z", "2026-03-08T07:30:00Z")], "a string, b string")
    r = df.select(minutes_between(parse_utc("a"), parse_utc("b")).alias("m"), local_label(parse_utc("a")), local_label(parse_utc("b"))).first()
    assert r[0] == 60.0 and r[1].endswith("-05:00") and r[2].endswith("-04:00")


def test_eastern_month_before_utc_month(zoned):
    df = zoned.createDataFrame([("2026-03-01T01:38:00Z",)], "t string")
    assert df.select(local_month(parse_utc("t"))).first()[0] == "2026-02"
    assert df.select(F.substring(local_label(parse_utc("t")), 1, 7)).first()[0] == "2026-02"


def test_bad_time_modes(spark):
    from starmend.plans.refresh import localize_fact
    from starmend.schema import StarSchemaError

    df = spark.createDataFrame(
        [("I1", "2026-01-05T10:00:00Z", "tbd"), ("I2", "2026-01-06T10:00:00Z", "2026-01-06T10:00:00Z")],
        "interaction_id string, interaction_start string, interaction_end string",
    )
    nulls = {r[0]: (r[1], r[2]) for r in localize_fact(df).collect()}
    assert nulls == {"I1": ("2026-01-05 05:00:00-05:00", None), "I2": ("2026-01-06 05:00:00-05:00", "2026-01-06 05:00:00-05:00")}
    kept = {r[0]: (r[1], r[2]) for r in localize_fact(df, "keep_column").collect()}
    assert kept == {"I1": ("2026-01-05 05:00:00-05:00", "tbd"), "I2": ("2026-01-06 05:00:00-05:00", "2026-01-06T10:00:00Z")}
    with pytest.raises(StarSchemaError, match="interaction_end"):
        localize_fact(df, "raise")


def test_times_read_before_the_replay_give_the_same_labels(spark):
    from starmend.plans.refresh import localize_fact, shorter_times

    texts = ["2026-03-08T06:59:59Z", "2026-03-08 07:00:00", "2026-11-01T05:30:00+02:00", "2026-02-30T00:00:00Z", "soon", "", None]
    df = spark.createDataFrame([(t, t) for t in texts], "interaction_id string, interaction_end string")
    shorter = shorter_times(df, "null")
    assert shorter.schema["interaction_end"].dataType.typeName() == "timestamp"
    assert sorted(map(str, localize_fact(shorter).collect())) == sorted(map(str, localize_fact(df).collect()))
    # Other modes need the text.
    assert shorter_times(df, "keep_column").schema == df.schema
