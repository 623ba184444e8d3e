"""Daily forecasts: a worked example, and the error against repeating the last week."""

from __future__ import annotations

import datetime as dt

from starmend.operators.forecasts import forecast_days
from starmend.plans import staffing

# 1 March 2026 is a Sunday; the two Sundays before it are 22 and 15 February.
SUNDAY = dt.date(2026, 3, 1)


def days_of(spark, rows, **options):
    events = spark.createDataFrame(rows, "center string, day date")
    found = forecast_days(events, "center", "day", "2026-03", **options).collect()
    return {(r["center"], r["day"]): (round(r["forecast"], 6), r["actual"]) for r in found}


def test_recent_weeks_weigh_more_and_missing_days_count_as_none(spark):
    before = [("A", dt.date(2026, 2, 22))] * 6 + [("A", dt.date(2026, 2, 15))] * 3 + [("B", dt.date(2025, 10, 5))]
    month = [("A", SUNDAY)] * 2 + [("C", SUNDAY), (None, SUNDAY), ("A", None)]
    found = days_of(spark, before + month, weeks=2, decay=0.5)
    assert len(found) == 62  # A and B for 31 days each; C had no call before the month
    assert found["A", SUNDAY] == (5.0, 2)  # (6 + 3 / 2) / 1.5
    assert found["A", dt.date(2026, 3, 29)] == (5.0, 0)
    assert found["A", dt.date(2026, 3, 2)] == found["B", SUNDAY] == (0.0, 0)
    changed = days_of(spark, before + month * 5, weeks=2, decay=0.5)
    assert {k: v[0] for k, v in changed.items()} == {k: v[0] for k, v in found.items()}
    assert days_of(spark, []) == {}


def test_forecast_beats_repeating_the_last_week(spark, small_dir):
    def calls(month):
        return {(r["contact_center_id"], r["day"]): r for r in staffing.forecast_daily_calls(spark, small_dir, month).collect()}

    march, february = calls("2026-03"), calls("2026-02")
    last_week = {c: r["actual_calls"] for c, r in february.items() if c[1].day >= 22}
    ours = repeated = 0
    for (center, day), r in march.items():
        same_weekday = dt.date(2026, 2, 22) + dt.timedelta((day - dt.date(2026, 2, 22)).days % 7)
        ours += (r["forecast_calls"] - r["actual_calls"]) ** 2
        repeated += (last_week.get((center, same_weekday), 0) - r["actual_calls"]) ** 2
    assert 0 < ours <= repeated
