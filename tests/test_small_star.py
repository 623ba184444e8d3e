"""Queries over a tiny star schema written here, with calls across both clock changes."""

from __future__ import annotations

import pytest

from starmend.plans import queries as Q
from starmend.schema import TABLES


# Made-up interactions for the test: two calls span a clock change, one is open.
FACT = [
    ("I1", "2025-11-02T07:00:00Z", "phone", "K1", "A1", "C1", "2025-11-02T05:50:00Z", "2025-11-02T06:15:00Z", "2025-11-02T06:20:00Z", 30.0, None),
    ("I2", "2026-03-08T08:00:00Z", "PHONE", "K1", "A1", "C1", "2026-03-08T06:45:00Z", "2026-03-08T07:10:00Z", "2026-03-08T07:15:00Z", 30.0, 5.0),
    ("I3", "2026-01-10T12:00:00Z", "web", "K1", "A1", "C1", "2026-01-10T11:00:00Z", None, None, None, None),
]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("star")
    rows = {
        "interactions": FACT,
        "agents": [("A1", "Ann", "C1", None, "K1")],
        "contact_centers": [("C1", "North", "X")],
        "service_categories": [("K1", "Billing", "Finance")],
    }
    for name, spec in TABLES.items():
        spark.createDataFrame(rows[name], spec.schema).write.parquet(f"{folder}/{name}.parquet")
        changes = spec.schema.add("action", "string").add("source_file", "string")
        spark.createDataFrame([], changes).write.parquet(f"{folder}/{spec.changes_name}.parquet")
    return str(folder)


def test_clock_change_calls(spark, star):
    got = {r["interaction_id"]: tuple(r)[1:] for r in Q.clock_change_calls(spark, star).collect()}
    assert got == {
        "I1": ("2025-11-02 01:50:00-04:00", "2025-11-02 01:20:00-05:00", 30.0),
        "I2": ("2026-03-08 01:45:00-05:00", "2026-03-08 03:15:00-04:00", 30.0),
    }


def test_open_interactions_and_work_time(spark, star):
    open_rows = [tuple(r) for r in Q.open_interactions(spark, star).collect()]
    assert open_rows == [("I3", "C1", "A1", "web", "2026-01-10 06:00:00-05:00")]
    work = Q.agent_work_time(spark, star).first()
    assert (work["phone_calls"], work["total_work_minutes"], work["avg_work_minutes"]) == (2, 50.0, 25.0)
    delay = Q.wrap_up_delay(spark, star).first()
    assert (delay["phone_calls"], delay["delayed_calls"], delay["total_delay_minutes"]) == (2, 2, 10.0)


def test_no_change_files_means_no_fill(spark, star):
    final = {r["interaction_id"]: r for r in Q.refresh_star_schema(spark, star).collect()}
    assert final["I3"]["interaction_end"] is None and final["I3"]["agent_resolution_timestamp"] is None
    months = {r["interaction_id"]: (r["month"], r["utc_month"]) for r in Q.month_bucket(spark, star).collect()}
    assert months == {"I1": ("2025-11", "2025-11"), "I2": ("2026-03", "2026-03"), "I3": (None, None)}


def test_text_tables_are_compressed(spark, star):
    assert all(name.endswith(".json.gz") for name in Q.publish_tables_json(spark, star).inputFiles())
    assert all(name.endswith(".csv.gz") for name in Q.publish_tables_csv(spark, star).inputFiles())


def test_round_trip_publishes_compressed_text(spark, star, monkeypatch):
    used = {}
    publish_star = Q.publish_star
    monkeypatch.setattr(Q, "publish_star", lambda s, r, out, fmt, **more: used.update({fmt: publish_star(s, r, out, fmt, **more)}))
    assert Q.report_format_round_trip(spark, star).count() > 0
    endings = {fmt: {name.rsplit("/", 1)[-1].split(".", 1)[1] for name in tables["interactions"].inputFiles()} for fmt, tables in used.items()}
    assert endings == {"csv": {"csv.gz"}, "json": {"json.gz"}, "parquet": {"zstd.parquet"}}
