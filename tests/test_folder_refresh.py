"""End to end from a folder of CSV files: snapshots, drifting change files, month selection."""

from __future__ import annotations

from collections import Counter

import pytest

from starmend.operators.changes import InvalidActionError
from starmend.plans.refresh import build_report, refresh_folder
from starmend.schema import StarSchemaError

# Made-up contact-center rows for the test.
FILES = {
    "initial/interactions.csv": (
        "interaction_id,timestamp,channel,category_id,agent_id,contact_center_id,interaction_start,"
        "agent_resolution_timestamp,interaction_end,call_duration_minutes,satisfaction_rating\n"
        "INT1,2026-01-05T15:10:00Z,phone,K1,A1,C1,2026-01-05T15:00:00Z,2026-01-05T15:05:00Z,2026-01-05T15:10:00Z,10, \n"
        "INT2,2026-01-06T10:00:00Z,web,K1,A2,C2,2026-01-06T09:50:00Z,2026-01-06T10:00:00Z,2026-01-06T10:00:00Z,0,4\n"
        "INT3,2026-01-31T23:30:00Z,Phone,K2,A1,C1,2026-01-31T23:00:00Z,2026-01-31T23:30:00Z,,,\n"
    ),
    "initial/agents.csv": "agent_id,full_name,contact_center_id,hire_date,category_id\nA1,Ann ,C1,2020-01-02,K1\nA2,Bo,C2,,K2\n",
    "initial/contact_centers.csv": "contact_center_id,contact_center_name,location\nC1,North,X\nC2,South,Y\n",
    "initial/service_categories.csv": "category_id,category_name,department\nK1,Billing,Finance\n",
    # February: a late completion of INT3 (columns reordered) and a new category.
    "delta/interactions_delta_202602.csv": (
        "action,interaction_id,channel,category_id,agent_id,contact_center_id,timestamp,interaction_start,"
        "agent_resolution_timestamp,interaction_end,call_duration_minutes,satisfaction_rating\n"
        "update ,INT3,Phone,K2,A1,C1,2026-02-02T10:00:00Z,2026-01-31T23:00:00Z,2026-02-01T04:50:00Z,2026-02-01T04:55:00Z,355,\n"
    ),
    "delta/service_categories_delta_202602.csv": "category_id,category_name,department,action\nK2,Claims,Operations,ADD\n",
    # March: deletes center C2; not applied when only February is chosen.
    "delta/contact_centers_delta_202603.csv": "contact_center_id,contact_center_name,location,action\nC2,,,delete\n",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        p = tmp_path / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(text)
    return tmp_path


def test_refresh_and_report_from_csv_folder(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    final = refresh_folder(spark, str(folder), out, fmt="csv")
    fact = {r["interaction_id"]: r for r in final["interactions"].collect()}
    assert fact["INT2"]["contact_center_id"] == "Unknown"
    assert fact["INT3"]["interaction_end"] == "2026-01-31 23:55:00-05:00"
    assert fact["INT1"]["satisfaction_rating"] is None
    agents = {r["agent_id"]: r["full_name"] for r in final["agents"].collect()}
    assert agents["A1"] == "Ann "
    report = build_report(spark, out, str(tmp_path / "report"), fmt="csv")
    got = Counter(tuple(r) for r in report.collect())
    assert got == Counter(
        {
            ("2026-01", "North", "Finance", 1, 1, 10.0): 1,
            ("2026-01", "North", "Operations", 1, 1, 355.0): 1,
            ("2026-01", None, "Finance", 1, 0, 0.0): 1,
        }
    )


def test_month_selection_skips_other_files(spark, folder, tmp_path):
    final = refresh_folder(spark, str(folder), str(tmp_path / "out2"), fmt="parquet", months="202602")
    fact = {r["interaction_id"]: r for r in final["interactions"].collect()}
    assert fact["INT2"]["contact_center_id"] == "C2"


def test_bad_action_or_missing_key_stops_before_writing(spark, folder, tmp_path):
    (folder / "delta/agents_delta_202603.csv").write_text("agent_id,full_name,action\nA9,X,upsert\n")
    with pytest.raises(InvalidActionError, match="upsert"):
        refresh_folder(spark, str(folder), str(tmp_path / "never"), fmt="csv")
    assert not (tmp_path / "never").exists()
    (folder / "delta/agents_delta_202603.csv").write_text("agent_id,full_name\nA9,X\n")
    with pytest.raises(StarSchemaError, match="action"):
        refresh_folder(spark, str(folder), str(tmp_path / "never"), fmt="csv")
    (folder / "initial/contact_centers.csv").write_text("name,location\nNorth,X\n")
    with pytest.raises(StarSchemaError, match="contact_center_id"):
        refresh_folder(spark, str(folder), str(tmp_path / "never"), fmt="csv")
