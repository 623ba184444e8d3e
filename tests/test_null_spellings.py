"""Null spellings of CSV exports, ``Unknown`` in typed columns, and scans per header, on files written here."""

from __future__ import annotations

import csv
import glob

import pytest

from starmend.plans.refresh import build_report, refresh_folder
from starmend.schema import TABLES
from starmend.sources.files import NULL_SPELLINGS, read_csv_text

HEADER = "interaction_id,timestamp,channel,category_id,agent_id,contact_center_id,interaction_start,agent_resolution_timestamp,interaction_end,call_duration_minutes,satisfaction_rating"


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_each_spelling_is_null_only_as_the_whole_field(spark, tmp_path, ending):
    lines = ["key,value", *(f'{i},"{n}"' if i % 2 else f"{i},{n}" for i, n in enumerate(NULL_SPELLINGS)), 'x,""', "y,", "z, NA", "w,nano"]
    (tmp_path / "t.csv").write_bytes((ending.join(lines) + ending).encode())
    rows = {r["key"]: r["value"] for r in read_csv_text(spark, str(tmp_path / "t.csv"), nulls=NULL_SPELLINGS).collect()}
    assert len(rows) == len(NULL_SPELLINGS) + 4
    assert {k: v for k, v in rows.items() if v is not None} == {"z": " NA", "w": "nano"}
    kept = {r["key"]: r["value"] for r in read_csv_text(spark, str(tmp_path / "t.csv"), nulls=["nano"]).collect()}
    assert (kept["0"], kept["w"], kept["x"]) == (NULL_SPELLINGS[0], None, None)


@pytest.fixture
def folder(tmp_path):
    # Made-up rows: missing values in several spellings, an unreadable time, a text that only looks missing.
    files = {
        "initial/interactions.csv": f"{HEADER}\nI1,2026-01-05T15:10:00Z,phone,K1,A1,C1,2026-01-05T15:00:00Z,tbd,NULL,n/a,NaN\n"
        'I2,2026-01-05T15:10:00Z,"NA",K1,A1,C1,2026-01-05T15:00:00Z,2026-01-05T15:05:00Z,2026-01-05T15:10:00Z,10,4\n',
        "initial/agents.csv": 'agent_id,full_name,contact_center_id,hire_date,category_id\nA1,None,C1,<NA>,"null"\nA2, NA,C1,2020-01-02,K1\n',
        "initial/contact_centers.csv": "contact_center_id,contact_center_name,location\nC1,North,#N/A\n",
        "initial/service_categories.csv": "category_id,category_name,department\nK1,Billing,Finance\n",
        "delta/interactions_delta_202602.csv": f"{HEADER},action\nI3,NA,web,K1,A1,C1,2026-02-05T15:00:00Z,,2026-02-05T15:00:00Z,0,,add\n",
        "delta/agents_delta_202602.csv": "agent_id,action\nA9,delete\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    return tmp_path


def written(folder, table):
    rows = [r for part in glob.glob(f"{folder}/{table}_final/part-*.csv") for r in csv.DictReader(open(part, newline=""))]
    return {next(iter(r.values())): list(r.values())[1:] for r in rows}


def test_missing_typed_values_are_written_as_unknown(spark, folder):
    final = refresh_folder(spark, str(folder), f"{folder}/out", unknown_typed=True)
    start, end = "2026-01-05 10:00:00-05:00", "2026-01-05 10:10:00-05:00"
    missing = "Unknown"
    assert written(f"{folder}/out", "interactions") == {
        "I1": [end, "phone", "K1", "A1", "C1", start, missing, missing, missing, missing],
        "I2": [end, missing, "K1", "A1", "C1", start, "2026-01-05 10:05:00-05:00", end, "10.0", "4.0"],
        "I3": [missing, "web", "K1", "A1", "C1", "2026-02-05 10:00:00-05:00", missing, "2026-02-05 10:00:00-05:00", "0.0", missing],
    }
    # The agents' only file deletes, so that nothing is filled there.
    assert written(f"{folder}/out", "agents") == {"A1": ["", "C1", "", ""], "A2": [" NA", "C1", "2020-01-02", "K1"]}
    assert {r["interaction_id"]: r["interaction_end"] for r in final["interactions"].collect()}["I1"] is None
    report = build_report(spark, f"{folder}/out", f"{folder}/report", "csv")
    assert [r["month"] for r in report.collect()] == ["2026-01", "2026-02", None]
    with pytest.raises(ValueError, match="CSV"):
        refresh_folder(spark, str(folder), f"{folder}/never", "parquet", unknown_typed=True)


def test_the_caller_chooses_the_spellings(spark, folder):
    refresh_folder(spark, str(folder), f"{folder}/out", nulls=["None"])
    assert written(f"{folder}/out", "agents")["A1"] == ["", "C1", "", "null"]
