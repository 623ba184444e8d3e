"""Files and change logs with awkward content, against results written by hand."""

from __future__ import annotations

import pytest

from starmend.functions.times import parse_utc
from starmend.operators.audits import invalid_actions
from starmend.operators.changes import InvalidActionError, replay
from starmend.plans.incremental import current_tables, merge_new_files
from starmend.schema import AGENTS, TABLES, StarSchemaError
from starmend.sources.files import publish, read_csv_text, read_published, read_table
from starmend.sources.tables import load_star

CHANGES = "agent_id string, full_name string, action string, source_file string"


def test_every_invalid_action_is_named(spark):
    snapshot = spark.createDataFrame([("A1", "Ann")], "agent_id string, full_name string")
    changes = spark.createDataFrame([("A1", "x", a, "f1") for a in ("aaa", "mmm", "zzz", None, " Add\r")], CHANGES)
    with pytest.raises(InvalidActionError) as error:
        replay(snapshot, changes, AGENTS)
    assert all(name in str(error.value) for name in ("'aaa'", "'mmm'", "'zzz'", "<null>"))
    found = invalid_actions(changes, AGENTS).collect()
    assert sum(1 for r in found if {"aaa", "mmm", "zzz"} & {str(v) for v in r}) == 3


def test_replay_without_file_names(spark):
    snapshot = spark.createDataFrame([("A1", "Ann"), ("A2", "Bo")], "agent_id string, full_name string")
    changes = spark.createDataFrame([("A1", "Anna", "update"), ("A2", None, "delete")], "agent_id string, full_name string, action string")
    assert [tuple(r) for r in replay(snapshot, changes, AGENTS).collect()] == [("A1", "Anna")]


def test_csv_with_crlf_line_ends(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"agent_id,full_name,action\r\nA1,Ann\r,add\r\nA2,,\r\n")
    df = read_csv_text(spark, str(tmp_path / "a.csv"))
    assert df.columns == ["agent_id", "full_name", "action"]
    assert [tuple(r) for r in df.collect()] == [("A1", "Ann\r", "add"), ("A2", None, None)]


def test_published_tables_keep_line_feeds_and_columns(spark, tmp_path):
    rows = [("A1", "two\nlines, \"quoted\"", "x"), ("A2", "", None)]
    df = spark.createDataFrame(rows, "agent_id string, full_name string, team string")
    for fmt in ("csv", "json"):
        path = str(tmp_path / f"agents.{fmt}")
        publish(df, path, fmt)
        back = read_published(spark, path, fmt, AGENTS)
        assert "hire_date" not in back.columns
        assert sorted(tuple(r) for r in back.select("agent_id", "full_name", "team").collect()) == rows
    assert read_table(spark, str(tmp_path / "agents.json"), AGENTS, json_lines=True).count() == 2


def test_time_text_with_a_trailing_line_break_is_no_time(spark):
    texts = [(t,) for t in ("2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z\n", "2026-01-01T00:00:00Z\r")]
    df = spark.createDataFrame(texts, "t string")
    assert [r[0] for r in df.select(parse_utc("t").isNull()).collect()] == [False, True, True]


def test_a_missing_column_raises_with_its_name(spark, tmp_path, small_dir):
    from starmend.plans import queries

    assert queries.require_columns(spark, small_dir).count() == 9
    for name, spec in TABLES.items():
        columns = "interaction_end string" if name == "interactions" else f"{spec.key} string"
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(StarSchemaError, match="interactions.*interaction_id"):
        queries.require_columns(spark, str(tmp_path))


def test_incremental_run_with_a_file_that_sorts_first(spark, small_dir, tmp_path):
    snapshots, changes = load_star(spark, small_dir)
    rows = [("A1", "from the later file", "update", "agents_delta_backfill.csv"), ("A1", "from April", "update", "agents_delta_202604.csv")]
    log = spark.createDataFrame(rows, CHANGES)
    for seen in (log.where("source_file like '%backfill%'"), log):
        states = merge_new_files(spark, snapshots, {**changes, "agents": seen}, str(tmp_path))
    agents = current_tables(spark, str(tmp_path), states)["agents"]
    assert [r.full_name for r in agents.where("agent_id = 'A1'").collect()] == ["from the later file"]
