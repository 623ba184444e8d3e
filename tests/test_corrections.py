"""Withdrawn change files and misspelt references, on a tiny star schema made up for the test."""

from __future__ import annotations

from starmend.operators.changes import replay
from starmend.operators.spelling import restored_rows
from starmend.plans.refresh import fact_references, refresh
from starmend.plans.withdrawals import reapply_file, refresh_published, withdraw_file, withdrawn_files
from starmend.schema import INTERACTIONS, TABLES

FEBRUARY = "interactions_delta_202602.csv"


def call(key, minutes, agent="A1", center="C1", category="K1"):
    return (key, None, "phone", category, agent, center, None, None, None, minutes, None)


def star(spark, facts, changes):
    rows = {
        "interactions": facts,
        "agents": [("A1", "Ann", "C1", None, "K1"), ("a2", "Bo", "C1", None, "K1"), ("A2", "Cy", "C1", None, "K1")],
        "contact_centers": [("C1", "North", "X")],
        "service_categories": [("K1", "Billing", "Finance")],
    }
    snapshots = {n: spark.createDataFrame(rows[n], s.schema) for n, s in TABLES.items()}
    logs = {}
    for name, spec in TABLES.items():
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in spec.schema)}, action string, source_file string"
        logs[name] = spark.createDataFrame(changes if name == "interactions" else [], schema)
    return snapshots, logs


def minutes(table):
    return sorted((r["interaction_id"], r["call_duration_minutes"]) for r in table.collect())


def test_withdrawn_file_is_left_out_until_it_is_applied_again(spark, tmp_path):
    facts = [call("deleted", 1.0), call("replaced", 2.0), call("later", 3.0)]
    february = [(*call("deleted", None), "delete"), (*call("replaced", 20.0), "update"), (*call("added", 4.0), "add"), (*call("later", 30.0), "update")]
    changes = [(*r, FEBRUARY) for r in february] + [(*call("later", 300.0), "update", "interactions_delta_202603.csv")]
    snapshots, logs = star(spark, facts, changes)
    out = str(tmp_path / "final")
    everything = minutes(refresh(spark, snapshots, logs, out)["interactions"])
    assert everything == [("added", 4.0), ("later", 300.0), ("replaced", 20.0)]
    assert minutes(withdraw_file(spark, snapshots, logs, out, "never_applied.csv")["interactions"]) == everything
    without = [("deleted", 1.0), ("later", 300.0), ("replaced", 2.0)]
    for _ in range(2):
        assert minutes(withdraw_file(spark, snapshots, logs, out, FEBRUARY)["interactions"]) == without
    assert withdrawn_files(spark, out) == {FEBRUARY}
    assert minutes(refresh_published(spark, snapshots, logs, out)["interactions"]) == without
    assert minutes(reapply_file(spark, snapshots, logs, out, FEBRUARY)["interactions"]) == everything
    assert withdrawn_files(spark, out) == set()


def test_misspelt_references_are_restored_and_survive_a_replay(spark):
    facts = [
        call("1", 1.0, agent="a1 "),
        call("1", 2.0),  # the key's other row comes along, since an update replaces both
        call("2", 3.0, center="\tc1\n", category="k1"),
        call("3", 4.0, agent=" A2"),  # could mean A2 or a2
        call("4", 5.0, agent="Unknown", center=None),
        call("Unknown", 6.0, agent="a1"),
        call(None, 7.0, agent="a1"),
    ]
    snapshots, _ = star(spark, facts, [])
    references = fact_references(snapshots["agents"], snapshots["contact_centers"], snapshots["service_categories"])
    fixed = restored_rows(snapshots["interactions"], references, "interaction_id")
    shown = sorted((r["interaction_id"], r["call_duration_minutes"], r["agent_id"], r["contact_center_id"], r["category_id"], r["action"]) for r in fixed.collect())
    assert shown == [("1", 1.0, "A1", "C1", "K1", "update"), ("1", 2.0, "A1", "C1", "K1", "update"), ("2", 3.0, "A1", "C1", "K1", "update")]
    after = replay(snapshots["interactions"], fixed.selectExpr("*", "'interactions_delta_999912.csv' AS source_file"), INTERACTIONS)
    assert after.count() == len(facts)
    assert restored_rows(after, references, "interaction_id").count() == 0
