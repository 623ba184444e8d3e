"""Plan shape: no Python UDFs, no nested-loop joins, joins that do not grow with the number of files."""

from __future__ import annotations

from starmend.operators.changes import replay
from starmend.plans import queries as Q
from starmend.schema import CONTACT_CENTERS

SNAP = "contact_center_id string, contact_center_name string, location string"
CHANGES = SNAP + ", action string, source_file string"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_join_count_does_not_grow_with_files(spark):
    snap = spark.createDataFrame([("C1", "a", "b")], SNAP)
    few = spark.createDataFrame([("C1", "x", "y", "add", f"t_{m}.csv") for m in range(2)], CHANGES)
    many = spark.createDataFrame([("C1", "x", "y", "add", f"t_{m}.csv") for m in range(9)], CHANGES)
    p_few = plan_text(replay(snap, few, CONTACT_CENTERS))
    p_many = plan_text(replay(snap, many, CONTACT_CENTERS))
    assert p_few.count("Join") == p_many.count("Join") == 2


def test_headline_plans_have_no_python_and_no_nested_loops(spark, small_dir):
    for q in (Q.replay_interactions, Q.repair_foreign_keys, Q.wrap_up_delay, Q.month_bucket, Q.conflicting_changes):
        text = plan_text(q(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin", "CartesianProduct"):
            assert bad not in text, (q.__name__, bad)


def test_fact_scan_prunes_columns(spark, small_dir):
    text = Q.flag_calls(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "satisfaction_rating" not in text


def test_month_selection_reaches_the_scan(spark, small_dir):
    from starmend.sources.batches import select_months
    from starmend.sources.tables import load_changes

    chosen = select_months(load_changes(spark, small_dir, "interactions"), "202601, 202603")
    text = plan_text(chosen)
    assert "PushedFilters: [In(source_file" in text or "PushedFilters: [IsNotNull(source_file), In(source_file" in text
    files = {r[0] for r in chosen.select("source_file").distinct().collect()}
    assert files == {"interactions_delta_202601.csv", "interactions_delta_202603.csv"}
