"""Replay rules on rows built here: in-file precedence, file order, repeats, null keys, fill."""

from __future__ import annotations

from collections import Counter

import pytest

from starmend.operators.changes import (
    InvalidActionError,
    delete_keys,
    fill_unknown,
    replace_keys,
    replay,
    summarize_changes,
)
from starmend.schema import CONTACT_CENTERS, StarSchemaError

SNAP = "contact_center_id string, contact_center_name string, location string"
CHANGES = SNAP + ", action string, source_file string"
F1, F2, F3 = "contact_centers_delta_202601.csv", "contact_centers_delta_202602.csv", "contact_centers_delta_202603.csv"


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def run(spark, snapshot, changes, **kw):
    snap = spark.createDataFrame(snapshot, SNAP)
    ch = spark.createDataFrame(changes, CHANGES)
    return rows(replay(snap, ch, CONTACT_CENTERS, **kw))


@pytest.mark.parametrize("order", [("add", "update", "delete"), ("delete", "update", "add"), ("update", "delete", "add")])
def test_add_beats_update_beats_delete_in_one_file(spark, order):
    changes = [("C1", f"by {a}", "x", a, F1) for a in order]
    out = run(spark, [("C1", "old", "x")], changes)
    assert out == Counter({("C1", "by add", "x"): 1})


def test_update_beats_delete_in_one_file(spark):
    out = run(spark, [("C1", "old", "x")], [("C1", None, None, "delete", F1), ("C1", "new", "y", "update", F1)])
    assert out == Counter({("C1", "new", "y"): 1})


def test_later_file_wins_and_update_after_delete_restores(spark):
    out = run(
        spark,
        [("C1", "old", "x"), ("C2", "two", "y")],
        [
            ("C1", None, None, "delete", F1),
            ("C1", "back", "x", "update", F2),
            ("C2", "added", "y", "add", F1),
            ("C2", None, None, "delete", F2),
        ],
    )
    assert out == Counter({("C1", "back", "x"): 1})


def test_file_order_is_by_name_not_row_order(spark):
    out = run(spark, [], [("C1", "march", "x", "add", F3), ("C1", "january", "x", "add", F1)])
    assert out == Counter({("C1", "march", "x"): 1})


def test_absent_and_present_keys(spark):
    out = run(
        spark,
        [("C1", "one", "x"), ("C2", "two", "y")],
        [
            ("C9", "new by update", "z", "update", F1),
            ("C1", "replaced by add", "x", "add", F1),
            ("C8", None, None, "delete", F1),
        ],
    )
    assert out == Counter(
        {("C9", "new by update", "z"): 1, ("C1", "replaced by add", "x"): 1, ("C2", "two", "y"): 1}
    )


def test_repeats_are_kept_until_touched(spark):
    out = run(
        spark,
        [("C1", "dup", "x"), ("C1", "dup", "x"), ("C2", "two", "y"), ("C2", "two", "y")],
        [("C3", "twice", "z", "add", F1), ("C3", "twice", "z", "add", F1), ("C2", "single", "y", "update", F1)],
    )
    assert out == Counter({("C1", "dup", "x"): 2, ("C3", "twice", "z"): 2, ("C2", "single", "y"): 1})


def test_update_is_a_full_row_not_a_patch(spark):
    out = run(spark, [("C1", "name", "place")], [("C1", "renamed", None, "update", F1)])
    assert out == Counter({("C1", "renamed", "Unknown"): 1})


def test_null_key_matches_null_key_then_fill(spark):
    out = run(
        spark,
        [(None, "nameless", "x"), ("C1", "one", None)],
        [(None, "replaced", "y", "update", F1)],
    )
    assert out == Counter({("Unknown", "replaced", "y"): 1, ("C1", "one", "Unknown"): 1})


def test_null_key_delete(spark):
    out = run(spark, [(None, "nameless", "x"), ("C1", "one", None)], [(None, None, None, "delete", F1)])
    # Deletes only: no fill.
    assert out == Counter({("C1", "one", None): 1})


def test_no_changes_or_deletes_only_do_not_fill(spark):
    assert run(spark, [("C1", None, "x")], []) == Counter({("C1", None, "x"): 1})
    assert run(spark, [("C1", None, "x"), ("C2", "b", "y")], [("C2", None, None, "delete", F1)]) == Counter(
        {("C1", None, "x"): 1}
    )


def test_action_spelling_is_normalised(spark):
    out = run(
        spark,
        [("C1", "one", "x")],
        [("C2", "two", "y", " ADD", F1), ("C1", "upd", "x", "\tupdate\r", F1), ("C3", "d", "z", "Delete ", F1)],
    )
    assert out == Counter({("C2", "two", "y"): 1, ("C1", "upd", "x"): 1})


@pytest.mark.parametrize("bad", ["upsert", "", None, "up date"])
def test_invalid_action_raises_naming_it(spark, bad):
    ch = spark.createDataFrame([("C1", "a", "b", "add", F1), ("C2", "a", "b", bad, F2)], CHANGES)
    with pytest.raises(InvalidActionError) as err:
        replay(spark.createDataFrame([], SNAP), ch, CONTACT_CENTERS)
    shown = repr(bad) if bad is not None else "<null>"
    assert shown in str(err.value) and F2 in str(err.value)


def test_missing_key_or_action_column_raises(spark):
    snap = spark.createDataFrame([("one", "x")], "contact_center_name string, location string")
    ch = spark.createDataFrame([("C1", "a", "b", "add", F1)], CHANGES)
    with pytest.raises(StarSchemaError, match="contact_center_id"):
        replay(snap, ch, CONTACT_CENTERS)
    no_action = spark.createDataFrame([("C1", "a", "b", F1)], SNAP + ", source_file string")
    with pytest.raises(StarSchemaError, match="action"):
        summarize_changes(no_action, CONTACT_CENTERS)


def test_single_steps(spark):
    base = spark.createDataFrame([("C1", "one", "x"), ("C1", "one", "x"), (None, "n", None)], SNAP)
    deletes = spark.createDataFrame([(None, None, None), ("C7", None, None)], SNAP)
    assert rows(delete_keys(base, deletes, "contact_center_id")) == Counter({("C1", "one", "x"): 2})
    ups = spark.createDataFrame([("C1", "new", None), ("C1", "new2", "y")], SNAP)
    merged = fill_unknown(replace_keys(base, ups, "contact_center_id"), CONTACT_CENTERS)
    assert rows(merged) == Counter(
        {("C1", "new", "Unknown"): 1, ("C1", "new2", "y"): 1, ("Unknown", "n", "Unknown"): 1}
    )


def test_summary_tracks_fill_per_file(spark):
    ch = spark.createDataFrame(
        [("C1", "a", "b", "delete", F1), ("C2", "a", "b", "ADD", F2), ("C3", "a", "b", "update", F2)], CHANGES
    )
    s = summarize_changes(ch, CONTACT_CENTERS)
    assert s.fills and s.filling_files == {F2} and s.rows == 3 and s.files == [F1, F2]


def test_winners_above_the_limit_are_not_broadcast(spark):
    from starmend.operators.sizing import LIMIT_CONF

    snapshot = spark.createDataFrame([("C1", "one", "x"), ("C2", "two", "y")], CONTACT_CENTERS.schema)
    changes = snapshot.limit(1).selectExpr("*", "'delete' as action", "'f1' as source_file")
    spark.conf.set(LIMIT_CONF, "1")
    try:
        left = replay(snapshot, changes, CONTACT_CENTERS)
        assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == 1
    finally:
        spark.conf.unset(LIMIT_CONF)
