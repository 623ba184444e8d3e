"""Audits on a small change log made up for the test, against results worked out by hand."""

from __future__ import annotations

import pytest

from starmend.operators import audits
from starmend.operators.integrity import orphan_references
from starmend.schema import CONTACT_CENTERS

JAN, FEB = "contact_centers_delta_202601.csv", "contact_centers_delta_202602.csv"
SNAPSHOT = [("C1", "one", "x"), ("C2", "two", "y"), ("C2", "two", "y"), ("C2", "second", "y"), (None, "nameless", None)]
CHANGES = [
    ("C1", None, None, "delete", JAN),
    ("C1", "one", "x", " Update", JAN),
    ("C3", None, None, "DELETE", JAN),
    (None, None, None, "delete", JAN),
    ("C1", None, None, "delete", FEB),
    ("C3", "three", "z", "update", FEB),
    (None, "nameless", None, "update", FEB),
    ("C4", "four", "z", "upsert", FEB),
    ("C5", "five", "z", "upsert", FEB),
    ("C5", "five", "z", None, FEB),
]


@pytest.fixture
def snapshot(spark):
    return spark.createDataFrame(SNAPSHOT, "contact_center_id string, contact_center_name string, location string")


@pytest.fixture
def changes(spark):
    return spark.createDataFrame(
        CHANGES, "contact_center_id string, contact_center_name string, location string, action string, source_file string"
    )


def found(df) -> set[tuple]:
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_invalid_actions_are_counted_per_spelling(changes):
    log = CONTACT_CENTERS.changes_name
    assert found(audits.invalid_actions(changes, CONTACT_CENTERS)) == {(log, FEB, "upsert", 2), (log, FEB, None, 1)}


def test_conflicting_actions_within_a_file(changes):
    valid = changes.where("action <> 'upsert'")
    assert found(audits.conflicting_changes(valid, CONTACT_CENTERS)) == {
        (CONTACT_CENTERS.changes_name, JAN, "C1", ("update", "delete"), "update", 2)
    }


def test_changes_for_keys_absent_before_their_file(snapshot, changes):
    valid = changes.where("action <> 'upsert'")
    # In January only C3 is absent; by February it still is, and the null key has been deleted.
    assert found(audits.changes_for_absent_keys(snapshot, valid, CONTACT_CENTERS)) == {
        (CONTACT_CENTERS.name, JAN, "delete", 3, 1),
        (CONTACT_CENTERS.name, JAN, "update", 1, 0),
        (CONTACT_CENTERS.name, FEB, "delete", 1, 0),
        (CONTACT_CENTERS.name, FEB, "update", 2, 2),
    }


def test_duplicate_snapshot_keys(snapshot):
    assert found(audits.duplicate_keys(snapshot, CONTACT_CENTERS)) == {(CONTACT_CENTERS.name, "C2", 3, 2)}


def test_orphans_are_counted_per_column_and_value(spark, snapshot):
    fact = spark.createDataFrame(
        [("C1", "a"), ("C9", "a"), ("C9", "b"), (None, "C1")], "contact_center_id string, other_center string"
    )
    references = [(c, snapshot, "contact_center_id") for c in fact.columns]
    assert found(orphan_references(fact, references)) == {
        ("contact_center_id", "C9", 2), ("contact_center_id", None, 1), ("other_center", "a", 2), ("other_center", "b", 1),
    }
