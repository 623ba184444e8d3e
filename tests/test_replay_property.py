"""Property: the single-pass replay equals a plain file-by-file model of the rules."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmend.operators.changes import replay
from starmend.schema import CONTACT_CENTERS

SNAP = "contact_center_id string, contact_center_name string, location string"
CHANGES = SNAP + ", action string, source_file string"
KEYS = st.sampled_from(["A", "B", "C", None])
VALUES = st.sampled_from(["x", "y", None])
FILES = ["t_delta_202601.csv", "t_delta_202602.csv", "t_delta_202603.csv", "t_delta_backfill.csv"]


def model(snapshot, changes):
    """Apply files in name order; inside a file: deletes, then updates, then adds; fill at the end."""
    table = list(snapshot)
    fill = False
    for f in sorted({c[4] for c in changes}):
        batch = [c for c in changes if c[4] == f]
        deletes = {c[0] for c in batch if c[3] == "delete"}
        table = [r for r in table if r[0] not in deletes]
        for action in ("update", "add"):
            rows = [c[:3] for c in batch if c[3] == action]
            if rows:
                keys = {r[0] for r in rows}
                table = [r for r in table if r[0] not in keys] + rows
                fill = True
    if fill:
        table = [tuple("Unknown" if v is None else v for v in r) for r in table]
    return Counter(table)


rows_st = st.lists(st.tuples(KEYS, VALUES, VALUES), max_size=6)
changes_st = st.lists(
    st.tuples(KEYS, VALUES, VALUES, st.sampled_from(["add", "update", "delete"]), st.sampled_from(FILES)),
    max_size=10,
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshot=rows_st, changes=changes_st)
def test_replay_matches_file_by_file_model(spark, snapshot, changes):
    snap = spark.createDataFrame(snapshot, SNAP)
    ch = spark.createDataFrame(changes, CHANGES)
    got = Counter(tuple(r) for r in replay(snap, ch, CONTACT_CENTERS).collect())
    assert got == model(snapshot, changes)
