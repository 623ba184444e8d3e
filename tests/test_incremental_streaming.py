"""Incremental refresh and streaming replay equal one replay over all files, across restarts."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmend.operators.changes import replay, summarize_changes
from starmend.plans.incremental import incremental_refresh, merge_new_files
from starmend.plans.state import as_table, from_snapshot, merge_rows, read_log, state_rows, version_path
from starmend.schema import CONTACT_CENTERS, TABLES
from starmend.sources.locations import new_run_folder
from starmend.streaming import ChangeStream, announce

SNAP = "contact_center_id string, contact_center_name string, location string"
CHANGES = SNAP + ", action string, source_file string"
FILES = ["contact_centers_delta_202601.csv", "contact_centers_delta_202602.csv", "contact_centers_delta_202603.csv"]
SNAPSHOT = [("C1", "one", None), ("C2", "two", "y"), (None, "nameless", "z"), ("C3", "dup", "w"), ("C3", "dup", "w")]
CHANGE_ROWS = [
    ("C1", None, None, "delete", FILES[0]),
    ("C4", "four", "q", "Add ", FILES[0]),
    ("C2", "two v2", "y", "update", FILES[1]),
    ("C2", None, None, "delete", FILES[1]),
    ("C1", "one back", None, "update", FILES[2]),
    ("C4", None, None, "DELETE", FILES[2]),
    (None, "still nameless", "z", "add", FILES[2]),
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def expected(spark):
    return rows(replay(spark.createDataFrame(SNAPSHOT, SNAP), spark.createDataFrame(CHANGE_ROWS, CHANGES), CONTACT_CENTERS))


def land(folder: str, files: list[str], start: int = 0, extra=None, part: str = "") -> None:
    os.makedirs(folder, exist_ok=True)
    names = [c.split()[0] for c in CHANGES.split(", ")]
    for i, f in enumerate(files):
        data = [r for r in (extra or CHANGE_ROWS) if r[4] == f]
        table = pa.table({n: [r[j] for r in data] for j, n in enumerate(names)}, schema=pa.schema([(n, pa.string()) for n in names]))
        path = os.path.join(folder, f"{f}{part}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def test_incremental_two_runs_equal_one_replay(spark):
    run = new_run_folder(spark, "inc-test")
    snapshots = {t: spark.createDataFrame([], TABLES[t].schema) for t in TABLES}
    changes = {t: spark.createDataFrame([], TABLES[t].schema.add("action", "string").add("source_file", "string")) for t in TABLES}
    snapshots["contact_centers"] = spark.createDataFrame(SNAPSHOT, SNAP)
    all_changes = spark.createDataFrame(CHANGE_ROWS, CHANGES)
    changes["contact_centers"] = all_changes.where(F.col("source_file") < FILES[2])
    incremental_refresh(spark, snapshots, changes, f"{run}/state", f"{run}/out")
    changes["contact_centers"] = all_changes
    out = incremental_refresh(spark, snapshots, changes, f"{run}/state", f"{run}/out")
    assert rows(out["contact_centers"]) == expected(spark)
    log_before = len(read_log(spark, f"{run}/state"))
    again = incremental_refresh(spark, snapshots, changes, f"{run}/state", f"{run}/out")
    assert rows(again["contact_centers"]) == expected(spark)
    assert len(read_log(spark, f"{run}/state")) == log_before


def _stream(spark, run):
    schema = spark.createDataFrame([], CHANGES).schema
    s = ChangeStream(spark, spark.createDataFrame(SNAPSHOT, SNAP), f"{run}/state", CONTACT_CENTERS)
    return s, schema


def test_stream_restart_applies_each_file_once(spark, tmp_path):
    run = new_run_folder(spark, "stream-test")
    landing = str(tmp_path / "landing")
    land(landing, FILES[:2])
    s, schema = _stream(spark, run)
    s.start(landing, f"{run}/ckpt", schema).awaitTermination()
    first = rows(s.current())
    assert first == rows(
        replay(spark.createDataFrame(SNAPSHOT, SNAP), spark.createDataFrame(CHANGE_ROWS[:4], CHANGES), CONTACT_CENTERS)
    )
    land(landing, FILES[2:], start=10)
    s2, _ = _stream(spark, run)
    s2.start(landing, f"{run}/ckpt", schema).awaitTermination()
    assert rows(s2.current()) == expected(spark)
    applied = sorted(s2.state().applied)
    assert applied == FILES
    s3, _ = _stream(spark, run)
    s3.start(landing, f"{run}/ckpt", schema).awaitTermination()
    assert s3.state().version == s2.state().version


def test_stream_takes_late_files_and_files_in_parts(spark, tmp_path):
    run = new_run_folder(spark, "stream-late")
    landing = str(tmp_path / "landing")
    land(landing, [FILES[1]], extra=CHANGE_ROWS[2:3], part="-1")
    land(landing, [FILES[2]], start=1)
    s, schema = _stream(spark, run)
    s.start(landing, f"{run}/ckpt", schema).awaitTermination()
    # A version without a log entry, as a run leaves it that stops in between, does not count.
    left = version_path(f"{run}/state", CONTACT_CENTERS.name, s.state().version + 1)
    spark.createDataFrame(SNAPSHOT[:1], SNAP).write.parquet(left)
    land(landing, [FILES[1]], start=2, extra=CHANGE_ROWS[3:4], part="-2")
    land(landing, [FILES[0]], start=3)
    again, _ = _stream(spark, run)
    again.start(landing, f"{run}/ckpt", schema).awaitTermination()
    assert rows(again.current()) == expected(spark)
    # Another checkpoint folder reads every landed file anew; none is applied twice.
    again.start(landing, f"{run}/ckpt2", schema).awaitTermination()
    assert rows(again.current()) == expected(spark)


def test_stream_stops_on_invalid_action(spark, tmp_path):
    run = new_run_folder(spark, "stream-bad")
    landing = str(tmp_path / "landing")
    bad = [("C9", "x", "y", "upsert", FILES[0])]
    land(landing, FILES[:1], extra=bad)
    s, schema = _stream(spark, run)
    q = s.start(landing, f"{run}/ckpt", schema)
    with pytest.raises(StreamingQueryException, match="upsert"):
        q.awaitTermination()


def test_a_small_file_rewrites_few_partitions(spark):
    folder = f"{new_run_folder(spark, 'state-test')}/state"
    snapshots = {t: spark.createDataFrame([], TABLES[t].schema) for t in TABLES}
    logs = {t: spark.createDataFrame([], TABLES[t].schema.add("action", "string").add("source_file", "string")) for t in TABLES}
    centers = [(f"C{i}", f"name {i}", None) for i in range(200)]
    snapshots["contact_centers"] = spark.createDataFrame(centers, SNAP)
    merge_new_files(spark, snapshots, logs, folder, partitions=16)
    small = [("C7", "seven", "x", "update", FILES[0]), ("C8", None, None, "delete", FILES[0])]
    logs["contact_centers"] = spark.createDataFrame(small, CHANGES)
    state = merge_new_files(spark, snapshots, logs, folder)["contact_centers"]
    assert state.partitions == 16
    written = set(os.listdir(version_path(folder.removeprefix("file:"), "contact_centers", 1)))
    assert 1 <= len([name for name in written if name.startswith("key_partition")]) <= 2
    assert 1 <= sum(v == 1 for v in state.places.values()) <= 2
    got = rows(as_table(state_rows(spark, folder, state), CONTACT_CENTERS, state.fills))
    assert got == rows(replay(snapshots["contact_centers"], logs["contact_centers"], CONTACT_CENTERS))
    # A file that empties its partition, and one that brings an earlier file's rows later.
    everything = [(f"C{i}", None, None, "delete", FILES[2]) for i in range(200)] + [("C9", "late", "y", "add", FILES[1])]
    logs["contact_centers"] = spark.createDataFrame(small + everything, CHANGES)
    state = merge_new_files(spark, snapshots, logs, folder)["contact_centers"]
    assert rows(as_table(state_rows(spark, folder, state), CONTACT_CENTERS, state.fills)) == Counter()


def test_a_file_is_stored_as_a_layer_until_there_are_many(spark, monkeypatch):
    folder = f"{new_run_folder(spark, 'layer-test')}/state"
    snapshots = {t: spark.createDataFrame([], TABLES[t].schema) for t in TABLES}
    logs = {t: spark.createDataFrame([], TABLES[t].schema.add("action", "string").add("source_file", "string")) for t in TABLES}
    snapshots["contact_centers"] = spark.createDataFrame(SNAPSHOT, SNAP)
    merge_new_files(spark, snapshots, logs, folder, partitions=1)
    stored = []
    monkeypatch.setattr("starmend.plans.state.MOST_LAYERS", 3)
    # The first file comes last, after the others have been merged.
    for arrived in (FILES[1:2], FILES[1:], [*FILES[1:], "contact_centers_z.csv"], [*FILES, "contact_centers_z.csv"]):
        made = [*CHANGE_ROWS, ("C5", "five", None, "add", "contact_centers_z.csv")]
        logs["contact_centers"] = spark.createDataFrame([r for r in made if r[4] in arrived], CHANGES)
        state = merge_new_files(spark, snapshots, logs, folder)["contact_centers"]
        stored.append(spark.read.parquet(version_path(folder, "contact_centers", state.version)).count())
        got = rows(as_table(state_rows(spark, folder, state), CONTACT_CENTERS, state.fills))
        assert got == rows(replay(snapshots["contact_centers"], logs["contact_centers"], CONTACT_CENTERS))
    # Two changes, three changes, all seven kept rows, two changes.
    assert stored == [2, 3, 7, 2]


@given(st.lists(st.tuples(st.sampled_from(["C1", "C2", None]), st.sampled_from(["add", "update", "delete"]), st.integers(0, 3)), min_size=1, max_size=9), st.randoms())
@settings(max_examples=12, deadline=None)
def test_parts_merged_in_any_order_equal_one_replay(spark, changes, order):
    """Every row is a part of its own, merged in random order."""
    snapshot = spark.createDataFrame(SNAPSHOT, SNAP)
    made = [(key, f"name {i}", None, action, f"contact_centers_{file}.csv") for i, (key, action, file) in enumerate(changes)]
    want = rows(replay(snapshot, spark.createDataFrame(made, CHANGES), CONTACT_CENTERS, fill=False))
    order.shuffle(made)
    kept, applied = from_snapshot(snapshot), set()
    for part in made:
        change = spark.createDataFrame([part], CHANGES)
        kept = merge_rows(kept, change, CONTACT_CENTERS, summarize_changes(change, CONTACT_CENTERS), applied)
        applied.add(part[4])
        kept = spark.createDataFrame(kept.collect(), kept.schema)
    assert rows(as_table(kept, CONTACT_CENTERS, False)) == want


def test_an_announced_file_in_three_parts_is_applied_once(spark, tmp_path):
    run = new_run_folder(spark, "stream-announced")
    for f in FILES:
        data = spark.createDataFrame([r for r in CHANGE_ROWS if r[4] == f], CHANGES)
        data.repartition(3).write.parquet(f"{run}/landing/{f}")
    s, schema = _stream(spark, run)
    # The first file is complete; the second lies there unannounced.
    announce(spark, f"{run}/arrivals", f"{run}/landing/{FILES[0]}")
    s.start(f"{run}/arrivals", f"{run}/ckpt", schema, announced=True).awaitTermination()
    assert (s.state().version, s.state().applied) == (1, {FILES[0]})
    for f in (FILES[1], FILES[1], FILES[2]):
        announce(spark, f"{run}/arrivals", f"{run}/landing/{f}")
    s.start(f"{run}/arrivals", f"{run}/ckpt", schema, announced=True).awaitTermination()
    assert s.state().version == 3 and rows(s.current()) == expected(spark)


def test_a_table_in_one_partition_is_stored_without_a_shuffle(spark):
    folder = f"{new_run_folder(spark, 'one-partition')}/state"
    made = spark.range(600).selectExpr("concat('C', id) as contact_center_id", "'x' as contact_center_name", "'y' as location")
    stream = ChangeStream(spark, made.repartition(3), folder, CONTACT_CENTERS)
    stream.initialize()
    # The three parts of the snapshot stay apart; a shuffle would make one small file of them.
    stored = version_path(folder.removeprefix("file:"), CONTACT_CENTERS.name, 0)
    assert [n for n in os.listdir(stored) if n.startswith("key")] == ["key_partition=0"]
    assert len([n for n in os.listdir(f"{stored}/key_partition=0") if n.endswith(".parquet")]) == 3
    assert stream.current().count() == 600
