"""The replayed state of tables, kept between runs in partitions by key hash.

The state of a table is a compacted change log: for each key the rows of the
file and action that decide it, deletes included, and the untouched snapshot
rows, which have neither. As every row knows its file and action, change files
can be merged in any order, and a file in several parts too; the result equals
one replay over all of them.

Folder layout::

    <state>/tables/<table>/state_version=3/key_partition=17/   rows of one partition
    <state>/applied_files/                                     Parquet log, a row per applied file

A merge adds the rows of the new files to the partitions that hold their keys,
as a further layer; readers keep the rows that decide each key. A partition with
MOST_LAYERS layers is written anew instead, as one. A table has one partition
unless the caller asks for more: its rows are then stored where they are read,
while several partitions need a shuffle for each layer, which pays where the
files are small and each one touches few of the partitions. The log says which partitions
each version wrote. It is appended to last, which commits the version: what a run
leaves behind that dies before is not referred to, and the next run replaces it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmend.functions.actions import DELETE
from starmend.operators.changes import (
    ChangeSummary,
    fill_unknown,
    find_winners,
    matches_key,
    normalized,
    output_columns,
    replay_order,
    summarize_changes,
)
from starmend.schema import ACTION, SOURCE_FILE, TABLES, TableSpec

# ``part`` is the path of a landed file, which a stream applies one by one; null in refresh runs.
LOG_SCHEMA = (
    "table string, source_file string, version int, fills boolean, part string, "
    "partitions int, written array<int>, schema string, added boolean"
)
VERSION = "state_version"
PARTITION = "key_partition"
MOST_LAYERS = 12
_ORDER, _WIN, _WKEY, _NEW = "_state_order", "_state_winner", "_state_key", "_state_new"


@dataclass
class TableState:
    """What the log says about one table."""

    table: str
    version: int = -1
    applied: set[str] = field(default_factory=set)
    fills: bool = False
    parts: set[str] = field(default_factory=set)
    # Number of partitions (0: not yet decided), the version that last wrote to each, and all that hold its rows.
    partitions: int = 0
    places: dict[int, int] = field(default_factory=dict)
    layers: dict[int, list[int]] = field(default_factory=dict)
    # Files that the first layers may hold rows of.
    merged: set[str] = field(default_factory=set)
    schema: T.StructType | None = None


def _log_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/applied_files"


def _table_path(state_dir: str, table: str) -> str:
    return f"{state_dir.rstrip('/')}/tables/{table}"


def version_path(state_dir: str, table: str, version: int) -> str:
    return f"{_table_path(state_dir, table)}/{VERSION}={version}"


def read_log(spark: SparkSession, state_dir: str) -> list:
    """Rows of the applied-files log (one per applied file); empty before the first run."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(state_dir)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def append_log(spark: SparkSession, state_dir: str, rows: list[dict]) -> None:
    """Commit the versions that ``rows`` name."""
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(state_dir))


def table_states(log: list) -> dict[str, TableState]:
    states = {t: TableState(t) for t in TABLES}
    for r in sorted(log, key=lambda r: r["version"]):
        s = states[r["table"]]
        s.version, s.partitions, s.schema = r["version"], r["partitions"], T.StructType.fromJson(json.loads(r["schema"]))
        s.places.update(dict.fromkeys(r["written"], r["version"]))
        for partition in r["written"]:
            below = s.layers.get(partition, []) if r["added"] else []
            s.layers[partition] = [*(v for v in below if v != r["version"]), r["version"]]
        if r["source_file"] is not None:
            s.applied.add(r["source_file"])
        if not r["added"]:
            s.merged |= s.applied
        if r["part"] is not None:
            s.parts.add(r["part"])
        s.fills = s.fills or r["fills"]
    return states


def key_partition(key: Column, partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def stored_rows(
    spark: SparkSession, state_dir: str, state: TableState, only: set[int] | None = None, layers: slice = slice(None)
) -> DataFrame:
    """Rows in some or all layers, also those that later ones replace; one scan that skips other partitions."""
    chosen: dict[int, list[int]] = {}
    for partition, versions in state.layers.items():
        if only is None or partition in only:
            for version in versions[layers]:
                chosen.setdefault(version, []).append(partition)
    if not chosen:
        return spark.createDataFrame([], state.schema)
    schema = T.StructType([*state.schema.fields, T.StructField(VERSION, T.IntegerType()), T.StructField(PARTITION, T.IntegerType())])
    paths = [version_path(state_dir, state.table, v) for v in sorted(chosen)]
    rows = spark.read.schema(schema).option("basePath", _table_path(state_dir, state.table)).parquet(*paths)
    held = F.lit(False)
    for version, partitions in chosen.items():
        held = held | ((F.col(VERSION) == version) & F.col(PARTITION).isin(*partitions))
    return rows.where(held).drop(VERSION, PARTITION)


def state_rows(
    spark: SparkSession,
    state_dir: str,
    state: TableState,
    only: set[int] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """The rows that decide their keys, with their action and file, of all partitions or of some.

    ``prepare`` may replace values other than the key, the action and the file
    by shorter ones, before layers are merged and so shuffled.
    """
    first = prepare(stored_rows(spark, state_dir, state, only, slice(1)))
    if all(len(v) == 1 for p, v in state.layers.items() if only is None or p in only):
        return first
    added, spec = prepare(stored_rows(spark, state_dir, state, only, slice(1, None))), TABLES[state.table]
    summary = summarize_changes(added, spec)
    return merge_rows(first, added, spec, summary, state.merged) if summary.rows else first


def as_table(rows: DataFrame, spec: TableSpec, fill: bool) -> DataFrame:
    """The table that kept rows stand for, with the ``Unknown`` fill if it is due."""
    table = rows.where(~F.col(ACTION).eqNullSafe(DELETE)).drop(ACTION, SOURCE_FILE)
    return fill_unknown(table, spec) if fill else table


def from_snapshot(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumns({ACTION: F.lit(None).cast("string"), SOURCE_FILE: F.lit(None).cast("string")})


def merge_rows(old: DataFrame, changes: DataFrame, spec: TableSpec, summary: ChangeSummary, applied: set[str]) -> DataFrame:
    """Kept rows after ``changes``: per key, those of the last file and its best action.

    ``old`` may be limited to the partitions that the changes' keys fall into.
    """
    key, names = spec.key, output_columns(old.drop(ACTION, SOURCE_FILE), changes, summary)
    files = sorted(applied | set(summary.files))

    types = {f.name: f.dataType for f in [*changes.schema.fields, *old.schema.fields]}
    names = [*names, ACTION, SOURCE_FILE]

    def ordered(rows: DataFrame) -> DataFrame:
        # Snapshot rows have no action and come before any change.
        return rows.withColumn(_ORDER, F.coalesce(replay_order(files), F.lit(-4)))

    def aligned(rows: DataFrame, new: bool) -> DataFrame:
        columns = ((F.col(n) if n in rows.columns else F.lit(None)).cast(types[n]).alias(n) for n in names)
        return rows.select(*columns, _ORDER, F.lit(new).alias(_NEW))

    new = ordered(normalized(changes).withColumn(SOURCE_FILE, F.coalesce(SOURCE_FILE, F.lit(""))))
    old = ordered(old)
    winners = find_winners(new, key, summary, _ORDER, _WKEY, _WIN)
    brought = aligned(new, True)
    if applied and summary.files[0] <= max(applied):
        # A new file comes before an applied one, which wins where both touch a key.
        beaten = old.join(winners, matches_key(old, key, _WKEY)).where(F.col(_ORDER) > F.col(_WIN))
        beaten = beaten.select(F.col(key).alias("_beaten")).distinct()
        brought = brought.join(beaten, matches_key(brought, key, "_beaten"), "left_anti")
    # Kept and new rows meet the winners in one join, so that these are shuffled once.
    rows = aligned(old, False).unionByName(brought)
    decides = F.when(F.col(_NEW), F.col(_ORDER) == F.col(_WIN)).otherwise(F.col(_WIN).isNull() | (F.col(_ORDER) >= F.col(_WIN)))
    return rows.join(winners, matches_key(rows, key, _WKEY), "left").where(decides).select(*names)


def added_rows(changes: DataFrame, schema: T.StructType, summary: ChangeSummary) -> DataFrame:
    """Change rows as a layer over kept rows of ``schema``, to which they may bring new columns."""
    rows = normalized(changes).withColumn(SOURCE_FILE, F.coalesce(SOURCE_FILE, F.lit("")))
    types = {f.name: f.dataType for f in [*rows.schema.fields, *schema.fields]}
    kept = [n for n in schema.names if n not in (ACTION, SOURCE_FILE)]
    new = [n for n in rows.columns if n not in schema.names] if summary.fills else []
    names = [*kept, *new, ACTION, SOURCE_FILE]
    return rows.select(*((F.col(n) if n in rows.columns else F.lit(None)).cast(types[n]).alias(n) for n in names))


def write_rows(rows: DataFrame, spec: TableSpec, state_dir: str, version: int, partitions: int) -> None:
    """Store a version: as it comes if there is one partition, else each partition in files of moderate size."""
    if partitions == 1:
        placed = rows.withColumn(PARTITION, F.lit(0))
    else:
        placed = rows.withColumn(PARTITION, key_partition(F.col(spec.key), partitions)).hint("rebalance", F.col(PARTITION))
    placed.write.mode("overwrite").option("compression", "zstd").partitionBy(PARTITION).parquet(version_path(state_dir, spec.name, version))


def apply_changes(
    spark: SparkSession,
    state_dir: str,
    state: TableState,
    snapshot: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    summary: ChangeSummary,
    parts: list[tuple[str, str]] | None = None,
) -> list[dict]:
    """Write the version that ``changes`` lead to, and return its log rows, which are still to be appended.

    The first version takes ``snapshot`` as its start. ``parts`` lists
    (source file, landed path) where files come in parts.
    """
    version, partitions, added = state.version + 1, state.partitions, False
    if state.version < 0:
        partitions = partitions or 1
        rows, touched = from_snapshot(snapshot), set(range(partitions))
    else:
        found = changes.select(key_partition(F.col(spec.key), partitions).alias("p")).distinct().collect()
        touched = {r["p"] for r in found}
        added = all(len(state.layers.get(p, [])) < MOST_LAYERS for p in touched)
        rows = added_rows(changes, state.schema, summary) if added else state_rows(spark, state_dir, state, touched)
    if summary.rows and not added:
        rows = merge_rows(rows, changes, spec, summary, state.applied)
    write_rows(rows, spec, state_dir, version, partitions)
    about = {
        "table": spec.name, "version": version, "partitions": partitions, "written": sorted(touched), "schema": rows.schema.json(),
        "added": added,
    }
    files = parts if parts is not None else [(f, None) for f in summary.files]
    filling = {f or "" for f in summary.filling_files}
    return [about | {"source_file": f, "fills": f in filling, "part": part} for f, part in files or [(None, None)]]
