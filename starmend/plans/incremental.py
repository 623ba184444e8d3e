"""Incremental refresh: keep the replayed state between runs and merge only new change files.

A run lists the change files not yet in the state's log, checks all of their
actions (raising before any write), and merges them into the partitions of the
state that hold their keys (:mod:`starmend.plans.state`). The ``Unknown`` fill
is not baked into the state: the log says whether some applied file triggered
it, and it is applied when the final tables are published. So merging files in
several runs, in whatever order, gives the rows of one replay over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmend.operators.changes import summarize_many
from starmend.plans.refresh import Replayed, check_inputs, publish_star
from starmend.plans.state import TableState, append_log, apply_changes, as_table, read_log, state_rows, table_states
from starmend.schema import SOURCE_FILE, TABLES
from starmend.sources.files import check_format


def new_changes(changes: DataFrame, state: TableState) -> DataFrame:
    """Change rows of files not applied yet (a ``NOT IN`` filter the Parquet scan can use)."""
    if not state.applied:
        return changes
    return changes.where(~F.col(SOURCE_FILE).isin(*sorted(state.applied)))


def merge_new_files(
    spark: SparkSession,
    snapshots: dict[str, DataFrame],
    changes: dict[str, DataFrame],
    state_dir: str,
    partitions: int = 0,
) -> dict[str, TableState]:
    """Apply every change file not yet in the log to the kept state; returns the new states.

    ``partitions`` is the number of partitions that each table is kept in from
    the first run on; 0 means one.
    """
    check_inputs(snapshots, changes)
    states = table_states(read_log(spark, state_dir))
    pending = {n: new_changes(changes[n], states[n]) for n in TABLES}
    summaries = summarize_many({n: (pending[n], TABLES[n]) for n in TABLES})
    for s in summaries.values():
        s.raise_if_invalid()
    log_rows = []
    for name, spec in TABLES.items():
        state, summary = states[name], summaries[name]
        if state.version < 0:
            state.partitions = partitions
        elif summary.rows == 0:
            continue
        log_rows += apply_changes(spark, state_dir, state, snapshots[name], pending[name], spec, summary)
    if not log_rows:
        return states
    append_log(spark, state_dir, log_rows)
    return table_states(read_log(spark, state_dir))


def current_tables(spark: SparkSession, state_dir: str, states: dict[str, TableState]) -> dict[str, DataFrame]:
    """The kept state of every table with the ``Unknown`` fill applied where it is due."""
    return {n: as_table(state_rows(spark, state_dir, s), TABLES[n], s.fills) for n, s in states.items()}


def incremental_refresh(
    spark: SparkSession,
    snapshots: dict[str, DataFrame],
    changes: dict[str, DataFrame],
    state_dir: str,
    out_dir: str,
    fmt: str = "parquet",
    partitions: int = 0,
) -> dict[str, DataFrame]:
    """Merge newly arrived change files into the kept state and publish the four final tables."""
    check_format(fmt)
    states = merge_new_files(spark, snapshots, changes, state_dir, partitions)
    tables = current_tables(spark, state_dir, states)
    return publish_star(spark, Replayed(tables, {}), out_dir, fmt)
