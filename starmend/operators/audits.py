"""Audits of change logs and snapshots: what the replay will do before it does it.

All of these are aggregations. Where a count of distinct values is needed,
the rows are first reduced per (group, value) and then counted per group, so
a hot key is absorbed by partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmend.functions.actions import (
    ADD,
    DELETE,
    UPDATE,
    action_priority,
    fills_text,
    is_valid_action,
    normalize_action,
)
from starmend.functions.times import local_month, parse_utc
from starmend.operators.sizing import broadcast_if_small
from starmend.schema import ACTION, SOURCE_FILE, TableSpec
from starmend.sources.batches import batch_month, month_selected, parse_months


def normalize_action_counts(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Per raw action spelling (null included): its normalised form and row count."""
    return (
        changes.groupBy(F.col(ACTION).alias("raw_action"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit(spec.changes_name).alias("table"),
            "raw_action",
            normalize_action(F.col("raw_action")).alias("action"),
            "rows",
        )
    )


def invalid_actions(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Per file and raw action whose normalised form is not add, update or delete."""
    bad = changes.where(~is_valid_action(normalize_action(F.col(ACTION))))
    return bad.groupBy(SOURCE_FILE, F.col(ACTION).alias("raw_action")).agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.lit(spec.changes_name).alias("table"), SOURCE_FILE, "raw_action", "rows")


def batch_files(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Per change file: its month, its 1-based place in the replay order, and its rows."""
    per_file = changes.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"))
    # One row per file: ordering the file list is metadata-sized work.
    order = F.row_number().over(Window.orderBy(F.col(SOURCE_FILE)))
    return per_file.select(
        F.lit(spec.changes_name).alias("table"),
        SOURCE_FILE,
        batch_month(F.col(SOURCE_FILE)).alias("batch_month"),
        order.cast("int").alias("batch_order"),
        F.col("rows").cast("long").alias("rows"),
    )


def month_filter_files(changes: DataFrame, spec: TableSpec, months: str) -> DataFrame:
    """Change files chosen by a month list, with their row counts."""
    chosen = parse_months(months)
    per_file = changes.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.where(month_selected(chosen)).select(
        F.lit(spec.changes_name).alias("table"),
        SOURCE_FILE,
        batch_month(F.col(SOURCE_FILE)).alias("batch_month"),
        F.col("rows").cast("long").alias("rows"),
    )


def change_batch_summary(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Per file and normalised action: rows, distinct non-null keys, null-key rows, fill flag."""
    act = normalize_action(F.col(ACTION))
    per_key = changes.groupBy(SOURCE_FILE, act.alias("action"), F.col(spec.key).alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_action = per_key.groupBy(SOURCE_FILE, "action").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("k").cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_key_rows"),
    )
    # At most a few rows per file, so the per-file window is small.
    fills = F.max(F.coalesce(fills_text(F.col("action")), F.lit(False))).over(Window.partitionBy(SOURCE_FILE))
    return per_action.select(
        F.lit(spec.changes_name).alias("table"),
        SOURCE_FILE,
        "action",
        "rows",
        "distinct_keys",
        "null_key_rows",
        fills.alias("fills"),
    )


def conflicting_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys with two or more different actions inside one file, and the winning action."""
    act = normalize_action(F.col(ACTION))
    per_key = changes.groupBy(SOURCE_FILE, F.col(spec.key).alias("key_value")).agg(
        F.max((act == ADD).cast("int")).alias("has_add"),
        F.max((act == UPDATE).cast("int")).alias("has_update"),
        F.max((act == DELETE).cast("int")).alias("has_delete"),
        F.count(F.lit(1)).alias("rows"),
    )
    kinds = F.col("has_add") + F.col("has_update") + F.col("has_delete")
    actions = F.filter(
        F.array(
            F.when(F.col("has_add") == 1, F.lit(ADD)),
            F.when(F.col("has_update") == 1, F.lit(UPDATE)),
            F.when(F.col("has_delete") == 1, F.lit(DELETE)),
        ),
        lambda x: x.isNotNull(),
    )
    winner = F.when(F.col("has_add") == 1, F.lit(ADD)).when(F.col("has_update") == 1, F.lit(UPDATE)).otherwise(F.lit(DELETE))
    return per_key.where(kinds >= 2).select(
        F.lit(spec.changes_name).alias("table"),
        SOURCE_FILE,
        F.col("key_value").cast("string").alias("key_value"),
        actions.alias("actions"),
        winner.alias("winner"),
        F.col("rows").cast("long").alias("rows"),
    )


def duplicate_keys(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Snapshot keys held by two or more rows (null is one key), with distinct whole rows.

    Keys held twice or more are found first from the key column alone (a
    partial aggregation); only their rows are then reduced per whole row,
    which spreads a hot key over many tasks, and counted per key.
    """
    key = spec.key
    repeated = (
        snapshot.groupBy(F.col(key).alias("_dk"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_dk")
    )
    rows = snapshot.join(broadcast_if_small(repeated), snapshot[key].eqNullSafe(F.col("_dk")), "left_semi")
    per_row = rows.groupBy(*snapshot.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(F.col(spec.key).alias("key_value")).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(spec.name).alias("table"), F.col("key_value").cast("string").alias("key_value"), "rows", "distinct_rows"
    )


def changes_for_absent_keys(snapshot: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Per file and action: rows, and rows whose key is absent from the state before the file.

    A key is present before file f when the last earlier file touching it left
    it there (its winning action was add or update), or, if no earlier file
    touched it, when the snapshot holds it. That needs only one row per (key,
    file), ordered per key, instead of replaying the table once per file; the
    row carries its count per action.
    """
    act = normalize_action(F.col(ACTION))
    per_action = changes.groupBy(F.col(spec.key).alias("k"), SOURCE_FILE, act.alias("action")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_file = per_action.groupBy("k", SOURCE_FILE).agg(
        F.max(action_priority(F.col("action"))).alias("win"), F.collect_list(F.struct("action", "n")).alias("counts")
    )
    before = F.lag("win").over(Window.partitionBy("k").orderBy(SOURCE_FILE))
    held = snapshot.select(F.col(spec.key).alias("sk")).distinct().withColumn("in_snapshot", F.lit(True))
    state = per_file.withColumn("before", before).join(held, F.col("k").eqNullSafe(F.col("sk")), "left")
    present = F.coalesce(F.col("before") >= 2, F.col("in_snapshot"), F.lit(False))
    each = state.select(SOURCE_FILE, present.alias("present"), F.inline("counts"))
    return each.groupBy(SOURCE_FILE, "action").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("present"), F.col("n"))), F.lit(0)).cast("long").alias("absent_rows"),
    ).select(F.lit(spec.name).alias("table"), SOURCE_FILE, "action", "rows", "absent_rows")


def late_changes(changes: DataFrame) -> DataFrame:
    """Adds and updates whose Eastern end month precedes their file's month."""
    act = normalize_action(F.col(ACTION))
    rows = changes.where(act.isin(ADD, UPDATE))
    grouped = rows.groupBy(
        SOURCE_FILE,
        act.alias("action"),
        local_month(parse_utc(F.col("interaction_end"))).alias("restated_month"),
    ).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    bm = batch_month(F.col(SOURCE_FILE))
    file_month = F.when(bm.isNotNull(), F.concat(F.substring(bm, 1, 4), F.lit("-"), F.substring(bm, 5, 2)))
    return grouped.select(
        SOURCE_FILE,
        "action",
        "restated_month",
        file_month.alias("file_month"),
        (F.col("restated_month") < file_month).alias("is_late"),
        "rows",
    )


def malformed_times(df: DataFrame, spec: TableSpec, table: str) -> DataFrame:
    """One row per row and time column whose non-null text is not an instant."""
    src = F.col(SOURCE_FILE) if SOURCE_FILE in df.columns else F.lit(None).cast("string")
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in spec.time_columns])
    )
    stacked = df.select(src.alias(SOURCE_FILE), F.col(spec.key).alias(spec.key), cells.alias("cell"))
    return stacked.where(
        F.col("cell.raw_value").isNotNull() & parse_utc(F.col("cell.raw_value")).isNull()
    ).select(
        F.lit(table).alias("table"),
        SOURCE_FILE,
        spec.key,
        "cell.column_name",
        "cell.raw_value",
    )
