"""Replay of change files (add, update, delete) over a table snapshot.

Rules of the replay, per table with one key column:

* Files apply in ascending code-point order of ``source_file``.
* Inside one file, deletes remove every row with their key, then updates
  replace every row with their key, then adds do the same. So per key the
  last file touching it decides, and there add beats update beats delete,
  whatever the row order.
* A replacement keeps every change row of that key and winning action, exact
  repeats included; untouched snapshot rows stay, repeats too.
* Keys match exactly and a null key matches a null key.
* An update is a full row image, not a patch.
* If any applied file holds an add or update, null text becomes ``Unknown``.

Instead of looping over files (three joins per file), the replay is one plan:
for every key in the change log, find the winning ``(source_file, priority)``
with a partial aggregation, keep the change rows that carry it (dropping
deletes), and anti-join the snapshot against the changed keys. The number of
joins does not grow with the number of files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmend.functions.actions import (
    ADD,
    DELETE,
    UPDATE,
    VALID_ACTIONS,
    action_priority,
    is_valid_action,
    normalize_action,
)
from starmend.functions.times import parse_utc
from starmend.operators.sizing import ROW_OVERHEAD, broadcast_limit
from starmend.schema import ACTION, SOURCE_FILE, StarSchemaError, TableSpec, require_columns
from starmend.sources.locations import shared_root

UNKNOWN = "Unknown"
_ORDER = "_replay_order"
_WIN = "_replay_winner"
_WKEY = "_replay_key"


class InvalidActionError(StarSchemaError):
    """A change row's action is not add, update or delete after normalising."""


@dataclass
class ChangeSummary:
    """What one small aggregate job learns about a change log before the replay."""

    table: str
    rows_by_file_action: dict[tuple[str, str], int] = field(default_factory=dict)
    # (file, spelling, rows) of every invalid action.
    invalid: list[tuple[str | None, str, int]] = field(default_factory=list)
    max_key_bytes: int = 0

    @property
    def rows(self) -> int:
        return sum(self.rows_by_file_action.values())

    @property
    def fills(self) -> bool:
        """True when some file holds an add or update, which triggers the fill."""
        return any(a in (ADD, UPDATE) for _, a in self.rows_by_file_action)

    @property
    def filling_files(self) -> set[str]:
        return {f for f, a in self.rows_by_file_action if a in (ADD, UPDATE)}

    @property
    def files(self) -> list[str]:
        return sorted({f or "" for f, _ in self.rows_by_file_action})

    def raise_if_invalid(self) -> None:
        if self.invalid:
            shown = ", ".join(
                f"{raw} in {src!r} ({n} rows)" for src, raw, n in self.invalid
            )
            raise InvalidActionError(
                f"Invalid action(s) found in {self.table} changes: {shown}; "
                f"allowed are {', '.join(VALID_ACTIONS)}"
            )


def _summary_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    require_columns(changes, spec.changes_name, [ACTION, spec.key])
    norm = normalize_action(F.col(ACTION))
    valid = is_valid_action(norm)
    src = F.col(SOURCE_FILE) if SOURCE_FILE in changes.columns else F.lit(None).cast("string")
    return (
        changes.select(
            src.alias("src"),
            F.when(valid, norm).alias("action"),
            F.when(~valid, F.coalesce(F.col(ACTION), F.lit("<null>"))).alias("raw"),
            (~valid).alias("bad"),
            F.octet_length(F.col(spec.key)).alias("key_bytes"),
        )
        .groupBy("src", "action", "bad", "raw")
        .agg(F.count(F.lit(1)).alias("n"), F.max("key_bytes").alias("key_bytes"))
        .withColumn("log", F.lit(spec.changes_name))
    )


def summarize_many(logs: dict[str, tuple[DataFrame, TableSpec]]) -> dict[str, ChangeSummary]:
    """:func:`summarize_changes` for several change logs in one aggregate job.

    The result has three rows per change file at most, and one for each distinct
    spelling of an invalid action, all of which the error has to name.
    """
    if not logs:
        return {}
    parts = [_summary_rows(df, spec) for df, spec in logs.values()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out = {name: ChangeSummary(table=spec.changes_name) for name, (_, spec) in logs.items()}
    by_log = {spec.changes_name: out[name] for name, (_, spec) in logs.items()}
    for r in union.collect():
        s = by_log[r["log"]]
        if r["bad"]:
            s.invalid.append((r["src"], repr(r["raw"]), int(r["n"])))
        else:
            s.rows_by_file_action[(r["src"], r["action"])] = int(r["n"])
            s.max_key_bytes = max(s.max_key_bytes, int(r["key_bytes"] or 0))
    for s in out.values():
        s.invalid.sort(key=lambda t: (str(t[0]), str(t[1])))
    return out


def summarize_changes(changes: DataFrame, spec: TableSpec) -> ChangeSummary:
    """Rows per (file, normalised action), the invalid actions, and the longest key."""
    return summarize_many({spec.name: (changes, spec)})[spec.name]


def normalized(changes: DataFrame) -> DataFrame:
    """The change rows with ``action`` lower-cased and stripped of outer white space."""
    return changes.withColumn(ACTION, normalize_action(F.col(ACTION)))


def split_by_action(changes: DataFrame, action: str) -> DataFrame:
    """Change rows of one normalised action, without ``action`` and ``source_file``."""
    rows = normalized(changes).where(F.col(ACTION) == action)
    return rows.drop(ACTION, SOURCE_FILE)


def matches_key(left: DataFrame, key: str, right_key: str) -> Column:
    """Join condition on equal keys, where null equals null."""
    return left[key].eqNullSafe(F.col(right_key))


def text_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """String columns that the fill touches: every text column except time text."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in spec.time_columns
    ]


def fill_unknown(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Null text becomes ``Unknown``; dates, numbers and time text keep their nulls."""
    fill = set(text_columns(df, spec))
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) if c in fill else F.col(c)
            for c in df.columns
        ]
    )


def delete_keys(base: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``base`` whose key equals none of ``keys[key]``; null matches null."""
    k = keys.select(F.col(key).alias(_WKEY)).distinct()
    return base.join(k, matches_key(base, key, _WKEY), "left_anti")


def replace_keys(base: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``base`` whose key is not in ``rows``, plus every row of ``rows``.

    This is both the update (replace or insert) and the add (insert or replace).
    """
    kept = delete_keys(base, rows, key)
    return kept.unionByName(rows, allowMissingColumns=True)


def output_columns(
    snapshot: DataFrame, changes: DataFrame, summary: ChangeSummary | None = None
) -> list[str]:
    """Snapshot columns, then columns that only change rows carry.

    A new column is kept only when a file holding adds or updates brings it; as
    all rows of one change DataFrame share a schema, that means any such file.
    """
    extra = [c for c in changes.columns if c not in snapshot.columns and c not in (ACTION, SOURCE_FILE)]
    if summary is not None and not summary.fills:
        extra = []
    return list(snapshot.columns) + extra


def find_winners(changes: DataFrame, key: str, summary: ChangeSummary, order: str, as_key: str, as_order: str) -> DataFrame:
    """Per changed key the greatest ``order``: broadcast if it is small, else stored once in the checkpoint folder."""
    winners = changes.groupBy(F.col(key).alias(as_key)).agg(F.max(order).alias(as_order))
    shared_root(winners.sparkSession)  # asked for whatever the size, so that small and large logs need the same
    # At most one winner per change row: bound its size by the row count.
    bound = summary.rows * (summary.max_key_bytes + ROW_OVERHEAD + 16)
    if bound <= broadcast_limit(winners.sparkSession):
        return F.broadcast(winners)
    # Too big to broadcast: several joins read the winners, so they are
    # materialized once in the shared checkpoint folder, which also cuts
    # the lineage back to the change log and keeps their hash partitioning.
    # The hint keeps the planner from broadcasting them all the same: it takes
    # their size from compressed files, many times less than they need in memory.
    return winners.checkpoint(eager=True).hint("merge")


def replay(
    snapshot: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    summary: ChangeSummary | None = None,
    fill: bool | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Current rows after applying every change file in ``changes`` to ``snapshot``.

    ``changes`` holds the spec's columns (any subset, any order), ``action`` in
    raw form, and ``source_file``. ``summary`` is the result of
    :func:`summarize_changes` when the caller already has it; the replay raises
    :class:`InvalidActionError` before building anything if an action is invalid.
    ``fill`` forces the ``Unknown`` fill on or off; by default it follows the rule.
    """
    require_columns(snapshot, spec.name, [spec.key])
    if summary is None:
        summary = summarize_changes(changes, spec)
    summary.raise_if_invalid()
    do_fill = summary.fills if fill is None else fill
    cols = columns or output_columns(snapshot, changes, summary)
    if summary.rows == 0:
        out = snapshot.select(*[c for c in cols if c in snapshot.columns])
    else:
        key = spec.key
        ch = normalized(changes)
        if SOURCE_FILE not in ch.columns:
            ch = ch.withColumn(SOURCE_FILE, F.lit(""))
        ch = ch.withColumn(_ORDER, replay_order(summary.files))
        winners = find_winners(ch, key, summary, _ORDER, _WKEY, _WIN)
        survivors = snapshot.join(winners, matches_key(snapshot, key, _WKEY), "left_anti")
        kept = (
            ch.join(winners, matches_key(ch, key, _WKEY), "inner")
            .where((F.col(_ORDER) == F.col(_WIN)) & (F.col(ACTION) != DELETE))
        )
        types = {f.name: f.dataType for f in ch.schema.fields}
        types.update({f.name: f.dataType for f in snapshot.schema.fields})

        def aligned(df: DataFrame) -> list:
            return [
                F.col(c).cast(types[c]).alias(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
                for c in cols
            ]

        survivors = survivors.select(*aligned(survivors))
        kept = kept.select(*aligned(kept))
        out = survivors.unionByName(kept)
    return fill_unknown(out, spec) if do_fill else out


def replay_order(files: list[str]) -> Column:
    """Integer that orders change rows for the replay: file position, then action priority.

    The file list is the sorted set of change files (metadata, one entry per
    file), so the order is a plain ``int`` and the winner per key is a hash
    aggregation rather than a sort of structs.
    """
    position = F.try_element_at(
        F.create_map(*[x for i, f in enumerate(files) for x in (F.lit(f), F.lit(i))]),
        F.col(SOURCE_FILE),
    ) if files else F.lit(None).cast("int")
    return F.coalesce(position, F.lit(-1)) * 4 + action_priority(F.col(ACTION))


def parse_time_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Time text of the spec's time columns as instants; unreadable text becomes null."""
    return df.select(
        *[parse_utc(F.col(c)).alias(c) if c in spec.time_columns else F.col(c) for c in df.columns]
    )
