"""The monthly refresh of the star schema, and the report built on it.

``refresh`` replays the change files of every table over its snapshot,
repairs dangling fact references once, rewrites the fact's four time columns
as US Eastern text labelled with the offset, and publishes the four final
tables. All checks (required columns, valid actions) run before anything is
written. The dimensions are published first and read back, so the fact's
repair joins against stored tables with known sizes instead of recomputing
their replay.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmend.functions.times import local_label, localize_text, parse_utc
from starmend.operators.changes import UNKNOWN, ChangeSummary, parse_time_columns, replay, summarize_many
from starmend.operators.sizing import measured_bytes_many
from starmend.operators.integrity import repair_foreign_keys
from starmend.operators.reporting import sort_report, support_report
from starmend.schema import (
    ACTION,
    AGENTS,
    CONTACT_CENTERS,
    DIMENSIONS,
    INTERACTIONS,
    REPORT_SCHEMA,
    SERVICE_CATEGORIES,
    TABLES,
    StarSchemaError,
    TableSpec,
    require_columns,
)
from starmend.sources.batches import select_months
from starmend.sources.changefiles import load_star_csv
from starmend.sources.files import NULL_SPELLINGS, check_format, publish, read_published

FINAL_SUFFIX = "_final"
REPORT_NAME = "support_report"


@dataclass
class Replayed:
    """Replayed (unrepaired) tables and what the checks learned about each change log."""

    tables: dict[str, DataFrame]
    summaries: dict[str, ChangeSummary]
    sizes: dict[str, int] = field(default_factory=dict)


def check_inputs(snapshots: dict[str, DataFrame], changes: dict[str, DataFrame]) -> None:
    """Schema-only checks: each snapshot has its key, each change log an action column."""
    for name, spec in TABLES.items():
        require_columns(snapshots[name], name, [spec.key])
    for name, spec in TABLES.items():
        if name in changes:
            require_columns(changes[name], spec.changes_name, [ACTION])


def replay_all(
    snapshots: dict[str, DataFrame],
    changes: dict[str, DataFrame],
    months: str | frozenset[str] | None = None,
    measure: bool = True,
) -> Replayed:
    """Replay every table; raise on a bad column or action before building any plan.

    With ``measure``, the three replayed dimensions are sized in one job, so
    later joins can decide on broadcasting without measuring again.
    """
    check_inputs(snapshots, changes)
    selected = {n: select_months(c, months) for n, c in changes.items()}
    summaries = summarize_many({n: (selected[n], TABLES[n]) for n in selected})
    for s in summaries.values():
        s.raise_if_invalid()
    tables = {}
    for name, spec in TABLES.items():
        if name in selected:
            tables[name] = replay(snapshots[name], selected[name], spec, summaries[name])
        else:
            tables[name] = snapshots[name]
    sizes = measured_bytes_many({d.name: tables[d.name] for d in DIMENSIONS}) if measure else {}
    return Replayed(tables, summaries, sizes)


def fact_references(
    agents: DataFrame, centers: DataFrame, categories: DataFrame, sizes: dict[str, int] | None = None
):
    """``(fact column, dimension, key, size bound or None)`` for the fact's three references."""
    sizes = sizes or {}
    return [
        ("agent_id", agents, AGENTS.key, sizes.get(AGENTS.name)),
        ("contact_center_id", centers, CONTACT_CENTERS.key, sizes.get(CONTACT_CENTERS.name)),
        ("category_id", categories, SERVICE_CATEGORIES.key, sizes.get(SERVICE_CATEGORIES.name)),
    ]


def repair_fact(
    fact: DataFrame,
    agents: DataFrame,
    centers: DataFrame,
    categories: DataFrame,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    return repair_foreign_keys(fact, fact_references(agents, centers, categories, sizes))


BAD_TIME_MODES = ("null", "keep_column", "raise")


def unreadable_time_columns(fact: DataFrame) -> dict[str, int]:
    """Per time column, how many non-null values are not instants (one aggregate job)."""
    cols = [c for c in INTERACTIONS.time_columns if c in fact.columns]
    if not cols:
        return {}
    row = fact.agg(
        *[F.count_if(F.col(c).isNotNull() & parse_utc(F.col(c)).isNull()).alias(c) for c in cols]
    ).first()
    return {c: int(row[c]) for c in cols if row[c]}


def localize_fact(fact: DataFrame, bad_times: str = "null") -> DataFrame:
    """The four time columns as Eastern wall clock plus offset.

    ``bad_times`` says what happens to text that is not an instant:
    ``"null"`` (default) nulls only that value; ``"keep_column"`` leaves every
    column holding such a value as its original text; ``"raise"`` fails,
    naming the columns and counts. The last two run one aggregate job first.
    Absent time columns are skipped. Columns may hold instants already
    (:func:`shorter_times`).
    """
    if bad_times not in BAD_TIME_MODES:
        raise ValueError(f"bad_times must be one of {', '.join(BAD_TIME_MODES)}")
    keep = set()
    if bad_times != "null":
        bad = unreadable_time_columns(fact)
        if bad and bad_times == "raise":
            shown = ", ".join(f"{c} ({n} values)" for c, n in sorted(bad.items()))
            raise StarSchemaError(f"unreadable time values in interactions: {shown}")
        keep = set(bad)
    instants = {f.name for f in fact.schema.fields if f.dataType == T.TimestampType()}
    return fact.select(
        *[
            (local_label(F.col(c)) if c in instants else localize_text(F.col(c))).alias(c)
            if c in INTERACTIONS.time_columns and c not in keep
            else F.col(c)
            for c in fact.columns
        ]
    )


def shorter_times(fact: DataFrame, bad_times: str) -> DataFrame:
    """Time text as instants, which take less room in the replay's shuffle, where ``bad_times`` needs no text."""
    return parse_time_columns(fact, INTERACTIONS) if bad_times == "null" else fact


def final_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}{FINAL_SUFFIX}"


def unknown_in_text(df: DataFrame) -> DataFrame:
    """Every column as text, with ``Unknown`` for each null."""
    return df.select(*(F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in df.columns))


def _read_final(spark: SparkSession, out_dir: str, spec: TableSpec, fmt: str) -> DataFrame:
    """A final table with its declared types; times written as ``Unknown`` are null again, like other typed values."""
    table = read_published(spark, final_path(out_dir, spec.name), fmt, spec)
    times = [c for c in spec.time_columns if c in table.columns]
    return table.withColumns({c: F.nullif(F.col(c), F.lit(UNKNOWN)) for c in times}) if times else table


def publish_star(
    spark: SparkSession,
    replayed: Replayed,
    out_dir: str,
    fmt: str = "parquet",
    bad_times: str = "null",
    unknown_typed: bool = False,
    compression: str | None = None,
) -> dict[str, DataFrame]:
    """Write the four final tables and return them as read back from storage.

    With ``unknown_typed``, tables whose replay filled null text with ``Unknown``
    show missing numbers, dates and times that way too; only CSV can hold that.
    ``compression`` is passed to :func:`~starmend.sources.files.publish`.

    The dimensions are written first and sized from what was written, so the
    fact's repair joins read stored tables instead of replaying them again.
    """
    if unknown_typed and fmt != "csv":
        raise ValueError(f"{UNKNOWN} in typed columns needs CSV, not {fmt}")

    def exported(df: DataFrame, table: str) -> DataFrame:
        return unknown_in_text(df) if unknown_typed and replayed.summaries[table].fills else df

    final = {}
    for spec in DIMENSIONS:
        path = final_path(out_dir, spec.name)
        publish(exported(replayed.tables[spec.name], spec.name), path, fmt, compression)
        final[spec.name] = _read_final(spark, out_dir, spec, fmt)
    # The repair needs no more of a dimension than its keys.
    sizes = replayed.sizes or measured_bytes_many({d.name: final[d.name].select(d.key) for d in DIMENSIONS})
    fact = localize_fact(
        repair_fact(
            replayed.tables[INTERACTIONS.name],
            final[AGENTS.name],
            final[CONTACT_CENTERS.name],
            final[SERVICE_CATEGORIES.name],
            sizes,
        ),
        bad_times,
    )
    path = final_path(out_dir, INTERACTIONS.name)
    publish(exported(fact, INTERACTIONS.name), path, fmt, compression)
    final[INTERACTIONS.name] = _read_final(spark, out_dir, INTERACTIONS, fmt)
    return final


def refresh(
    spark: SparkSession,
    snapshots: dict[str, DataFrame],
    changes: dict[str, DataFrame],
    out_dir: str,
    fmt: str = "parquet",
    months: str | frozenset[str] | None = None,
    bad_times: str = "null",
    compression: str | None = None,
) -> dict[str, DataFrame]:
    """Replay, repair, localize and publish; returns the four published tables.

    ``months`` is a comma list of ``YYYYMM`` (a set, not a cutoff; empty means
    every file); ``bad_times`` is passed to :func:`localize_fact` and
    ``compression`` to :func:`publish_star`.
    """
    check_format(fmt)
    fact = INTERACTIONS.name
    snapshots = snapshots | {fact: shorter_times(snapshots[fact], bad_times)}
    if fact in changes:
        changes = changes | {fact: shorter_times(changes[fact], bad_times)}
    replayed = replay_all(snapshots, changes, months, measure=False)
    return publish_star(spark, replayed, out_dir, fmt, bad_times, compression=compression)


def refresh_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    fmt: str = "csv",
    months: str | None = None,
    bad_times: str = "null",
    nulls: Collection[str] = NULL_SPELLINGS,
    unknown_typed: bool = False,
    compression: str | None = None,
) -> dict[str, DataFrame]:
    """Refresh from a folder of CSV files: ``initial/<table>.csv`` and ``delta/<table>_*.csv``.

    Change files of unselected months are never opened. Files are read by
    header name, so their columns may be reordered, missing or extra; a new
    column is kept when a file holding adds or updates brings it. Every action
    of every selected file is checked before anything is written. ``nulls`` are
    the texts that stand for a missing value, besides the empty one;
    ``unknown_typed`` and ``compression`` are passed to :func:`publish_star`.
    """
    check_format(fmt)
    snapshots, files = load_star_csv(spark, data_dir, months, nulls)
    summaries = summarize_many({n: (files[n].rows, TABLES[n]) for n in TABLES})
    for s in summaries.values():
        s.raise_if_invalid()
    fact = INTERACTIONS.name
    snapshots[fact] = shorter_times(snapshots[fact], bad_times)
    files[fact].rows = shorter_times(files[fact].rows, bad_times)
    tables = {
        n: replay(snapshots[n], files[n].rows, spec, summaries[n], columns=files[n].kept_columns(snapshots[n].columns, summaries[n]))
        for n, spec in TABLES.items()
    }
    return publish_star(spark, Replayed(tables, summaries), out_dir, fmt, bad_times, unknown_typed, compression)


def load_final(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four published final tables of a refresh, read with their declared types."""
    return {n: _read_final(spark, out_dir, s, fmt) for n, s in TABLES.items()}


def build_report(
    spark: SparkSession, final_dir: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Report from the published final tables in ``fmt``; written sorted in the same format."""
    final = load_final(spark, final_dir, fmt)
    require_columns(final[INTERACTIONS.name], INTERACTIONS.name, ["interaction_end"])
    report = sort_report(
        support_report(
            final[INTERACTIONS.name], final[CONTACT_CENTERS.name], final[SERVICE_CATEGORIES.name]
        )
    )
    path = f"{out_dir.rstrip('/')}/{REPORT_NAME}"
    publish(report, path, fmt)
    return sort_report(read_report(spark, out_dir, fmt))


def read_report(spark: SparkSession, report_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_published(spark, f"{report_dir.rstrip('/')}/{REPORT_NAME}", fmt, schema=REPORT_SCHEMA)
