"""Ready-made jobs over a folder of the star schema's Parquet tables.

Each function takes a Spark session and a folder holding the eight tables
(``interactions``, ``interaction_changes``, ``agents``, ``agent_changes``,
``contact_centers``, ``contact_center_changes``, ``service_categories``,
``service_category_changes``, each as ``<name>.parquet``) and returns a
DataFrame. Jobs that publish tables write them under a fresh folder below the
session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmend.functions.measures import is_call
from starmend.functions.times import (
    local_label,
    local_month,
    local_wall_clock,
    minutes_between,
    offset_minutes,
    parse_utc,
    utc_month,
    utc_wall_clock,
)
from starmend.operators import analytics, audits
from starmend.operators.changes import (
    fill_unknown,
    delete_keys,
    parse_time_columns,
    replace_keys,
    replay,
    split_by_action,
    summarize_many,
)
from starmend.operators.feeds import table_changes
from starmend.operators.history import value_history
from starmend.operators.integrity import orphan_references
from starmend.operators.spelling import restored_rows
from starmend.operators.reporting import (
    join_contact_center as _join_center,
    join_department as _join_department,
    support_report as _support_report,
)
from starmend.plans.refresh import (
    Replayed,
    build_report,
    fact_references,
    final_path,
    localize_fact,
    publish_star,
    read_report,
    refresh,
    repair_fact,
    replay_all,
)
from starmend.plans.withdrawals import withdraw_file
from starmend.schema import (
    ACTION,
    AGENTS,
    INTERACTIONS,
    SOURCE_FILE,
    TABLES,
)
from starmend.schema import require_columns as demand_columns
from starmend.sources.files import publish, read_published
from starmend.sources.locations import new_run_folder
from starmend.sources.tables import load_changes, load_snapshot, load_star, read_parquet_table

JANUARY_FILE = "interactions_delta_202601.csv"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- replay -----------------------------------------------------------------


def _replayed_fact(spark: SparkSession, data_dir: str, months: str | None = None):
    snapshots, changes = load_star(spark, data_dir)
    return replay_all(snapshots, changes, months)


def replay_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current interactions after every fact change file, before key repair; times as instants."""
    snapshot = load_snapshot(spark, data_dir, "interactions")
    changes = load_changes(spark, data_dir, "interactions")
    return parse_time_columns(replay(snapshot, changes, INTERACTIONS), INTERACTIONS)


def _final_dimension(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table after its replay, published as <table>_final and read back."""
    spec = TABLES[table]
    path = f"{new_run_folder(spark, 'final')}/{table}_final"
    publish(replay(load_snapshot(spark, data_dir, table), load_changes(spark, data_dir, table), spec), path)
    return read_published(spark, path, "parquet")


def final_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current agents after every agent change file."""
    return _final_dimension(spark, data_dir, "agents")


def final_contact_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contact centers after every center change file."""
    return _final_dimension(spark, data_dir, "contact_centers")


def final_service_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current service categories after every category change file."""
    return _final_dimension(spark, data_dir, "service_categories")


def _january(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = load_changes(spark, data_dir, "interactions")
    return changes.where(F.col(SOURCE_FILE) == JANUARY_FILE)


def apply_delta_one_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions snapshot after applying the January fact change file alone."""
    snapshot = load_snapshot(spark, data_dir, "interactions")
    return parse_time_columns(replay(snapshot, _january(spark, data_dir), INTERACTIONS), INTERACTIONS)


def delta_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions snapshot without the keys the January file deletes; no fill."""
    snapshot = load_snapshot(spark, data_dir, "interactions")
    deletes = split_by_action(_january(spark, data_dir), "delete")
    return delete_keys(snapshot, deletes, INTERACTIONS.key)


def _upsert(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    snapshot = load_snapshot(spark, data_dir, "interactions")
    rows = split_by_action(_january(spark, data_dir), action)
    return fill_unknown(replace_keys(snapshot, rows, INTERACTIONS.key), INTERACTIONS)


def delta_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January updates upserted into the interactions snapshot, then the text fill."""
    return _upsert(spark, data_dir, "update")


def delta_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January adds inserted into the interactions snapshot (replacing keys), then the fill."""
    return _upsert(spark, data_dir, "add")


def fill_unknown_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agents snapshot with null text set to 'Unknown'."""
    return fill_unknown(load_snapshot(spark, data_dir, "agents"), AGENTS)


# --- repair and enrichment ----------------------------------------------------


def _repaired(spark: SparkSession, data_dir: str, months: str | None = None):
    """The replayed tables (with dimension sizes) and the repaired fact, times still raw text."""
    r = _replayed_fact(spark, data_dir, months)
    t = r.tables
    fact = repair_fact(t["interactions"], t["agents"], t["contact_centers"], t["service_categories"], r.sizes)
    return r, fact


def repair_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed fact with references missing from the final dimensions set to 'Unknown'."""
    _, fact = _repaired(spark, data_dir)
    return parse_time_columns(fact, INTERACTIONS)


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign-key column, each value missing from its final dimension and its rows."""
    t = _replayed_fact(spark, data_dir).tables
    refs = fact_references(t["agents"], t["contact_centers"], t["service_categories"])
    return orphan_references(t["interactions"], refs)


def join_contact_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired fact rows with the current center name (left join)."""
    r, fact = _repaired(spark, data_dir)
    size = r.sizes.get("contact_centers")
    return _join_center(fact.select("interaction_id", "contact_center_id"), r.tables["contact_centers"], size).select(
        "interaction_id", "contact_center_id", "contact_center_name"
    )


def join_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired fact rows with the current department via the category (left join)."""
    r, fact = _repaired(spark, data_dir)
    size = r.sizes.get("service_categories")
    return _join_department(fact.select("interaction_id", "category_id"), r.tables["service_categories"], size).select(
        "interaction_id", "category_id", "department"
    )


# --- final rows computed in memory --------------------------------------------------


def _end_month() -> Column:
    """Eastern month of the raw end text: the first seven characters of its label."""
    return local_month(parse_utc("interaction_end"))


def _fact_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final interactions before key repair, which changes neither rows nor times nor channels."""
    return replay(load_snapshot(spark, data_dir, "interactions"), load_changes(spark, data_dir, "interactions"), INTERACTIONS)


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final interaction's Eastern reporting month and its UTC month."""
    fact = _fact_alone(spark, data_dir)
    end = parse_utc("interaction_end")
    return fact.select("interaction_id", local_month(end).alias("month"), utc_month(end).alias("utc_month"))


def utc_eastern_month_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final interactions whose Eastern month differs from their UTC month, per month pair."""
    mb = month_bucket(spark, data_dir)
    return (
        mb.where(F.col("month").isNotNull() & F.col("utc_month").isNotNull() & (F.col("month") != F.col("utc_month")))
        .groupBy("utc_month", "month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def clock_change_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final interactions whose start and end carry different Eastern offsets."""
    fact = _fact_alone(spark, data_dir)
    timed = fact.select(
        "interaction_id", parse_utc("interaction_start").alias("_s"), parse_utc("interaction_end").alias("_e")
    ).where(F.col("_s").isNotNull() & F.col("_e").isNotNull())
    differ = timed.where(offset_minutes("_s") != offset_minutes("_e"))
    return differ.select(
        "interaction_id",
        local_label("_s").alias("interaction_start"),
        local_label("_e").alias("interaction_end"),
        minutes_between("_s", "_e").alias("minutes"),
    )


def flag_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final fact rows per channel spelling, with whether the report counts it as a call."""
    fact = _fact_alone(spark, data_dir)
    return fact.groupBy("channel").agg(F.count(F.lit(1)).alias("rows")).select(
        "channel", is_call("channel").alias("is_call"), "rows"
    )


def open_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final interactions with no usable end time."""
    _, fact = _repaired(spark, data_dir)
    return fact.where(parse_utc("interaction_end").isNull()).select(
        "interaction_id",
        "contact_center_id",
        "agent_id",
        "channel",
        local_label(parse_utc("interaction_start")).alias("interaction_start"),
    )


def repaired_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Eastern month, final rows and how many lost agent, center or category to 'Unknown'."""
    _, fact = _repaired(spark, data_dir)
    return fact.groupBy(_end_month().alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("agent_id") == "Unknown").alias("unknown_agent"),
        F.count_if(F.col("contact_center_id") == "Unknown").alias("unknown_center"),
        F.count_if(F.col("category_id") == "Unknown").alias("unknown_category"),
    )


def agent_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions, calls and call minutes per Eastern month and agent."""
    _, fact = _repaired(spark, data_dir)
    return analytics.agent_monthly_workload(fact, _end_month())


def agent_center_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents whose interactions are booked to centers other than their current home."""
    r, fact = _repaired(spark, data_dir)
    return analytics.agent_center_mismatch(fact, r.tables["agents"])


def satisfaction_by_center_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated interactions, mean rating and low ratings per Eastern month and center name."""
    r, fact = _repaired(spark, data_dir)
    return analytics.satisfaction_by_center_month(fact, r.tables["contact_centers"], _end_month())


# --- report and questions ---------------------------------------------------------


def _report_in_memory(spark: SparkSession, data_dir: str, months: str | None = None) -> DataFrame:
    r, fact = _repaired(spark, data_dir, months)
    return _support_report(fact, r.tables["contact_centers"], r.tables["service_categories"], month=_end_month())


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full monthly refresh; publishes the four final tables and returns the final fact."""
    snapshots, changes = load_star(spark, data_dir)
    out = new_run_folder(spark, "refresh")
    return refresh(spark, snapshots, changes, out, "parquet")["interactions"]


def refresh_selected_months(spark: SparkSession, data_dir: str, months: str = "202601, 202603") -> DataFrame:
    """Refresh applying only the change files of the chosen months; returns the final fact."""
    snapshots, changes = load_star(spark, data_dir)
    out = new_run_folder(spark, "refresh-months")
    return refresh(spark, snapshots, changes, out, "parquet", months=months)["interactions"]


def support_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, then build and publish the monthly support report from the final tables."""
    snapshots, changes = load_star(spark, data_dir)
    out = new_run_folder(spark, "report")
    refresh(spark, snapshots, changes, f"{out}/final", "parquet")
    return build_report(spark, f"{out}/final", f"{out}/report", "parquet")


def report_selected_months(spark: SparkSession, data_dir: str, months: str = "202602") -> DataFrame:
    """Support report after a refresh that applies only the chosen months' change files."""
    snapshots, changes = load_star(spark, data_dir)
    out = new_run_folder(spark, "report-months")
    refresh(spark, snapshots, changes, f"{out}/final", "parquet", months=months)
    return build_report(spark, f"{out}/final", f"{out}/report", "parquet")


def _stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published report of a refresh and report run, read back from storage."""
    snapshots, changes = load_star(spark, data_dir)
    out = new_run_folder(spark, "answers")
    refresh(spark, snapshots, changes, f"{out}/final", "parquet")
    build_report(spark, f"{out}/final", f"{out}/report", "parquet")
    return read_report(spark, f"{out}/report", "parquet")


def business_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three business questions answered from the stored support report."""
    return analytics.business_answers(_stored_report(spark, data_dir))


def interactions_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: interactions per center name over all months."""
    return analytics.interactions_by_center(_report_in_memory(spark, data_dir))


def interactions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions per Eastern reporting month."""
    return analytics.interactions_by_month(_report_in_memory(spark, data_dir))


def busiest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: the month with the most interactions."""
    return analytics.busiest_month(_report_in_memory(spark, data_dir))


def call_totals_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call minutes, calls and average call per center name."""
    return analytics.call_totals_by_center(_report_in_memory(spark, data_dir))


def longest_avg_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: the center with the longest average call."""
    return analytics.longest_avg_call(_report_in_memory(spark, data_dir))


def avg_call_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All centers ranked by average call length."""
    return analytics.avg_call_ranking(_report_in_memory(spark, data_dir))


def department_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report measures per month and department."""
    return analytics.department_monthly_volume(_report_in_memory(spark, data_dir))


def _repaired_instants(spark: SparkSession, data_dir: str):
    r, fact = _repaired(spark, data_dir)
    return r, parse_time_columns(fact, INTERACTIONS)


def wrap_up_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per center: phone calls ending after the agent's resolution, and the delay."""
    r, fact = _repaired_instants(spark, data_dir)
    return analytics.wrap_up_delay(fact, r.tables["contact_centers"])


def agent_work_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per center: mean agent work time of phone calls, start to resolution."""
    r, fact = _repaired_instants(spark, data_dir)
    return analytics.agent_work_time(fact, r.tables["contact_centers"])


def call_length_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per center: how call mix, agent work and delay explain its mean call against the overall mean."""
    r, fact = _repaired_instants(spark, data_dir)
    return analytics.call_length_drivers(fact, r.tables["contact_centers"])


def call_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per center: approximate median, p90 and p99 of phone call minutes."""
    r, fact = _repaired(spark, data_dir)
    return analytics.call_duration_quantiles(
        fact, r.tables["contact_centers"], centers_size=r.sizes.get("contact_centers")
    )


def channel_mix_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per center name and channel."""
    r, fact = _repaired(spark, data_dir)
    return analytics.channel_mix_by_center(fact, r.tables["contact_centers"])


# --- time columns of the snapshot ---------------------------------------------------


def _distinct_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = load_snapshot(spark, data_dir, "interactions")
    texts = snap.select(
        F.explode(F.array(*[F.col(c) for c in INTERACTIONS.time_columns])).alias("raw_text")
    )
    return texts.where(F.col("raw_text").isNotNull()).distinct()


def parse_utc_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text of the snapshot and its UTC wall clock, null if unreadable."""
    t = _distinct_time_texts(spark, data_dir)
    return t.select("raw_text", utc_wall_clock(parse_utc("raw_text")).cast("string").alias("utc_text"))


def to_eastern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text with its Eastern wall clock, offset and labelled text."""
    t = _distinct_time_texts(spark, data_dir).withColumn("_i", parse_utc("raw_text"))
    return t.select(
        "raw_text",
        local_wall_clock("_i").cast("string").alias("eastern_text"),
        offset_minutes("_i").alias("offset_minutes"),
        local_label("_i").alias("label"),
    )


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions snapshot with its four time columns as labelled Eastern text."""
    return localize_fact(load_snapshot(spark, data_dir, "interactions"))


# --- history and feeds ------------------------------------------------------------------


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of agents' home centers and of centers' names, with the files and months that began and ended them."""
    tracked = {"agents": "contact_center_id", "contact_centers": "contact_center_name"}
    logs = {table: (load_changes(spark, data_dir, table), TABLES[table]) for table in tracked}
    for summary in summarize_many(logs).values():
        summary.raise_if_invalid()
    return _union(
        [
            value_history(load_snapshot(spark, data_dir, table), logs[table][0], TABLES[table], column).select(
                F.lit(table).alias("dimension"), "*"
            )
            for table, column in tracked.items()
        ]
    )


def export_fact_changes(spark: SparkSession, data_dir: str, months: str = "202601, 202602") -> DataFrame:
    """What the latest refresh changed in the final interactions since one with the files of ``months`` only.

    The rows are written as a change file, which is read back.
    """
    snapshots, changes = load_star(spark, data_dir)
    out = new_run_folder(spark, "feed")
    old = refresh(spark, snapshots, changes, f"{out}/old", "parquet", months=months)["interactions"]
    new = refresh(spark, snapshots, changes, f"{out}/new", "parquet")["interactions"]
    feed = f"{out}/delta/interactions_delta_feed.csv"
    publish(table_changes(old, new, INTERACTIONS.key), feed, "csv")
    return read_published(spark, feed, "csv", INTERACTIONS)


def restore_misspelt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates for interactions that would lose a reference to 'Unknown' only through letter case or outer white space.

    The rows are written as a change file for the next refresh, which is read back.
    """
    t = _replayed_fact(spark, data_dir).tables
    refs = fact_references(t["agents"], t["contact_centers"], t["service_categories"])
    path = f"{new_run_folder(spark, 'spelling')}/delta/interactions_delta_spelling.csv"
    publish(restored_rows(t["interactions"], refs, INTERACTIONS.key), path, "csv")
    return parse_time_columns(read_published(spark, path, "csv", INTERACTIONS), INTERACTIONS)


def withdraw_change_file(spark: SparkSession, data_dir: str, file: str = "interactions_delta_202602.csv") -> DataFrame:
    """The final interactions republished without one wrongly delivered change file, after all files were applied."""
    snapshots, changes = load_star(spark, data_dir)
    out = new_run_folder(spark, "withdrawal")
    refresh(spark, snapshots, changes, out)
    return withdraw_file(spark, snapshots, changes, out, file)["interactions"]


# --- audits --------------------------------------------------------------------------


def _all_changes(spark: SparkSession, data_dir: str):
    return [(spec, load_changes(spark, data_dir, name)) for name, spec in TABLES.items()]


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema-only check of the nine columns the refresh and the report need; raises at the first missing one."""
    needs = [
        ("interactions", "interaction_id"),
        ("agents", "agent_id"),
        ("contact_centers", "contact_center_id"),
        ("service_categories", "category_id"),
        ("interaction_changes", ACTION),
        ("agent_changes", ACTION),
        ("contact_center_changes", ACTION),
        ("service_category_changes", ACTION),
        ("interactions", "interaction_end"),
    ]
    rows = []
    for table, column in needs:
        demand_columns(read_parquet_table(spark, data_dir, table), table, [column])
        rows.append((table, column, True))
    return spark.createDataFrame(rows, "table string, required_column string, present boolean")


def invalid_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows whose normalised action is not add, update or delete, per file and spelling."""
    return _union([audits.invalid_actions(c, s) for s, c in _all_changes(spark, data_dir)])


def normalize_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw action spelling of each change log, its normalised form and row count."""
    return _union([audits.normalize_action_counts(c, s) for s, c in _all_changes(spark, data_dir)])


def delta_batch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change file's month tag and place in the replay order."""
    return _union([audits.batch_files(c, s) for s, c in _all_changes(spark, data_dir)])


def delta_month_filter(spark: SparkSession, data_dir: str, months: str = "202601, 202603") -> DataFrame:
    """Change files selected by a month list."""
    return _union([audits.month_filter_files(c, s, months) for s, c in _all_changes(spark, data_dir)])


def change_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct keys and null keys per change file and action, and the fill flag."""
    return _union([audits.change_batch_summary(c, s) for s, c in _all_changes(spark, data_dir)])


def conflicting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys given two or more different actions inside one change file."""
    return _union([audits.conflicting_changes(c, s) for s, c in _all_changes(spark, data_dir)])


def duplicate_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot keys held by more than one row."""
    return _union(
        [audits.duplicate_keys(load_snapshot(spark, data_dir, n), s) for n, s in TABLES.items()]
    )


def changes_for_absent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows whose key is absent from the state they apply to."""
    return _union(
        [
            audits.changes_for_absent_keys(load_snapshot(spark, data_dir, n), load_changes(spark, data_dir, n), s)
            for n, s in TABLES.items()
        ]
    )


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact adds and updates that restate a month before their file's month."""
    return audits.late_changes(load_changes(spark, data_dir, "interactions"))


def malformed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time texts that are not instants, written to a quarantine table and returned."""
    snap = audits.malformed_times(load_snapshot(spark, data_dir, "interactions"), INTERACTIONS, "interactions")
    ch = audits.malformed_times(
        load_changes(spark, data_dir, "interactions"), INTERACTIONS, "interaction_changes"
    )
    out = new_run_folder(spark, "quarantine")
    publish(snap.unionByName(ch), f"{out}/malformed_timestamps", "parquet")
    return spark.read.parquet(f"{out}/malformed_timestamps")


# --- publishing ---------------------------------------------------------------------


def _publish_as(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    snapshots, changes = load_star(spark, data_dir)
    out = new_run_folder(spark, f"publish-{fmt}")
    refresh(spark, snapshots, changes, out, fmt, compression=None if fmt == "parquet" else "gzip")
    return read_published(spark, final_path(out, "interactions"), fmt, INTERACTIONS, typed=fmt != "csv")


def publish_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four final tables as gzipped CSV; the final fact read back as text."""
    return _publish_as(spark, data_dir, "csv")


def publish_tables_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four final tables as gzipped JSON Lines; the final fact read back typed."""
    return _publish_as(spark, data_dir, "json")


def publish_tables_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four final tables as Parquet; the final fact read back."""
    return _publish_as(spark, data_dir, "parquet")


def report_format_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report built from final tables published as CSV, JSON and Parquet, per format.

    The replay runs once and is stored; that stored replay is published in
    each format, read back and reported on, so any difference comes from the
    formats alone.
    """
    snapshots, changes = load_star(spark, data_dir)
    replayed = replay_all(snapshots, changes, measure=False)
    out = new_run_folder(spark, "round-trip")
    stored = {}
    for name, df in replayed.tables.items():
        publish(df, f"{out}/replayed/{name}")
        stored[name] = spark.read.parquet(f"{out}/replayed/{name}")
    replayed = Replayed(stored, replayed.summaries)
    reports = []
    for fmt in ("csv", "json", "parquet"):
        publish_star(spark, replayed, f"{out}/{fmt}/final", fmt, compression=None if fmt == "parquet" else "gzip")
        report = build_report(spark, f"{out}/{fmt}/final", f"{out}/{fmt}/report", fmt)
        reports.append(report.select(F.lit(fmt).alias("format"), "*"))
    return _union(reports)
