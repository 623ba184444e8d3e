"""Apply change files continuously with Structured Streaming.

Change files hold whole change rows (with ``action`` and ``source_file``) as
Parquet. A producer announces each one when all of it is written
(:func:`announce`), and the stream applies it as a whole. Without announcements
the stream watches the landing folder itself; each Parquet file there is then
applied on its own, also if it is a part of a change file.

Each micro-batch goes to ``foreachBatch``, which merges its rows into the kept
state (:mod:`starmend.plans.state`), which adds them to the partitions that
hold their keys. Files already in the applied-files log are skipped, so
a micro-batch replayed after a restart applies nothing twice. Files may come in
any order: the state equals one replay over all that has landed. An invalid
action raises inside the batch, which stops the query with the error naming the
bad values.

With ``dimensions``, the support report is kept current as well: only the
months touched by a file (the old months of changed keys and the months of
their new rows) are recomputed; the other months are carried over from the
previous report version. When the first file with adds or updates arrives, the
``Unknown`` fill changes rows in every month, so all months are recomputed
once. What each file restated in the report is stored with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmend.functions.actions import ADD, UPDATE, normalize_action
from starmend.functions.times import local_month, parse_utc
from starmend.operators.changes import matches_key, summarize_changes
from starmend.operators.integrity import repair_foreign_keys
from starmend.operators.reporting import report_restatements, sort_report, support_report
from starmend.operators.sizing import measured_bytes_many
from starmend.plans.refresh import fact_references
from starmend.plans.state import (
    TableState,
    append_log,
    apply_changes,
    as_table,
    from_snapshot,
    read_log,
    state_rows,
    stored_rows,
    table_states,
)
from starmend.schema import ACTION, AGENTS, CONTACT_CENTERS, INTERACTIONS, SERVICE_CATEGORIES, SOURCE_FILE, TableSpec
from starmend.sources.files import publish

LANDED = "_landed_file"
ANNOUNCEMENT = "path string"


def announce(spark: SparkSession, arrivals_dir: str, path: str) -> None:
    """Tell a stream over ``arrivals_dir`` that the change file at ``path``, a Parquet file or folder, is complete."""
    spark.createDataFrame([(path,)], ANNOUNCEMENT).coalesce(1).write.mode("append").parquet(arrivals_dir)


def _in_months(month: Column, months: list) -> Column:
    """Null-safe membership of a month column in a list that may hold None."""
    named = [m for m in months if m is not None]
    hit = F.coalesce(month.isin(*named), F.lit(False)) if named else F.lit(False)
    return hit | month.isNull() if None in months else hit


def _end_month() -> Column:
    """Eastern reporting month of the raw end text."""
    return local_month(parse_utc(F.col("interaction_end")))


def _with_months(rows: DataFrame) -> DataFrame:
    """``rows`` with the reporting month in place of the end time."""
    return rows.withColumn("interaction_end", _end_month())


class ChangeStream:
    """Keeps one table's replayed state (and optionally the support report) current."""

    def __init__(
        self,
        spark: SparkSession,
        snapshot: DataFrame,
        state_dir: str,
        spec: TableSpec = INTERACTIONS,
        dimensions: dict[str, DataFrame] | None = None,
        report_dir: str | None = None,
        partitions: int = 0,
    ):
        self.spark = spark
        self.snapshot = snapshot
        self.state_dir = state_dir.rstrip("/")
        self.spec = spec
        self.dimensions = dimensions
        self.report_dir = report_dir
        self.partitions = partitions
        self._dimension_sizes: dict[str, int] | None = None

    # --- state --------------------------------------------------------------------

    def state(self) -> TableState:
        return table_states(read_log(self.spark, self.state_dir))[self.spec.name]

    def current(self, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The table after every applied file, with the fill applied where it is due.

        ``prepare`` may shorten values before files are merged, as in :func:`~starmend.plans.state.state_rows`.
        """
        state = self.state()
        if state.version < 0:
            return prepare(self.snapshot)
        return as_table(state_rows(self.spark, self.state_dir, state, prepare=prepare), self.spec, state.fills)

    # --- report ---------------------------------------------------------------------

    def _report_path(self, version: int) -> str:
        return f"{self.state_dir}/report/v{version:06d}"

    def _restatements_path(self, version: int) -> str:
        return f"{self.state_dir}/restatements/v{version:06d}"

    def _report_of(self, fact: DataFrame) -> DataFrame:
        """The report on rows from :func:`_with_months`."""
        d = self.dimensions
        if self._dimension_sizes is None:
            # The dimensions do not change while the stream runs: size their keys once.
            self._dimension_sizes = measured_bytes_many({s.name: d[s.name].select(s.key) for s in (CONTACT_CENTERS, SERVICE_CATEGORIES)})
        references = fact_references(d["agents"], d["contact_centers"], d["service_categories"], self._dimension_sizes)
        # The report does not tell agents apart, so they need no repair.
        repaired = repair_foreign_keys(fact, [r for r in references if r[0] != AGENTS.key])
        return support_report(repaired, d["contact_centers"], d["service_categories"], month=F.col("interaction_end"))

    def _restated_months(self, old: TableState, new: TableState, changes: DataFrame) -> list:
        """Months that rows with changed keys were counted in, or are now; others, where such rows were before, may be among them."""
        # The new rows of touched keys are among the adds and updates, so their
        # months cover every month that the file can add rows to.
        brought = changes.where(normalize_action(F.col(ACTION)).isin(ADD, UPDATE)).select(_end_month().alias("month"))
        months = [r["month"] for r in brought.distinct().collect()]
        keys = changes.select(F.col(self.spec.key).alias("_tk")).distinct()
        touched = {p for p, version in new.places.items() if version == new.version}
        # All that is stored of these keys, so that nothing has to be merged for
        # it. Only rows of further months have to meet the keys.
        before = stored_rows(self.spark, self.state_dir, old, touched).select(self.spec.key, _end_month().alias("month"))
        before = before.where(~_in_months(F.col("month"), months))
        was = before.join(keys, matches_key(before, self.spec.key, "_tk"), "left_semi")
        return months + [r["month"] for r in was.select("month").distinct().collect()]

    def _write_report(self, old: TableState | None, new: TableState, changes: DataFrame | None) -> None:
        """Store the report of a state that is not committed yet, and what it restates."""
        fact = as_table(state_rows(self.spark, self.state_dir, new, prepare=_with_months), self.spec, new.fills)
        before = None if old is None else self.spark.read.parquet(self._report_path(old.version))
        if before is None or old.fills != new.fills:
            report = self._report_of(fact)
        else:
            months = self._restated_months(old, new, changes)
            # Only rows of these months are repaired and counted again.
            fresh = self._report_of(fact.where(_in_months(F.col("interaction_end"), months)))
            report = before.where(~_in_months(F.col("month"), months)).unionByName(fresh)
        report.write.mode("overwrite").parquet(self._report_path(new.version))
        stored = self.spark.read.parquet(self._report_path(new.version))
        if before is not None:
            restated = report_restatements(before, stored)
            files = ", ".join(sorted(new.applied - old.applied)) or max(new.applied)
            restated.select(F.lit(files).alias(SOURCE_FILE), "*").write.mode("overwrite").parquet(self._restatements_path(new.version))
        if self.report_dir:
            publish(sort_report(stored), f"{self.report_dir.rstrip('/')}/support_report", "parquet")

    def report(self) -> DataFrame:
        return sort_report(self.spark.read.parquet(self._report_path(max(self.state().version, 0))))

    def restatements(self) -> DataFrame:
        """Per applied file and report month, what the file changed in the report."""
        versions = range(1, self.state().version + 1)
        if not versions:
            report = self.report()
            return report_restatements(report, report).select(F.lit("").alias(SOURCE_FILE), "*")
        return self.spark.read.parquet(*map(self._restatements_path, versions))

    def initialize(self) -> None:
        """Write version 0 (the snapshot) and, with a report, its first report, once."""
        if self.state().version >= 0:
            return
        first = TableState(self.spec.name, partitions=self.partitions)
        nothing = from_snapshot(self.snapshot).limit(0)
        rows = apply_changes(
            self.spark, self.state_dir, first, self.snapshot, nothing, self.spec, summarize_changes(nothing, self.spec)
        )
        if self.dimensions is not None:
            self._write_report(None, table_states(rows)[self.spec.name], None)
        append_log(self.spark, self.state_dir, rows)

    # --- micro-batches ------------------------------------------------------------------

    def _apply(self, changes: DataFrame, landed: list[tuple[str, str]]) -> None:
        """Merge change rows that came from the ``landed`` (source file, path) and commit them."""
        log = read_log(self.spark, self.state_dir)
        old = table_states(log)[self.spec.name]
        summary = summarize_changes(changes, self.spec)
        rows = apply_changes(self.spark, self.state_dir, old, self.snapshot, changes, self.spec, summary, landed)
        if self.dimensions is not None:
            self._write_report(old, table_states([*log, *rows])[self.spec.name], changes)
        append_log(self.spark, self.state_dir, rows)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's landed files that are not applied yet; skip the rest.

        All actions are checked first. With a report, change files are applied
        one by one in order, so that each one's restatements are known.
        """
        self.initialize()
        parts = self.state().parts
        batch = batch.persist()
        try:
            fresh = batch.where(~F.col(LANDED).isin(*sorted(parts))) if parts else batch
            summarize_changes(fresh, self.spec).raise_if_invalid()
            name = F.coalesce(SOURCE_FILE, F.lit(""))
            landed = sorted(map(tuple, fresh.select(name, LANDED).distinct().collect()))
            if self.dimensions is None and landed:
                self._apply(fresh.drop(LANDED), landed)
            elif landed:
                for file in sorted({f for f, _ in landed}):
                    self._apply(fresh.where(name == file).drop(LANDED), [(f, path) for f, path in landed if f == file])
        finally:
            batch.unpersist()

    def start(
        self,
        landing_dir: str,
        checkpoint_dir: str,
        schema,
        max_files_per_trigger: int = 1,
        available_now: bool = True,
        processing_time: str = "1 minute",
        announced: bool = False,
    ) -> StreamingQuery:
        """Start the file stream over ``landing_dir``; ``available_now`` processes what is there and stops.

        With ``announced``, the folder holds announcements of change files, each of which is then read as a whole.
        """
        self.initialize()

        def apply_announced(batch: DataFrame, batch_id: int) -> None:
            for path in sorted(r["path"] for r in batch.distinct().collect()):
                self.apply_batch(self.spark.read.schema(schema).parquet(path).withColumn(LANDED, F.lit(path)), batch_id)

        stream = (
            self.spark.readStream.schema(ANNOUNCEMENT if announced else schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )
        if not announced:
            stream = stream.select("*", F.col("_metadata.file_path").alias(LANDED))
        apply = apply_announced if announced else self.apply_batch
        writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()
