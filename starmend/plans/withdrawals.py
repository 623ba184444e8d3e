"""Taking a change file back out of the published tables, and putting it back.

A log beside the published tables says which files are withdrawn. Refreshes
through this module leave those files out, so the result is that of a refresh
which never saw them. Tables are published before the log is written: a run
that stops in between is simply repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmend.plans.refresh import load_final, refresh
from starmend.schema import SOURCE_FILE

LOG_SCHEMA = "source_file string, withdrawn boolean, turn int"


def _log_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/withdrawn_files"


def _read_log(spark: SparkSession, out_dir: str) -> list:
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(_log_path(out_dir)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(rows, key=lambda r: r["turn"])


def withdrawn_files(spark: SparkSession, out_dir: str) -> set[str]:
    """Names of the change files that are withdrawn now."""
    last = {r["source_file"]: r["withdrawn"] for r in _read_log(spark, out_dir)}
    return {name for name, withdrawn in last.items() if withdrawn}


def refresh_without(
    spark: SparkSession, snapshots: dict[str, DataFrame], changes: dict[str, DataFrame], out_dir: str, left_out: set[str]
) -> dict[str, DataFrame]:
    """Publish the four tables as if the files ``left_out`` never existed."""
    source = F.col(SOURCE_FILE)
    if left_out:
        changes = {n: c.where(source.isNull() | ~source.isin(*sorted(left_out))) for n, c in changes.items()}
    return refresh(spark, snapshots, changes, out_dir)


def refresh_published(spark: SparkSession, snapshots: dict[str, DataFrame], changes: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """A refresh that leaves out the files withdrawn so far."""
    return refresh_without(spark, snapshots, changes, out_dir, withdrawn_files(spark, out_dir))


def _switch(spark: SparkSession, snapshots: dict, changes: dict, out_dir: str, file: str, withdrawn: bool) -> dict[str, DataFrame]:
    log = _read_log(spark, out_dir)
    before = withdrawn_files(spark, out_dir)
    known = any(not c.where(F.col(SOURCE_FILE) == file).isEmpty() for c in changes.values())
    if (file in before) == withdrawn or not known:
        return load_final(spark, out_dir)
    tables = refresh_without(spark, snapshots, changes, out_dir, before | {file} if withdrawn else before - {file})
    entry = spark.createDataFrame([(file, withdrawn, len(log))], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log_path(out_dir))
    return tables


def withdraw_file(spark: SparkSession, snapshots: dict[str, DataFrame], changes: dict[str, DataFrame], out_dir: str, file: str) -> dict[str, DataFrame]:
    """Republish the tables in ``out_dir`` without ``file``, earlier and later files applied as before.

    A file that is withdrawn already, or that no change log holds, changes nothing.
    """
    return _switch(spark, snapshots, changes, out_dir, file, True)


def reapply_file(spark: SparkSession, snapshots: dict[str, DataFrame], changes: dict[str, DataFrame], out_dir: str, file: str) -> dict[str, DataFrame]:
    """Undo a withdrawal: ``file`` is applied again, in its old place in the order."""
    return _switch(spark, snapshots, changes, out_dir, file, False)
