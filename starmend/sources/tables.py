"""Load the star schema's snapshot and change-log tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmend.schema import ACTION, SOURCE_FILE, TABLES, TableSpec


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, typed as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the spec's columns to their declared types; other columns pass through.

    Text that does not convert becomes null (``try_cast``), so a lone space in a
    numeric field does not fail the load.
    """
    out = []
    for name in df.columns:
        want = spec.type_of(name)
        have = df.schema[name].dataType
        if want is None or have == want:
            out.append(F.col(name))
        elif want.typeName() == "date":
            out.append(F.try_to_date(F.col(name).cast("string"), "yyyy-MM-dd").alias(name))
        else:
            out.append(F.col(name).try_cast(want).alias(name))
    return df.select(*out)


def load_snapshot(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return conform(read_parquet_table(spark, folder, table), TABLES[table])


def load_changes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The stacked change log of ``table``: its columns plus ``action`` and ``source_file``."""
    spec = TABLES[table]
    return conform(read_parquet_table(spark, folder, spec.changes_name), spec)


def load_star(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """All four snapshots and all four change logs, keyed by snapshot table name."""
    snapshots = {t: load_snapshot(spark, folder, t) for t in TABLES}
    changes = {t: load_changes(spark, folder, t) for t in TABLES}
    return snapshots, changes


__all__ = [
    "ACTION",
    "SOURCE_FILE",
    "conform",
    "load_changes",
    "load_snapshot",
    "load_star",
    "read_parquet_table",
]
