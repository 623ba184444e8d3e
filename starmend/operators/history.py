"""Versions of a column's value, from a snapshot and its change files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmend.functions.actions import DELETE, action_priority
from starmend.operators.changes import UNKNOWN, normalized
from starmend.schema import ACTION, SOURCE_FILE, TableSpec
from starmend.sources.batches import batch_month


def _month(file: str) -> Column:
    month = batch_month(file)
    return F.concat_ws("-", F.substring(month, 1, 4), F.substring(month, 5, 2))


def value_history(snapshot: DataFrame, changes: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """One row per member, value and unbroken run of states in which some row of the member has the value.

    The states are the snapshot and the table after each change file. A member
    changes only with the files that touch its key, so these are all that is
    looked at: the rows of a file's best action replace the member's rows, and a
    delete leaves none. A null value reads ``Unknown``.

    Returns ``member_id``, ``value``, ``from_file`` (null: the snapshot),
    ``to_file`` (null: still current), and the months in these files' names.
    """
    key, value = F.col(spec.key).alias("member_id"), F.coalesce(column, F.lit(UNKNOWN)).alias("value")
    rows = normalized(changes).select(key, SOURCE_FILE, action_priority(F.col(ACTION)).alias("priority"), ACTION, value).distinct()
    best = F.max("priority").over(Window.partitionBy("member_id", SOURCE_FILE))
    replaced = (
        rows.withColumn("best", best)
        .where("priority = best")
        .select("member_id", F.col(SOURCE_FILE).alias("file"), F.when(F.col(ACTION) != DELETE, F.col("value")).alias("value"))
        .distinct()
    )
    first = snapshot.select(key, F.lit(None).cast("string").alias("file"), value).distinct()
    # Number the states in which a member may change, and look up where each one ends.
    by_member = Window.partitionBy("member_id")
    numbered = first.unionByName(replaced).withColumn("state", F.dense_rank().over(by_member.orderBy(F.asc_nulls_first("file"))))
    ended = numbered.withColumn("next_file", F.min("file").over(by_member.orderBy("state").rangeBetween(1, 1)))
    run = F.col("state") - F.row_number().over(Window.partitionBy("member_id", "value").orderBy("state"))
    runs = (
        ended.where(F.col("value").isNotNull())
        .withColumn("run", run)
        .groupBy("member_id", "value", "run")
        .agg(F.min_by("file", "state").alias("from_file"), F.max_by("next_file", "state").alias("to_file"))
    )
    return runs.select(
        "member_id", "value", "from_file", "to_file",
        F.nullif(_month("from_file"), F.lit("")).alias("from_month"), F.nullif(_month("to_file"), F.lit("")).alias("to_month"),
    )
