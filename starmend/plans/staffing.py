"""Staffing views over a folder of the star schema's tables: calls at once, calls to expect, and how busy agents are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmend.functions.measures import is_call, ratio
from starmend.functions.times import local_wall_clock
from starmend.operators.changes import replay
from starmend.operators.forecasts import forecast_days
from starmend.operators.integrity import dimension_keys
from starmend.operators.intervals import occupied_time, peak_concurrency
from starmend.plans.queries import replay_interactions
from starmend.schema import TABLES
from starmend.sources.tables import load_changes, load_snapshot


def _of_members(rows: DataFrame, spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    """Rows whose key is one of the final dimension's."""
    spec = TABLES[dimension]
    final = replay(load_snapshot(spark, data_dir, dimension), load_changes(spark, data_dir, dimension), spec)
    return rows.join(dimension_keys(final, spec.key), F.col(spec.key) == F.col("_dim_key"), "left_semi")


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per center and Eastern day, the most phone calls in progress at once, and when that was first reached."""
    calls = replay_interactions(spark, data_dir).where(is_call("channel") == 1)
    calls = _of_members(calls.select("contact_center_id", "interaction_start", "interaction_end"), spark, data_dir, "contact_centers")
    peaks = peak_concurrency(calls, "contact_center_id", "interaction_start", "interaction_end")
    return peaks.withColumnRenamed("peak", "peak_calls")


def forecast_daily_calls(spark: SparkSession, data_dir: str, month: str = "2026-03") -> DataFrame:
    """Phone calls to expect per center and Eastern day of ``month``, beside those that then came."""
    calls = replay_interactions(spark, data_dir).where(is_call("channel") == 1)
    calls = calls.select("contact_center_id", F.to_date(local_wall_clock("interaction_start")).alias("day"))
    days = forecast_days(_of_members(calls, spark, data_dir, "contact_centers"), "contact_center_id", "day", month)
    return days.withColumnsRenamed({"forecast": "forecast_calls", "actual": "actual_calls"})


def agent_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent and Eastern day, minutes spent on interactions against the minutes from the first to the last.

    An interaction occupies its agent from its start to the resolution;
    interactions that overlap count once.
    """
    rows = replay_interactions(spark, data_dir).select("agent_id", "interaction_start", "agent_resolution_timestamp")
    days = occupied_time(_of_members(rows, spark, data_dir, "agents"), "agent_id", "interaction_start", "agent_resolution_timestamp")
    return days.select(
        "agent_id",
        "day",
        F.col("intervals").alias("interactions"),
        F.col("occupied_minutes").alias("handled_minutes"),
        F.col("span_minutes").alias("working_minutes"),
        ratio("occupied_minutes", "span_minutes").alias("utilization"),
    )
