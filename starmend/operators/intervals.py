"""How many intervals are in progress at any moment, per key and local day.

Both staffing views build on one sweep: intervals are cut at local midnight,
and starts and ends are counted per moment before they are put in order. A
day has at most 90,000 seconds, so that even the busiest key's day, whose
intervals may be many, is a short list by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmend.functions.times import EASTERN, local_day, local_midnight


def sweep(rows: DataFrame, key: str, start: str, end: str, zone: str = EASTERN) -> DataFrame:
    """Per key, local day and moment at which something changes: how many intervals are then in progress.

    An interval holds its start but not its end; rows whose end is missing or
    not later than their start are left out. Repeated rows count each. Returns
    ``key``, ``day``, ``moment``, ``until`` (the next moment, null after the
    last), ``begun`` (intervals that start or continue at the moment) and
    ``active``.
    """
    last_day = local_day(F.timestamp_micros(F.unix_micros(end) - 1), zone)
    days = (
        rows.where(F.col(start) < F.col(end))
        .select(key, F.col(start).alias("from"), F.col(end).alias("to"), F.explode(F.sequence(local_day(start, zone), last_day)).alias("day"))
        .withColumn("from", F.greatest("from", local_midnight("day", zone)))
        .withColumn("to", F.least("to", local_midnight(F.date_add("day", 1), zone)))
    )

    def event(moment: str, begun: int) -> Column:
        return F.struct(F.col(moment).alias("moment"), F.lit(begun).alias("begun"), F.lit(1 - begun).alias("ended"))

    moments = (
        days.select(key, "day", F.inline(F.array(event("from", 1), event("to", 0))))
        .groupBy(key, "day", "moment")
        .agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    )
    order = Window.partitionBy(key, "day").orderBy("moment")
    active = F.sum(F.col("begun") - F.col("ended")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return moments.select(key, "day", "moment", F.lead("moment").over(order).alias("until"), "begun", active.alias("active"))


def peak_concurrency(rows: DataFrame, key: str, start: str, end: str, zone: str = EASTERN) -> DataFrame:
    """Per key and local day: the most intervals in progress at once, and when that is first reached."""
    best = F.max(F.struct("active", (-F.unix_micros("moment")).alias("before"))).alias("best")
    peaks = sweep(rows, key, start, end, zone).groupBy(key, "day").agg(best)
    return peaks.select(key, "day", F.col("best.active").alias("peak"), F.timestamp_micros(-F.col("best.before")).alias("peak_start"))


def occupied_time(rows: DataFrame, key: str, start: str, end: str, zone: str = EASTERN) -> DataFrame:
    """Per key and local day: intervals, minutes in which at least one is in progress, and minutes from first to last.

    Minutes are elapsed time, also where the clocks change.
    """
    micros = F.unix_micros("until") - F.unix_micros("moment")
    days = sweep(rows, key, start, end, zone).groupBy(key, "day").agg(
        F.sum("begun").alias("intervals"),
        F.sum(F.when(F.col("active") > 0, micros)).alias("busy"),
        (F.max(F.unix_micros("moment")) - F.min(F.unix_micros("moment"))).alias("whole"),
    )
    return days.select(key, "day", "intervals", (F.col("busy") / 60e6).alias("occupied_minutes"), (F.col("whole") / 60e6).alias("span_minutes"))
