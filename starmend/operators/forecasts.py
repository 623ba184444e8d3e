"""Expected events per group and day of a coming month, learned from the weeks before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = 8
# Weight of a week relative to the one after it.
DECAY = 0.9


def forecast_days(events: DataFrame, group: str, day: str, month: str, weeks: int = WEEKS, decay: float = DECAY) -> DataFrame:
    """(``group``, ``day``, forecast, actual) for every group seen before ``month`` ("2026-03") and each of its days.

    ``forecast`` is the weighted mean count of the same weekday over the last
    ``weeks`` weeks before the month; recent weeks weigh more, and days without
    events count as 0. ``actual`` counts the events of the day itself. Events
    from the month on never change a forecast. Null groups and days are ignored.
    """
    start = F.to_date(F.lit(f"{month}-01"))
    counts = events.where(F.col(group).isNotNull() & F.col(day).isNotNull()).groupBy(group, day).agg(F.count(F.lit(1)).alias("n"))
    # 0 for the last seven days before the month, 1 for the seven before those; negative from the month on.
    age = F.floor((F.datediff(start, day) - 1) / 7)
    weight = F.when(age.between(0, weeks - 1), F.pow(F.lit(decay), age)).otherwise(0.0)
    cell = F.when(F.col(day) < start, F.weekday(day))
    total = sum(decay**i for i in range(weeks))
    before = counts.groupBy(group).agg(
        F.max(F.col(day) < start).alias("known"),
        *(F.coalesce(F.sum(F.when(cell == d, F.col("n") * weight)), F.lit(0.0)).alias(f"w{d}") for d in range(7)),
        F.map_from_entries(F.collect_list(F.when(F.trunc(day, "month") == start, F.struct(day, "n")))).alias("actual"),
    )
    days = before.where("known").select("*", F.explode(F.sequence(start, F.last_day(start))).alias("d"))
    return days.select(
        group,
        F.col("d").alias(day),
        (F.array(*(f"w{d}" for d in range(7)))[F.weekday("d")] / total).alias("forecast"),
        F.coalesce(F.col("actual")[F.col("d")], F.lit(0)).cast("long").alias("actual"),
    )
