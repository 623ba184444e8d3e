"""Questions and analyses over the support report and the final fact.

The three business questions read the stored report, never the fact. The
per-center analyses of phone-call timing read the repaired fact; they
aggregate per center id first (a partial aggregation that absorbs a hot
center), then attach names to the few aggregated rows and add up per name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmend.functions.measures import is_call, ratio
from starmend.functions.times import minutes_between, month_of_label
from starmend.operators.reporting import center_names, join_contact_center


def interactions_by_center(report: DataFrame) -> DataFrame:
    """Question 1: interactions per non-null center name over all months."""
    return (
        report.where(F.col("contact_center_name").isNotNull())
        .groupBy("contact_center_name")
        .agg(F.sum("total_interactions").cast("long").alias("total_interactions"))
    )


def interactions_by_month(report: DataFrame) -> DataFrame:
    """Interactions per non-null reporting month across all centers."""
    return (
        report.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("total_interactions").cast("long").alias("total_interactions"))
    )


def busiest_month(report: DataFrame) -> DataFrame:
    """Question 2: the month with most interactions; a tie goes to the smallest month."""
    return interactions_by_month(report).orderBy(F.desc("total_interactions"), F.asc("month")).limit(1)


def call_totals_by_center(report: DataFrame) -> DataFrame:
    """Call minutes, calls and their ratio per non-null center name (a ratio of sums)."""
    sums = (
        report.where(F.col("contact_center_name").isNotNull())
        .groupBy("contact_center_name")
        .agg(
            F.sum("total_call_duration").alias("total_call_duration"),
            F.sum("total_calls").cast("long").alias("total_calls"),
        )
    )
    return sums.withColumn("avg_call_duration", ratio("total_call_duration", "total_calls"))


def _by_average():
    return [F.desc_nulls_last("avg_call_duration"), F.asc("contact_center_name")]


def longest_avg_call(report: DataFrame) -> DataFrame:
    """Question 3: the center with the largest average call; null last, ties by name."""
    return call_totals_by_center(report).orderBy(*_by_average()).limit(1)


def avg_call_ranking(report: DataFrame) -> DataFrame:
    """Every center ranked by average call, 1 for the longest, null averages last.

    The ranking runs over one row per center name (the size of a dimension,
    not of the fact), so a single ordered window is cheap.
    """
    totals = call_totals_by_center(report)
    w = Window.orderBy(*_by_average())
    return totals.select(
        "contact_center_name",
        "avg_call_duration",
        "total_calls",
        F.row_number().over(w).cast("int").alias("position"),
    )


def business_answers(report: DataFrame) -> DataFrame:
    """The three answers as rows of one table, keyed by question number and answer key."""
    q1 = interactions_by_center(report).select(
        F.lit(1).alias("question"),
        F.col("contact_center_name").alias("answer_key"),
        "total_interactions",
        F.lit(None).cast("double").alias("total_call_duration"),
        F.lit(None).cast("long").alias("total_calls"),
        F.lit(None).cast("double").alias("avg_call_duration"),
    )
    q2 = busiest_month(report).select(
        F.lit(2).alias("question"),
        F.col("month").alias("answer_key"),
        "total_interactions",
        F.lit(None).cast("double").alias("total_call_duration"),
        F.lit(None).cast("long").alias("total_calls"),
        F.lit(None).cast("double").alias("avg_call_duration"),
    )
    q3 = longest_avg_call(report).select(
        F.lit(3).alias("question"),
        F.col("contact_center_name").alias("answer_key"),
        F.lit(None).cast("long").alias("total_interactions"),
        "total_call_duration",
        "total_calls",
        "avg_call_duration",
    )
    return q1.unionByName(q2).unionByName(q3).withColumn("question", F.col("question").cast("int"))


def department_monthly_volume(report: DataFrame) -> DataFrame:
    """Report measures re-aggregated per month and department, nulls as their own groups."""
    return report.groupBy("month", "department").agg(
        F.sum("total_interactions").cast("long").alias("total_interactions"),
        F.sum("total_calls").cast("long").alias("total_calls"),
        F.sum("total_call_duration").alias("total_call_duration"),
    )


def _phone(df: DataFrame) -> DataFrame:
    return df.where(is_call(F.col("channel")) == 1)


def _per_center_then_name(per_center: DataFrame, centers: DataFrame, sums: list[str]) -> DataFrame:
    """Attach names to per-center-id aggregates and add them up per non-null name."""
    named = per_center.join(center_names(centers), "contact_center_id", "left").where(
        F.col("contact_center_name").isNotNull()
    )
    return named.groupBy("contact_center_name").agg(*[F.sum(c).alias(c) for c in sums])


def wrap_up_delay(fact: DataFrame, centers: DataFrame) -> DataFrame:
    """Per center: phone calls ending after the agent resolved them, and by how much.

    ``fact`` has instants in ``agent_resolution_timestamp`` and
    ``interaction_end``; the delay is measured between instants in minutes.
    """
    calls = _phone(fact).where(
        F.col("agent_resolution_timestamp").isNotNull() & F.col("interaction_end").isNotNull()
    )
    delay = minutes_between("agent_resolution_timestamp", "interaction_end")
    per_center = calls.groupBy("contact_center_id").agg(
        F.count(F.lit(1)).alias("phone_calls"),
        F.count_if(delay > 0).alias("delayed_calls"),
        F.sum(delay).alias("total_delay_minutes"),
    )
    out = _per_center_then_name(per_center, centers, ["phone_calls", "delayed_calls", "total_delay_minutes"])
    return out.select(
        "contact_center_name",
        F.col("phone_calls").cast("long").alias("phone_calls"),
        F.col("delayed_calls").cast("long").alias("delayed_calls"),
        F.col("total_delay_minutes").cast("double").alias("total_delay_minutes"),
        ratio("total_delay_minutes", "phone_calls").alias("avg_delay_minutes"),
    )


def agent_work_time(fact: DataFrame, centers: DataFrame) -> DataFrame:
    """Per center: mean minutes from call start to the agent's resolution, between instants."""
    calls = _phone(fact).where(
        F.col("interaction_start").isNotNull() & F.col("agent_resolution_timestamp").isNotNull()
    )
    work = minutes_between("interaction_start", "agent_resolution_timestamp")
    per_center = calls.groupBy("contact_center_id").agg(
        F.count(F.lit(1)).alias("phone_calls"), F.sum(work).alias("total_work_minutes")
    )
    out = _per_center_then_name(per_center, centers, ["phone_calls", "total_work_minutes"])
    return out.select(
        "contact_center_name",
        F.col("phone_calls").cast("long").alias("phone_calls"),
        F.col("total_work_minutes").cast("double").alias("total_work_minutes"),
        ratio("total_work_minutes", "phone_calls").alias("avg_work_minutes"),
    )


def call_length_drivers(fact: DataFrame, centers: DataFrame) -> DataFrame:
    """Per center: why its mean phone call is longer or shorter than the mean of all centers.

    A call is the agent's work (start to resolution) and a delay (resolution to
    end). The difference from the overall mean is the sum of ``delay_effect``,
    ``mix_effect`` (its calls fall into categories that take longer everywhere)
    and ``work_effect`` (its agents take longer within the same categories).
    Only sums per center and category are shuffled or ordered.
    """
    calls = _phone(fact).dropna(subset=["interaction_start", "agent_resolution_timestamp", "interaction_end"])
    parts = calls.groupBy("contact_center_id", "category_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(minutes_between("interaction_start", "agent_resolution_timestamp")).alias("work"),
        F.sum(minutes_between("agent_resolution_timestamp", "interaction_end")).alias("delay"),
    )
    sums = ["calls", "work", "delay"]
    named = parts.join(center_names(centers), "contact_center_id").where(F.col("contact_center_name").isNotNull())
    named = named.groupBy("contact_center_name", "category_id").agg(*(F.sum(c).alias(c) for c in sums))
    category, everything = Window.partitionBy("category_id"), Window.partitionBy(F.lit(1))
    usual = F.sum("work").over(category) / F.sum("calls").over(category)
    compared = named.select(
        "contact_center_name", *sums, (F.col("calls") * usual).alias("expected"), *(F.sum(c).over(everything).alias(f"all_{c}") for c in sums)
    )
    out = compared.groupBy("contact_center_name").agg(
        *(F.sum(c).alias(c) for c in (*sums, "expected")), *(F.first(f"all_{c}").alias(f"all_{c}") for c in sums)
    )
    mean = lambda c: F.col(c) / F.col("calls")
    overall = lambda c: F.col(f"all_{c}") / F.col("all_calls")
    return out.select(
        "contact_center_name",
        F.col("calls").cast("long").alias("phone_calls"),
        (mean("work") + mean("delay")).alias("avg_minutes"),
        (overall("work") + overall("delay")).alias("overall_minutes"),
        (mean("delay") - overall("delay")).alias("delay_effect"),
        (mean("expected") - overall("work")).alias("mix_effect"),
        (mean("work") - mean("expected")).alias("work_effect"),
    )


def call_duration_quantiles(
    fact: DataFrame, centers: DataFrame, accuracy: int = 10_000, centers_size: int | None = None
) -> DataFrame:
    """Approximate p50, p90 and p99 of phone call minutes per center name.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partially aggregated before the shuffle and a hot center does not land in
    one task. Results are values that occur in the data, with rank error at
    most ``1 / accuracy`` of the group size.
    """
    calls = _phone(fact).where(F.col("call_duration_minutes").isNotNull())
    named = join_contact_center(
        calls.select("contact_center_id", "call_duration_minutes"), centers, centers_size
    ).where(F.col("contact_center_name").isNotNull())
    q = F.percentile_approx("call_duration_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = named.groupBy("contact_center_name").agg(
        F.count(F.lit(1)).alias("phone_calls"), q.alias("q")
    )
    return agg.select(
        "contact_center_name",
        F.col("phone_calls").cast("long").alias("phone_calls"),
        F.col("q")[0].cast("double").alias("p50_minutes"),
        F.col("q")[1].cast("double").alias("p90_minutes"),
        F.col("q")[2].cast("double").alias("p99_minutes"),
    )


def channel_mix_by_center(fact: DataFrame, centers: DataFrame) -> DataFrame:
    """Fact rows per center name and lower-cased (untrimmed) channel, nulls as groups."""
    per_center = fact.groupBy("contact_center_id", F.lower("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = per_center.join(center_names(centers), "contact_center_id", "left")
    return named.groupBy("contact_center_name", "channel").agg(F.sum("rows").cast("long").alias("rows"))


def agent_monthly_workload(final_fact: DataFrame, month: Column | None = None) -> DataFrame:
    """Interactions, calls and call minutes per Eastern month and (repaired) agent.

    ``month`` defaults to the first seven characters of the labelled end time.
    """
    m = month_of_label("interaction_end") if month is None else month
    return final_fact.groupBy(m.alias("month"), F.col("agent_id")).agg(
        F.count("interaction_id").alias("interactions"),
        F.sum(is_call("channel")).cast("long").alias("calls"),
        F.coalesce(F.sum("call_duration_minutes"), F.lit(0.0)).alias("call_minutes"),
    )


def agent_center_mismatch(final_fact: DataFrame, agents: DataFrame) -> DataFrame:
    """Agents with fact rows booked to a center that none of their final rows names.

    The fact is counted per (agent, center) first, then matched against the
    agents' distinct (agent, center) pairs, which are no bigger than the agents.
    """
    per_pair = (
        final_fact.where(F.col("agent_id") != "Unknown")
        .groupBy("agent_id", "contact_center_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    homes = (
        agents.select(F.col("agent_id").alias("_a"), F.col("contact_center_id").alias("_c"))
        .where(F.col("_a").isNotNull() & F.col("_c").isNotNull())
        .distinct()
        .withColumn("_home", F.lit(True))
    )
    matched = per_pair.join(
        homes,
        (per_pair["agent_id"] == F.col("_a")) & (per_pair["contact_center_id"] == F.col("_c")),
        "left",
    )
    out = matched.groupBy("agent_id").agg(
        F.sum("n").cast("long").alias("fact_rows"),
        F.sum(F.when(F.col("_home").isNull(), F.col("n")).otherwise(0)).cast("long").alias("mismatched_rows"),
    )
    return out.where(F.col("mismatched_rows") > 0)


def satisfaction_by_center_month(final_fact: DataFrame, centers: DataFrame, month: Column | None = None) -> DataFrame:
    """Customer satisfaction per Eastern month and center name.

    Counts rated interactions (non-null ``satisfaction_rating``), their mean
    rating and how many are low (2 or below). Ratings are additive per
    (month, center id) first, so a hot center is absorbed by partial
    aggregation; names are attached to the aggregated rows and centers sharing
    a name are added together.
    """
    rated = final_fact.where(F.col("satisfaction_rating").isNotNull())
    m = month_of_label("interaction_end") if month is None else month
    per_center = rated.groupBy(m.alias("month"), F.col("contact_center_id")).agg(
        F.count(F.lit(1)).alias("rated"),
        F.sum("satisfaction_rating").alias("rating_sum"),
        F.count_if(F.col("satisfaction_rating") <= 2).alias("low"),
    )
    named = per_center.join(center_names(centers), "contact_center_id", "left")
    out = named.groupBy("month", "contact_center_name").agg(
        F.sum("rated").cast("long").alias("rated_interactions"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("low").cast("long").alias("low_ratings"),
    )
    return out.select(
        "month",
        "contact_center_name",
        "rated_interactions",
        ratio("rating_sum", "rated_interactions").alias("avg_rating"),
        "low_ratings",
    )
