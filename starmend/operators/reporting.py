"""The monthly support report and the enrichment joins it is built from.

The report counts interactions, phone calls and call minutes per Eastern
reporting month, contact-center name and department. Because all three
measures are additive, the fact is first aggregated by month and the two
foreign keys (a partial aggregation, so the busiest center costs no more than
any other), and only those few rows meet the dimensions. A dimension key
present twice then doubles its facts' measures, exactly as a row-level left
join would double the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmend.functions.measures import is_call
from starmend.functions.times import month_of_label
from starmend.operators.sizing import broadcast_if_small
from starmend.schema import REPORT_SCHEMA, require_columns

REPORT_KEYS = ["month", "contact_center_name", "department"]


def center_names(centers: DataFrame) -> DataFrame:
    """``contact_center_id -> contact_center_name``, repeats kept."""
    return centers.select("contact_center_id", "contact_center_name")


def category_departments(categories: DataFrame) -> DataFrame:
    """``category_id -> department``, repeats kept."""
    return categories.select("category_id", "department")


def join_contact_center(fact: DataFrame, centers: DataFrame, size: int | None = None) -> DataFrame:
    """Left join of fact rows to the current center name; unknown centers get a null name.

    For row-level fact input the centers are broadcast when their size (the
    bound ``size``, or a measurement) allows; a fact row whose center key is
    present twice appears twice.
    """
    return fact.join(broadcast_if_small(center_names(centers), size=size), "contact_center_id", "left")


def join_department(fact: DataFrame, categories: DataFrame, size: int | None = None) -> DataFrame:
    """Left join of fact rows to the current department through the service category."""
    return fact.join(broadcast_if_small(category_departments(categories), size=size), "category_id", "left")


def support_report(
    fact: DataFrame, centers: DataFrame, categories: DataFrame, month: Column | None = None
) -> DataFrame:
    """Report rows from the final (repaired, localized) tables, unsorted.

    ``fact.interaction_end`` is the local label text; its first seven characters
    are the month. A caller holding the repaired fact with raw time text passes
    ``month`` (the Eastern month of the parsed end) instead, which is the same
    value without building the whole label. Null month, name and department
    form their own groups.
    """
    require_columns(fact, "interactions", ["interaction_end"])
    partial = fact.groupBy(
        (month_of_label(F.col("interaction_end")) if month is None else month).alias("month"),
        F.col("contact_center_id"),
        F.col("category_id"),
    ).agg(
        F.count("interaction_id").alias("n"),
        F.sum(is_call(F.col("channel"))).alias("calls"),
        F.sum("call_duration_minutes").alias("minutes"),
    )
    # Both sides are now dimension-sized; the planner picks the join strategy.
    enriched = partial.join(center_names(centers), "contact_center_id", "left").join(
        category_departments(categories), "category_id", "left"
    )
    report = enriched.groupBy(*REPORT_KEYS).agg(
        F.sum("n").cast("long").alias("total_interactions"),
        F.sum("calls").cast("long").alias("total_calls"),
        F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("total_call_duration"),
    )
    return report.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])


def sort_report(report: DataFrame) -> DataFrame:
    """Order by month, center name and department, ascending with nulls last."""
    return report.orderBy(*[F.asc_nulls_last(c) for c in REPORT_KEYS])


def report_restatements(before: DataFrame, after: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Per month, how a new state of the report differs from the one before.

    A month is listed if any of its rows appears, vanishes or changes a measure;
    call minutes that differ by up to ``tolerance`` count as unchanged.
    ``changed_rows`` counts these rows, ``first_reported`` says that the month
    had none before, and the changes are the month's totals after minus before.
    """
    measures = ["total_interactions", "total_calls", "total_call_duration"]

    def signed(report: DataFrame, sign: int) -> DataFrame:
        return report.select(*REPORT_KEYS, *((F.col(m) * sign).alias(m) for m in measures), F.lit(sign).alias("side"))

    rows = (
        signed(before, -1)
        .unionByName(signed(after, 1))
        .groupBy(*REPORT_KEYS)
        .agg(*(F.sum(m).alias(m) for m in measures), F.min("side").alias("first"), F.max("side").alias("last"))
    )
    changed = (
        (F.col("first") == F.col("last"))
        | (F.col("total_interactions") != 0)
        | (F.col("total_calls") != 0)
        | (F.abs("total_call_duration") > tolerance)
    )
    months = rows.groupBy("month").agg(
        (F.min("first") == 1).alias("first_reported"),
        F.count_if(changed).alias("changed_rows"),
        F.sum("total_interactions").alias("interactions_change"),
        F.sum("total_calls").alias("calls_change"),
        F.sum("total_call_duration").alias("call_duration_change"),
    )
    return months.where(F.col("changed_rows") > 0)
