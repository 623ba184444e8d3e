"""Report and question rules on rows built here."""

from __future__ import annotations

from collections import Counter

from starmend.operators import analytics
from starmend.operators.integrity import repair_foreign_keys
from starmend.operators.reporting import support_report

FACT = (
    "interaction_id string, channel string, category_id string, agent_id string, contact_center_id string, "
    "interaction_end string, call_duration_minutes double"
)
CENTERS = "contact_center_id string, contact_center_name string, location string"
CATS = "category_id string, category_name string, department string"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_report_groups_calls_and_minutes(spark):
    fact = spark.createDataFrame(
        [
            ("I1", "PHONE", "K1", "A", "C1", "2026-01-05 10:00:00-05:00", 10.0),
            ("I2", "phone ", "K1", "A", "C1", "2026-01-06 10:00:00-05:00", 5.0),
            ("I3", "web", "K1", "A", "C1", "2026-01-07 10:00:00-05:00", 3.0),  # a web row with minutes
            ("I4", None, "K1", "A", "C1", "2026-01-07 10:00:00-05:00", None),
            (None, "phone", "K1", "A", "C1", "2026-01-07 10:00:00-05:00", None),
            ("I5", "phone", "Unknown", "A", "C2", None, None),
            ("I6", "phone", "K1", "A", "C3", "2026-02-01 00:10:00-05:00", 7.0),
        ],
        FACT,
    )
    centers = spark.createDataFrame(
        [("C1", "Same Name", "x"), ("C2", "Other", "y"), ("C3", "Same Name", "z")], CENTERS
    )
    cats = spark.createDataFrame([("K1", "Cat", "Dept")], CATS)
    got = rows(support_report(fact, centers, cats))
    assert got == Counter(
        {
            ("2026-01", "Same Name", "Dept", 4, 2, 18.0): 1,
            (None, "Other", None, 1, 1, 0.0): 1,
            ("2026-02", "Same Name", "Dept", 1, 1, 7.0): 1,
        }
    )


def test_duplicate_dimension_key_doubles_report_but_not_repair(spark):
    fact = spark.createDataFrame([("I1", "phone", "K1", "A", "C1", "2026-01-05 10:00:00-05:00", 4.0)], FACT)
    centers = spark.createDataFrame([("C1", "Twice", "x"), ("C1", "Twice", "x")], CENTERS)
    cats = spark.createDataFrame([("K1", "Cat", "Dept")], CATS)
    assert rows(support_report(fact, centers, cats)) == Counter({("2026-01", "Twice", "Dept", 2, 2, 8.0): 1})
    agents = spark.createDataFrame([("A",)], "agent_id string")
    repaired = repair_foreign_keys(
        fact,
        [("agent_id", agents, "agent_id"), ("contact_center_id", centers, "contact_center_id"), ("category_id", cats, "category_id")],
    )
    assert repaired.count() == 1


def test_repair_is_exact_and_nulls_become_unknown(spark):
    fact = spark.createDataFrame(
        [("I1", "phone", "tech", "A", "C1", None, None), ("I2", "phone", "TECH ", None, "C1", None, None), ("I3", "phone", "TECH", "A", "C9", None, None)],
        FACT,
    )
    agents = spark.createDataFrame([("A",)], "agent_id string")
    centers = spark.createDataFrame([("C1", "n", "l")], CENTERS)
    cats = spark.createDataFrame([("TECH", "t", "d")], CATS)
    out = repair_foreign_keys(
        fact,
        [("agent_id", agents, "agent_id"), ("contact_center_id", centers, "contact_center_id"), ("category_id", cats, "category_id")],
    )
    got = {r["interaction_id"]: (r["category_id"], r["agent_id"], r["contact_center_id"]) for r in out.collect()}
    assert got == {"I1": ("Unknown", "A", "C1"), "I2": ("Unknown", "Unknown", "C1"), "I3": ("TECH", "A", "Unknown")}


REPORT = "month string, contact_center_name string, department string, total_interactions long, total_calls long, total_call_duration double"


def test_questions_ties_nulls_and_zero_calls(spark):
    report = spark.createDataFrame(
        [
            ("2026-01", "Beta", "D", 5, 2, 20.0),
            ("2026-02", "Alpha", "D", 5, 1, 10.0),
            ("2026-02", "Zeta", None, 3, 0, 9.0),
            (None, "Alpha", "D", 2, 0, 0.0),
            ("2026-01", None, "D", 7, 1, 1.0),
        ],
        REPORT,
    )
    assert rows(analytics.interactions_by_center(report)) == Counter({("Beta", 5): 1, ("Alpha", 7): 1, ("Zeta", 3): 1})
    assert analytics.busiest_month(report).collect()[0][:] == ("2026-01", 12)
    best = analytics.longest_avg_call(report).first()
    assert (best["contact_center_name"], best["avg_call_duration"]) == ("Alpha", 10.0)
    ranking = {r["contact_center_name"]: r["position"] for r in analytics.avg_call_ranking(report).collect()}
    assert ranking == {"Alpha": 1, "Beta": 2, "Zeta": 3}
    zeta = [r for r in analytics.call_totals_by_center(report).collect() if r[0] == "Zeta"][0]
    assert zeta["avg_call_duration"] is None
    answers = rows(analytics.business_answers(report))
    assert (2, "2026-01", 12, None, None, None) in answers and (3, "Alpha", None, 10.0, 1, 10.0) in answers


def test_busiest_month_tie_goes_to_smallest(spark):
    report = spark.createDataFrame([("2026-02", "A", "D", 5, 0, 0.0), ("2026-01", "B", "D", 5, 0, 0.0)], REPORT)
    assert analytics.busiest_month(report).first()["month"] == "2026-01"
