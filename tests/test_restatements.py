"""What one applied file changes in the monthly report, worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmend.operators.reporting import report_restatements
from starmend.schema import REPORT_SCHEMA, TABLES
from starmend.sources.locations import new_run_folder
from starmend.streaming import ChangeStream

# Made-up report rows.
BEFORE = [
    ("2026-01", "North", "Finance", 5, 2, 20.0),
    ("2026-01", "South", None, 1, 0, 0.0),
    ("2026-02", "North", "Finance", 3, 1, 7.0),
    ("2026-03", "North", "Finance", 1, 1, 1.0),
    (None, None, None, 2, 0, 0.0),
]
AFTER = [
    ("2026-01", "North", "Finance", 4, 2, 20.0),
    ("2026-01", "South", "Sales", 2, 0, 0.0),
    ("2026-02", "North", "Finance", 3, 1, 7.0005),
    (None, None, None, 2, 1, 3.0),
    ("2026-04", "North", "Finance", 0, 0, 0.0),
]


def test_restatements_by_month(spark):
    found = report_restatements(spark.createDataFrame(BEFORE, REPORT_SCHEMA), spark.createDataFrame(AFTER, REPORT_SCHEMA))
    assert {r["month"]: tuple(r)[1:] for r in found.collect()} == {
        # One row changed, one vanished, one appeared; the total stays.
        "2026-01": (False, 3, 0, 0, 0.0),
        "2026-03": (False, 1, -1, -1, -1.0),
        "2026-04": (True, 1, 0, 0, 0.0),
        None: (False, 1, 0, 1, 3.0),
    }


def test_stream_stores_restatements_per_file(spark):
    run = new_run_folder(spark, "restate-test")
    dimensions = {
        "agents": spark.createDataFrame([("A1", "Ann", "C1", None, "K1")], TABLES["agents"].schema),
        "contact_centers": spark.createDataFrame([("C1", "North", "X")], TABLES["contact_centers"].schema),
        "service_categories": spark.createDataFrame([("K1", "Billing", "Finance")], TABLES["service_categories"].schema),
    }

    def call(key, end, minutes):
        return (key, end, "phone", "K1", "A1", "C1", end, end, end, minutes, None)

    spec = TABLES["interactions"]
    snapshot = spark.createDataFrame([call("I1", "2026-01-10T12:00:00Z", 4.0), call("I2", "2026-01-11T12:00:00Z", 6.0)], spec.schema)
    # I1 is corrected to end in February (Eastern time), I3 is new, then I2 goes.
    first = [(*call("I1", "2026-02-01T06:00:00Z", 5.0), "update", "f1"), (*call("I3", "2026-03-01T04:59:00Z", 1.0), "add", "f1")]
    second = [(*call("I2", None, None), "delete", "f2")]
    schema = spec.schema.add("action", "string").add("source_file", "string")
    landing = f"{run}/landing"
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    stream = ChangeStream(spark, snapshot, f"{run}/state", dimensions=dimensions)
    stream.initialize()
    assert stream.restatements().count() == 0
    for _ in range(2):
        ChangeStream(spark, snapshot, f"{run}/state", dimensions=dimensions).start(
            landing, f"{run}/checkpoint", schema, max_files_per_trigger=2
        ).awaitTermination()
    assert sorted(map(tuple, stream.restatements().collect())) == [
        ("f1", "2026-01", False, 1, -1, -1, -4.0),
        ("f1", "2026-02", True, 1, 2, 2, 6.0),
        ("f2", "2026-01", False, 1, -1, -1, -6.0),
    ]


def test_the_report_of_a_stream_does_not_read_agents(spark):
    run = new_run_folder(spark, "report-dimensions")
    unread = spark.range(1).select(F.raise_error(F.lit("agents were read")).cast("string").alias("agent_id"))
    dimensions = {
        "agents": unread,
        "contact_centers": spark.createDataFrame([("C1", "North", "X")], TABLES["contact_centers"].schema),
        "service_categories": spark.createDataFrame([("K1", "Billing", "Finance")], TABLES["service_categories"].schema),
    }
    end = "2026-01-10T12:00:00Z"
    calls = [(f"I{i}", end, "phone", "K1", "A1", center, end, end, end, 4.0, None) for i, center in enumerate(["C1", "C1", "C9"])]
    stream = ChangeStream(spark, spark.createDataFrame(calls, TABLES["interactions"].schema), f"{run}/state", dimensions=dimensions)
    stream.initialize()
    assert [tuple(r) for r in stream.report().collect()] == [
        ("2026-01", "North", "Finance", 2, 2, 8.0),
        ("2026-01", None, "Finance", 1, 1, 4.0),
    ]
