"""Publishing and reading back CSV, JSON and Parquet keeps every value."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from starmend.schema import AGENTS
from starmend.sources.files import check_format, format_of, publish, read_published, read_table
from starmend.sources.locations import new_run_folder

# Made-up agent rows for the test, with awkward text on purpose.
TRICKY = [
    ("AGT1", " Lead Space", "CC001", dt.date(2020, 1, 2), "TECH "),
    ("AGT2", 'Quote "q", comma', None, None, "tab\there"),
    ("AGT3", "Ünïcødé 名前", "CC002", dt.date(2021, 3, 4), "cr\rinside"),
    ("AGT4", "", "CC003", None, None),
]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_round_trip(spark, fmt):
    df = spark.createDataFrame(TRICKY, AGENTS.schema)
    path = new_run_folder(spark, "fmt") + "/agents_final"
    publish(df, path, fmt)
    back = read_published(spark, path, fmt, AGENTS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(TRICKY)


@pytest.mark.parametrize("fmt, codec, ending", [("csv", "gzip", ".csv.gz"), ("json", "gzip", ".json.gz"), ("parquet", None, ".zstd.parquet")])
def test_compressed_files_read_back(spark, fmt, codec, ending):
    df = spark.createDataFrame(TRICKY, AGENTS.schema)
    path = new_run_folder(spark, "fmt") + "/agents_final"
    publish(df, path, fmt, codec)
    back = read_published(spark, path, fmt, AGENTS)
    assert Counter(tuple(r) for r in back.collect()) == Counter(TRICKY)
    assert all(name.endswith(ending) for name in back.inputFiles())


def test_unknown_format_fails_before_writing(spark):
    with pytest.raises(ValueError):
        check_format("xlsx")
    with pytest.raises(ValueError):
        format_of("/x/table.xlsx")
    with pytest.raises(ValueError):
        publish(spark.createDataFrame(TRICKY, AGENTS.schema), "/nonexistent/never", "orc")


def test_json_array_document_reads_every_record(spark, tmp_path):
    doc = tmp_path / "agents_final.json"
    doc.write_text(
        '[{"agent_id": "A1", "full_name": "x ", "contact_center_id": null, "hire_date": "2020-01-02", "category_id": "K"},'
        ' {"agent_id": "A2", "full_name": null, "contact_center_id": "C", "hire_date": null, "category_id": null}]'
    )
    got = [tuple(r) for r in read_table(spark, str(doc), AGENTS).collect()]
    assert got == [("A1", "x ", None, dt.date(2020, 1, 2), "K"), ("A2", None, "C", None, None)]
