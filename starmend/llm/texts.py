"""Shared helpers: the documents table, tokenizer files, and column functions that run Python on text in bounded slices."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmend.sources.locations import new_run_folder
from starmend.sources.tables import read_parquet_table

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1_000_000
split_words = re.compile(WORD).findall


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "documents")


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, which cuts their lineage."""
    folder = new_run_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``most`` bytes; a longer text stands alone."""
    begin, held = 0, 0
    for i, size in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
        if i > begin and held + (size or 0) > most:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size or 0
    if begin < batch.num_rows:
        yield batch.slice(begin)


def with_python_columns(
    docs: DataFrame, text: str, fields: list[T.StructField], prepare: Callable[[], Callable[[list[str]], list]], most: int = SLICE_BYTES
) -> DataFrame:
    """``docs`` with columns that a Python function computes from the column ``text``.

    ``prepare`` runs once per task and returns a function from a list of texts
    (null is "") to one list or Arrow array per field. A column of ``docs``
    whose name equals a new one, whatever its case, is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    schema = T.StructType([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, arrow = prepare(), to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch, text, most):
                values = compute([t or "" for t in part.column(text).to_pylist()])
                old = [part.column(f.name) for f in kept]
                made = [v if isinstance(v, pa.Array) else pa.array(v, arrow.field(f.name).type) for v, f in zip(values, fields)]
                yield pa.RecordBatch.from_arrays([*old, *made], names=schema.names)

    return docs.mapInArrow(run, schema)
