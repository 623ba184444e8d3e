"""Columns of vectors: which rows can take part, and their values as NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled(vector: Column, factor: int, offset: int = 0, bits: int = 40) -> Column:
    """The entries as whole numbers, floor(factor * entry) + offset.

    Null where the vector is null or holds a null, an infinite or an undefined
    entry, or one whose whole number takes more than ``bits`` bits.
    """
    entries = F.transform(vector, lambda x: F.floor(x.cast("double") * factor).try_cast("long") + offset)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * factor >= 2.0**bits))
    return F.when(~bad, entries)


def of_usual_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector has the length that most have (the greater one of two), and that length.

    Null vectors have none. A table without vectors gives no rows and length 0.
    """
    size = F.size(F.col(vector))
    most = rows.where(F.col(vector).isNotNull()).groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    length = int(most["size"]) if most else 0
    return rows.where(F.col(vector).isNotNull() & (size == length)), length


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
