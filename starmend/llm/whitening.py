"""Whitening of vectors: their leading components, uncorrelated and with variance 1.

The covariance is summed by Spark, in two passes: sums first, then products of
centred entries. What is left is one matrix of the vectors' length. Its leading
eigenvalues are isolated by spectrum slicing: the signs of the pivots of a
symmetric factorisation of (covariance - shift) tell how many eigenvalues lie
above the shift. Within its slice, Rayleigh quotient iteration finds the
eigenvalue and its vector, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmend.llm.vectors import matrix

# Eigenvalues are told apart down to this share of the largest.
TOLERANCE = 1e-13
# A pivot of one row needs a diagonal entry of this share of the largest entry; else two rows make one.
_PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(symmetric: np.ndarray, shift: float) -> int:
    """Eigenvalues greater than ``shift``: the positive pivots of a factorisation L D L' of the shifted matrix."""
    left, above = symmetric - shift * np.eye(len(symmetric)), 0
    while len(left):
        sizes = np.abs(left)
        at = int(sizes.diagonal().argmax())
        if sizes[at, at] >= _PIVOT * sizes.max():
            pivots = [at]
            above += left[at, at] > 0
            if left[at, at] == 0:
                break
        else:
            # Two rows whose block has a negative determinant: one eigenvalue on either side.
            pivots = list(divmod(int(sizes.argmax()), len(left)))
            above += 1
        rest = np.setdiff1d(np.arange(len(left)), pivots)
        across = left[np.ix_(pivots, rest)]
        left = left[np.ix_(rest, rest)] - across.T @ np.linalg.solve(left[np.ix_(pivots, pivots)], across)
    return above


def _rayleigh(symmetric: np.ndarray, value: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit vector near ``value``, orthogonal to those found before."""
    vector = np.random.default_rng(len(found)).standard_normal(len(symmetric))
    for step in range(30):
        for other in (*found, *found):
            vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
        image = symmetric @ vector
        quotient = float(vector @ image)
        if np.linalg.norm(image - quotient * vector) <= 1e-15 * scale * len(symmetric) ** 0.5:
            return quotient, vector
        # The first steps keep the given value as their shift, which keeps the iteration in its slice.
        value = quotient if step > 2 else value
        try:
            vector = np.linalg.solve(symmetric - value * np.eye(len(symmetric)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(symmetric - (value + TOLERANCE * scale) * np.eye(len(symmetric)), vector)
    return quotient, vector


def leading_components(symmetric: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues in falling order, and their unit vectors as rows.

    Eigenvalues that are zero to rounding are left out. Equal ones get orthogonal vectors.
    """
    values, vectors = [], []
    scale = float(np.abs(symmetric).sum(axis=1).max()) if len(symmetric) else 0.0
    step = TOLERANCE * scale
    while len(vectors) < min(most, len(symmetric)) and eigenvalues_above(symmetric, 10 * step) > len(vectors):
        number, low, high = len(vectors) + 1, 0.0, 2 * scale
        while True:
            middle = (low + high) / 2
            if eigenvalues_above(symmetric, middle) >= number:
                low = middle
            else:
                high = middle
            alone = eigenvalues_above(symmetric, low) == number and eigenvalues_above(symmetric, high) == number - 1
            if alone or high - low <= step:
                value, vector = _rayleigh(symmetric, (low + high) / 2, vectors, scale)
                certain = eigenvalues_above(symmetric, value + 10 * step) < number <= eigenvalues_above(symmetric, value - 10 * step)
                if certain or high - low <= step / 8:
                    break
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(vectors), len(symmetric))


@dataclass
class Whitening:
    """What :func:`fit` learns: all of it has the size of one vector, or of a few."""

    rows: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    components: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Differences from the mean; the subtraction is exact."""
        return (self.rows * vectors - self.sums) / self.rows

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times the squared number of rows, exactly; null beyond 64 bits."""
        away = self.rows * vectors - self.sums
        if away.size and float(np.abs(away).max()) ** 2 * away.shape[1] >= 2.0**62:
            return [n if n < 2**63 else None for n in (away.astype(object) ** 2).sum(axis=1)]
        return (away**2).sum(axis=1).tolist()


def _summed(rows: DataFrame, vector: str, length: int, add: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of what ``add`` makes of a batch of vectors: within tasks first, then by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = add(matrix(batch.column(0), length)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "value"])

    cells = rows.select(vector).mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect())])


def fit(rows: DataFrame, vector: str, length: int, most: int) -> Whitening:
    """Mean, covariance (divisor: the number of rows) and leading components of all rows.

    ``vector`` holds whole numbers (array of long) and has ``length`` entries in every row.
    """
    first = _summed(rows, vector, length, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(first):
        return Whitening(0, np.zeros(length, np.int64), 0.0, np.zeros(0), np.zeros((0, length)))
    fitted = Whitening(int(first[-1]), first[:-1], 0.0, np.zeros(0), np.zeros((0, length)))

    def products(vectors: np.ndarray) -> np.ndarray:
        centred = fitted.centred(vectors)
        return centred.T @ centred

    covariance = _summed(rows, vector, length, products, "double").reshape(length, length) / fitted.rows
    covariance = (covariance + covariance.T) / 2
    values, components = leading_components(covariance, most)
    return Whitening(fitted.rows, fitted.sums, float(np.trace(covariance)), values, components)


def identity_error(rows: DataFrame, vector: str, length: int, fitted: Whitening) -> float:
    """Largest entry, in size, of the whitened rows' covariance minus the identity; 0 without components."""
    if not len(fitted.values):
        return 0.0

    def products(vectors: np.ndarray) -> np.ndarray:
        whitened = fitted.whitened(vectors)
        return whitened.T @ whitened

    covariance = _summed(rows, vector, length, products, "double").reshape(len(fitted.values), -1) / fitted.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(rows: DataFrame, vector: str, length: int, fitted: Whitening) -> DataFrame:
    """``rows`` with the columns ``whitened`` (an entry per component) and ``deviation``; equal names are replaced.

    ``deviation`` is the squared distance from the mean, times the squared
    number of fitted rows: a whole number, null if it takes more than 64 bits.
    """
    fields = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    kept = [f for f in rows.schema.fields if f.name.lower() not in ("whitened", "deviation")]
    schema = T.StructType([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column(vector), length)
                made = [list(fitted.whitened(vectors)), fitted.deviations(vectors)]
                columns = [*(batch.column(f.name) for f in kept), *(pa.array(v, arrow.field(f.name).type) for v, f in zip(made, fields))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
