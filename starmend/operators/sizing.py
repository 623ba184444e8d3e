"""Broadcast decisions backed by a measured size.

A side is broadcast only when a bound on its in-memory size is known and
below the limit; otherwise the join is left to a shuffle (and to adaptive
execution, which may still switch strategy from runtime statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIMIT_CONF = "starmend.broadcast.maxBytes"
DEFAULT_LIMIT = 32 * 1024 * 1024
# Per-value overhead assumed on top of the text bytes when sizing a hashed relation.
ROW_OVERHEAD = 48


def broadcast_limit(spark: SparkSession) -> int:
    value = spark.conf.get(LIMIT_CONF, None)
    return int(value) if value else DEFAULT_LIMIT


def measured_bytes(df: DataFrame) -> int:
    """Bytes of ``df`` as text plus per-row overhead, from one aggregate job."""
    width = F.lit(0)
    for name in df.columns:
        width = width + F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int(row["n"]) * ROW_OVERHEAD + int(row["b"] or 0)


def measured_bytes_many(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Measured size of several frames, all in one job."""
    if not frames:
        return {}
    parts = []
    for name, df in frames.items():
        width = F.lit(0)
        for c in df.columns:
            width = width + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).select(
                F.lit(name).alias("name"), "n", "b"
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["name"]: int(r["n"]) * ROW_OVERHEAD + int(r["b"] or 0) for r in union.collect()}


def broadcast_if_small(df: DataFrame, limit: int | None = None, size: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when its size is within the limit, else ``df`` as is.

    ``size`` is a known upper bound on the size of ``df`` (for example the
    measured size of the table it was selected from); without it, ``df`` is
    measured by one aggregate job.
    """
    cap = broadcast_limit(df.sparkSession) if limit is None else limit
    bound = measured_bytes(df) if size is None else size
    return F.broadcast(df) if bound <= cap else df
