"""Foreign-key repair: fact references missing from the final dimensions become ``Unknown``.

Repair runs once, after every table is replayed, so a fact whose dimension
member arrives in a later change file keeps its reference. No ``Unknown``
member is added to any dimension, and the fact's row count never changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmend.operators.changes import UNKNOWN
from starmend.operators.sizing import broadcast_limit, measured_bytes
from starmend.sources.locations import shared_root


def dimension_keys(dim: DataFrame, key: str, size: int | None = None) -> DataFrame:
    """Distinct non-null keys of a dimension: broadcast if small, otherwise stored.

    ``size`` bounds the dimension's size (its keys are smaller still); without
    it the keys are measured. A join right above ``distinct()`` would reuse its
    partitioning, and adaptive execution cannot split a hot key then; stored
    keys are shuffled anew, and it can.
    """
    keys = dim.select(F.col(key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    bound = measured_bytes(keys) if size is None else size
    if bound <= broadcast_limit(keys.sparkSession):
        return F.broadcast(keys)
    shared_root(keys.sparkSession)
    return keys.checkpoint()


def repair_foreign_keys(fact: DataFrame, references: list[tuple]) -> DataFrame:
    """Set each foreign key to ``Unknown`` where it equals no key of its dimension.

    ``references`` lists ``(fact_column, dimension, dimension_key[, size])``. Matching is
    exact text equality; a null reference becomes ``Unknown``. Each dimension's
    distinct keys are joined once (a broadcast join when their measured size
    allows, otherwise a shuffle join that adaptive execution can split on a hot
    key), so the row count and row order within partitions are kept.
    """
    out = fact
    cols = fact.columns
    for i, ref in enumerate(references):
        column, dim, key = ref[:3]
        size = ref[3] if len(ref) > 3 else None
        keys = dimension_keys(dim, key, size).withColumnRenamed("_dim_key", f"_fk{i}")
        joined = out.join(keys, out[column] == F.col(f"_fk{i}"), "left")
        out = joined.select(
            *[
                F.when(F.col(f"_fk{i}").isNotNull(), F.col(c)).otherwise(F.lit(UNKNOWN)).alias(c)
                if c == column
                else F.col(c)
                for c in cols
            ]
        )
    return out


def orphan_references(fact: DataFrame, references: list[tuple]) -> DataFrame:
    """Per foreign-key column and value missing from its dimension, the rows carrying it.

    The foreign keys of a row become rows of their own, so that one pass over
    the fact counts them all (a partial aggregation: a hot value costs no more
    than a cold one). Only the distinct values meet the dimension keys. Nulls
    are reported as a null ``missing_value``.
    """
    cells = F.array(*(F.struct(F.lit(ref[0]).alias("fk_column"), F.col(ref[0]).alias("missing_value")) for ref in references))
    counts = fact.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("rows"))
    keys = reduce(
        DataFrame.unionByName,
        (dim.select(F.lit(column).alias("fk_column"), F.col(key).alias("missing_value")) for column, dim, key, *_ in references),
    ).distinct()
    return counts.select("cell.*", "rows").join(keys, ["fk_column", "missing_value"], "left_anti")
