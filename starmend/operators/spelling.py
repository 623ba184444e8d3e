"""References that miss their dimension only by letter case or outer white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmend.functions.actions import UPDATE
from starmend.operators.changes import UNKNOWN
from starmend.operators.sizing import broadcast_if_small
from starmend.schema import ACTION
from starmend.sources.locations import shared_root

BLANKS = " \t\r\n"


def folded(text: Column | str) -> Column:
    """Lower-cased text without outer spaces, tabs and line breaks."""
    return F.trim(F.lower(text), F.lit(BLANKS))


def spelling_corrections(fact: DataFrame, references: list[tuple]) -> DataFrame:
    """(fk_column, value, key): misspelt references of ``fact`` and the keys that they mean.

    ``references`` lists ``(fact_column, dimension, dimension_key[, size])``. A
    value is misspelt if it is no key itself and exactly one distinct key equals
    it once both are folded. Only distinct values meet the keys, so a value that
    most rows hold costs no more than others. The result is stored.
    """
    cells = F.array(*(F.struct(F.lit(ref[0]).alias("fk_column"), F.col(ref[0]).alias("value")) for ref in references))
    values = fact.select(F.explode(cells).alias("cell")).select("cell.*").distinct().where(F.col("value") != UNKNOWN)
    keys = reduce(DataFrame.unionByName, (dim.select(F.lit(column).alias("fk_column"), F.col(key).alias("key")) for column, dim, key, *_ in references))
    spelled = keys.where(F.col("key").isNotNull()).groupBy("fk_column", folded("key").alias("folded"))
    meant = spelled.agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last").drop("last")
    found = values.withColumn("folded", folded("value")).join(meant, ["fk_column", "folded"]).where("value <> key")
    shared_root(fact.sparkSession)
    return found.select("fk_column", "value", "key").checkpoint()


def restored_rows(fact: DataFrame, references: list[tuple], key: str) -> DataFrame:
    """Updates that spell references as their dimension does.

    All rows of each ``key`` with a misspelt reference are returned, repeats
    included, since an update replaces every row of its key. Rows whose key is
    null or ``Unknown`` cannot be addressed and are left out.
    """
    corrections = spelling_corrections(fact, references)
    rows = fact.where(F.col(key) != UNKNOWN)
    fixes = []
    for i, (column, *_) in enumerate(references):
        fix = corrections.where(F.col("fk_column") == column).select(F.col("value").alias(f"_value{i}"), F.col("key").alias(f"_fix{i}"))
        rows = rows.join(broadcast_if_small(fix), F.col(column) == F.col(f"_value{i}"), "left")
        fixes.append(F.col(f"_fix{i}"))
    touched = rows.where(F.coalesce(*fixes).isNotNull()).select(F.col(key).alias("_touched")).distinct().checkpoint()
    rows = rows.join(broadcast_if_small(touched), F.col(key) == F.col("_touched"), "left_semi")
    fixed = {ref[0]: F.coalesce(fix, F.col(ref[0])) for ref, fix in zip(references, fixes)}
    return rows.select(*(fixed.get(c, F.col(c)).alias(c) for c in fact.columns), F.lit(UPDATE).alias(ACTION))
