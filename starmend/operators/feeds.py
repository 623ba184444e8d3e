"""Change feeds: the rows that turn one version of a table into another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmend.functions.actions import ADD, DELETE, UPDATE
from starmend.operators.changes import matches_key
from starmend.schema import ACTION
from starmend.sources.locations import shared_root


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(_key, _old, _new) for each key whose rows differ, with the number of its rows in either version.

    The rows of a key are compared by sums over two 64-bit hashes of each row,
    so that only these travel. A hash passes over nulls, so it also takes in
    which columns are null.
    """
    columns = old.columns

    def side(table: DataFrame, was: int) -> DataFrame:
        nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
        hashes = [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]
        # Halves of 32 bits, whose sums stay within 64 bits.
        halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
        signed = ((-half if was else half).alias(f"_h{i}") for i, half in enumerate(halves))
        return table.select(F.col(key).alias("_key"), F.lit(was).alias("_was"), F.lit(1 - was).alias("_is"), *signed)

    sums = [F.sum(f"_h{i}").alias(f"_h{i}") for i in range(4)]
    totals = side(old, 1).unionByName(side(new, 0)).groupBy("_key").agg(F.sum("_was").alias("_old"), F.sum("_is").alias("_new"), *sums)
    return totals.where("_old <> _new or _h0 <> 0 or _h1 <> 0 or _h2 <> 0 or _h3 <> 0").select("_key", "_old", "_new")


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Change rows that lead from ``old`` to ``new``: whole rows with an action.

    Versions are compared per key as multisets of rows: all columns exactly,
    null equal to null, repeats counted. A key that only ``new`` has gives its
    rows as adds, one that has other rows than before gives its new rows as
    updates, and one that is gone gives one delete, null but for the key. So
    ``new`` is what is left of ``old`` without the listed keys, plus the adds
    and updates.
    """
    columns = old.columns
    shared_root(old.sparkSession)
    # Stored, as both kinds of rows below are looked up in it.
    keys = changed_keys(old, new, key).checkpoint()
    gone = keys.where("_new = 0").select(
        *(F.col("_key").alias(c) if c == key else F.lit(None).cast(old.schema[c].dataType).alias(c) for c in columns),
        F.lit(DELETE).alias(ACTION),
    )
    brought = new.join(keys.where("_new > 0"), matches_key(new, key, "_key"))
    action = F.when(F.col("_old") > 0, UPDATE).otherwise(ADD).alias(ACTION)
    return brought.select(*columns, action).unionByName(gone)
