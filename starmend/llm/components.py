"""Connected components of links between rows, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmend.llm.texts import keep


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by one of its nodes.

    Each round moves every node to the one with the smallest random number
    among itself and its neighbours, and rewrites the links between what is
    left. Links shrink by a constant share each round, whatever their shape.
    Every round is stored in the shared folder.
    """
    edges = keep(links.select("a", "b").where("a <> b").distinct(), "components")
    places = None
    turn = 0
    while not edges.isEmpty():
        ranked = F.struct(F.xxhash64("to", F.lit(turn)).alias("rank"), F.col("to").alias("id"))
        ends = F.explode(F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("to")) for x in "ab" for y in "ab")))
        moves = keep(edges.select(ends.alias("e")).select("e.*").groupBy("node").agg(F.min(ranked)["id"].alias("next")), "components")
        if places is None:
            places = moves.withColumnRenamed("next", "component")
        else:
            step = moves.withColumnRenamed("node", "component")
            places = places.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        for side in "ab":
            edges = edges.join(moves.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("next", side)
        edges = keep(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "components")
        places = keep(places, "components")
        turn += 1
    if places is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return places
