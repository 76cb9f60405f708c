"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import Rounds, stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its least node.

    Every node points to the least one around it, if that is less than itself.
    Pointers are followed, twice as far each time, to where they end, and the
    links between these ends make up a smaller table of the same kind.  At least
    every other node is gone after each round, so rounds and the steps in them
    follow the logarithm of the number of nodes, and all tables together are
    about as large as the first.  Links never leave the cluster.
    """
    ends = []
    with Rounds(links.sparkSession, "components") as rounds:
        links = rounds.stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct())
        while not ends or not links.isEmpty():
            near = links.union(links.select("b", "a")).toDF("node", "near")
            end = rounds.stored(near.groupBy("node").agg(F.least("node", F.min("near")).alias("end")))
            while True:
                further = end.select(F.col("node").alias("end"), F.col("end").alias("next"))
                end = rounds.stored(end.join(further, "end").select("node", F.col("next").alias("end"), (F.col("next") != F.col("end")).alias("moved")))
                if end.where("moved").isEmpty():
                    break
            ends.append(end.select("node", "end"))
            left, right = ends[-1].toDF("a", "x"), ends[-1].toDF("b", "y")
            links = links.join(left, "a").join(right, "b").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            links = rounds.stored(links.distinct())
        found = ends[0]
        for further in ends[1:]:
            found = found.join(further.toDF("end", "last"), "end", "left").select("node", F.coalesce("last", "end").alias("end"))
        return stored(found.toDF("node", "component"))
