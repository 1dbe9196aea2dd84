"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.session import freeze


def components(links: DataFrame) -> DataFrame:
    """For every node of `links` (columns a and b, long) the smallest node it is connected with: node, component.

    Each round points every node to its smallest neighbour, follows these pointers for up to four
    steps and contracts the links along them.  Even a chain shrinks to a quarter in a round, so the
    number of rounds grows with the logarithm of the nodes; every step is an aggregate or an
    equality join.
    """
    links = freeze(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    found = nodes.withColumn("component", F.col("node"))
    while not links.isEmpty():
        ends = links.unionAll(links.select("b", "a"))
        smallest = ends.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("near")).select("from", F.least("from", "near").alias("to"))
        for _ in range(2):
            onward = smallest.select(F.col("from").alias("to"), F.col("to").alias("next"))
            smallest = smallest.join(onward, "to").select("from", F.col("next").alias("to"))
        smallest = freeze(smallest)
        found = freeze(
            found.join(smallest, F.col("component") == F.col("from"), "left").select("node", F.coalesce("to", "component").alias("component"))
        )
        links = freeze(
            links.join(smallest.select(F.col("from").alias("a"), F.col("to").alias("a2")), "a")
            .join(smallest.select(F.col("from").alias("b"), F.col("to").alias("b2")), "b")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .where("a < b")
            .distinct()
        )
    return found
