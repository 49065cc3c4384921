"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Each round every node takes the smallest name among its neighbours and then
    that name's own name, so long chains shorten quickly.  Rounds end when no name
    changes.  Each round's names are written to shared storage.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("component")).withColumnRenamed("a", "node")
    while True:
        names = materialize(names, "components")
        heard = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = names.join(heard, names["node"] == heard["a"]).select(
            "node", "component", F.least("component", "heard").alias("next")
        )
        named = names.select(F.col("node").alias("name"), F.col("component").alias("its_name"))
        moved = nearer.join(named, nearer["next"] == named["name"]).select(
            "node", F.col("component").alias("old"), F.least("next", "its_name").alias("component")
        )
        moved = materialize(moved, "components")
        names = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return names
