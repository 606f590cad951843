"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import written


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    In each round a node takes the smallest name among its neighbours and then the name
    that this one goes by itself, so names travel ever farther: a path of n nodes needs
    about log n rounds.  ``a`` and ``b`` are long columns.
    """
    links = edges.select(F.col(a).alias("node"), F.col(b).alias("to"))
    links = links.union(links.select("to", "node")).where("node <> to").distinct()
    links = written(links, "components")
    names = edges.select(F.explode(F.array(a, b)).alias("node")).distinct().withColumn("component", F.col("node"))
    changed = True
    while changed:
        near = links.join(names.withColumnRenamed("node", "to"), "to").groupBy("node").agg(F.min("component").alias("near"))
        near = names.join(near, "node", "left").select("node", "component", F.least("component", "near").alias("to"))
        far = names.select(F.col("node").alias("to"), F.col("component").alias("far"))
        named = written(near.join(far, "to").select("node", F.col("component").alias("old"), F.least("to", "far").alias("component")),
                        "components")
        changed = not named.where("old <> component").isEmpty()
        names = named.select("node", "component")
    return names
