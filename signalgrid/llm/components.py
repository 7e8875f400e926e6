"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalgrid.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Each round lowers a node's label to the least one among its neighbours, then to the label
    of that label, so long chains shorten by half or more. Rounds are written to the shared
    folder, so neither lineage nor lost executors make them run again.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", F.col("label").alias("old"), F.least("label", "near").alias("low"))
        heads = labels.select(F.col("a").alias("low"), F.col("label").alias("head"))
        new = lower.join(heads, "low").select("a", F.least("low", "head").alias("label"), (F.least("low", "head") < F.col("old")).alias("moved"))
        labels = stored(new, "labels")
        if labels.where("moved").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
