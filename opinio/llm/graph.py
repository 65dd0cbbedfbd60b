"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from opinio.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it reaches.

    Each round hooks a node to the smallest label among its neighbours and then
    replaces labels by their labels' labels, so long chains shorten quickly.
    Labels are written to the shared checkpoint folder after each round.  Rows
    with a NULL end are ignored; an empty input gives an empty result.

    Returns ``node, label``.
    """
    edges = edges.where("a <> b")
    both = materialize(
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other").distinct(),
        "graph-edges",
    )
    labels = materialize(
        both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "graph-labels"
    )
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("near"))
        )
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        step = materialize(
            labels.join(near, "node")
            .join(up, "label")
            .select(
                "node",
                F.least("label", "near", "above").alias("label"),
                (F.least("near", "above") < F.col("label")).alias("moved"),
            ),
            "graph-labels",
        )
        labels = step.select("node", "label")
        if step.where("moved").isEmpty():
            return labels
