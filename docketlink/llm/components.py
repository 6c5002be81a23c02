"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlink.sources.sinks import write_and_reload


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is joined to: node, class_id.

    Every node takes the smallest label around it, then the label of that label, so
    chains shorten by half in each round. Each round is written below ``folder``.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = write_and_reload(both, f"{folder}/links")
    labels = write_and_reload(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), f"{folder}/labels0")
    step = 0
    while True:
        step += 1
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(around, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("low"))
        heads = labels.select(F.col("node").alias("head"), F.col("label").alias("head_label"))
        jumped = lower.join(heads, F.col("low") == F.col("head"), "left")
        labels = write_and_reload(
            jumped.select("node", F.least("low", "head_label").alias("label"), (F.least("low", "head_label") < F.col("label")).alias("moved")),
            f"{folder}/labels{step}",
        )
        if labels.where("moved").isEmpty():
            return labels.select("node", F.col("label").alias("class_id"))
        labels = labels.drop("moved")
