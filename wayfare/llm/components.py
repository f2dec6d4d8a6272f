"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import Stages


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """``node`` and ``label``, the smallest node it is linked with, for the nodes in ``links`` (a, b).

    Every round takes the smallest label among a node's neighbours and then
    the label of that label, so long chains close quickly. Links and labels
    stay distributed; each round is written to the shared folder.
    """
    both = stages.write(
        links.select("a", "b").union(links.select("b", "a")).distinct(), "links"
    )
    labels = stages.write(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
            "node", F.least("node", "b").alias("label")
        ),
        "labels",
    )
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near")
        )
        hooked = labels.join(near, "node").select(
            "node", F.least("label", "near").alias("label"), (F.col("near") < F.col("label")).alias("changed")
        )
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        following = stages.write(
            hooked.join(parents, "label").select("node", F.least("label", "above").alias("label"), "changed"), "labels"
        )
        stages.drop(labels)
        labels = following
        if labels.where("changed").isEmpty():
            return labels.select("node", "label")
