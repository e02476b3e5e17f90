"""Connected components of links between documents, found with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    In each round every node takes the smallest label among its neighbours, then the label of
    that label; stars settle in one round and chains in about the logarithm of their length.
    Labels are written to the checkpoint folder after each round.
    """
    both = (links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a"))
            .distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        best = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("best"))
        jump = labels.select(F.col("node").alias("best"), F.col("component").alias("next"))
        moved = (best.join(jump, "best", "left")
                 .select("node", F.coalesce("next", "best").alias("component"),
                         (F.coalesce("next", "best") < F.col("component")).alias("changed")).checkpoint())
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return labels
