"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import save


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as (node, component).

    ``links`` has long columns a and b. Each pass takes the least label among a node's
    neighbours and then the label of that label, so long chains shorten quickly; the
    passes end when the sum of the labels, which only fall, stays as it is.
    """
    own = lambda name: links.select(F.col(name).alias("a"), F.col(name).alias("b"))
    # Every node is its own neighbour too, so its label can only fall.
    both = links.select("a", "b").union(links.select("b", "a")).union(own("a")).union(own("b"))
    labels = save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "labels")
    label_sum = lambda: labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
    total = label_sum()
    while True:
        lower = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("lower"))
        ahead = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        labels = save(lower.join(ahead, F.col("lower") == F.col("via")).select(F.col("a").alias("node"), F.least("lower", "further").alias("component")), "labels")
        before, total = total, label_sum()
        if total == before:
            return labels
