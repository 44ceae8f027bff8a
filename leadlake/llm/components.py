"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that its links lead to, for links (a, b) of long ids.

    In every round each node takes the smallest label among its own, its neighbours' and
    its label's label. The last makes labels jump, so long chains take few rounds. Minima are
    taken where the links lie before they are sent, so a node with very many links is no burden.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct()
    both = saved(both, "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        jump = labels.join(labels.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
        jump = jump.select("node", F.col("next").alias("label"))
        lowest = near.union(jump).union(labels.select("node", "label")).groupBy("node").agg(F.min("label").alias("new"))
        step = saved(lowest.join(labels, "node"), "labels")
        labels = step.select("node", F.col("new").alias("label"))
        if step.filter("new != label").isEmpty():
            return labels.withColumnRenamed("label", "component")
