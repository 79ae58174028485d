"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (columns a, b): columns id, component.

    Every round gives each id the smallest label among its neighbours and then
    follows that label to its own label, so chains halve from round to round.
    Each round's labels are written to the shared checkpoint folder; the loop
    ends when a round changes none. Ids without links are absent.
    """
    both = materialize(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        target = labels.select(F.col("id").alias("to"), F.col("component").alias("beyond"))
        after = materialize(
            hooked.join(target, "to").select("id", F.least("to", "beyond").alias("component"), "old"), "labels"
        )
        labels = after.select("id", "component")
        if after.filter("component <> old").isEmpty():
            return labels
