"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Each round hands every node the smallest label among its neighbours and
    then its label's own label, so labels travel twice as far each time. The
    labels are written out between rounds; only one changed-or-not row comes
    back to the driver. Repeated links, links to oneself and both directions
    of a link are fine; links with a null end are ignored.
    """
    pairs = links.where("a is not null and b is not null").select("a", "b")
    both = stored(pairs.union(pairs.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        heard = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("heard")))
        near = labels.join(heard, labels["node"] == heard["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("near"))
        own = labels.select(F.col("node").alias("at"), F.col("component").alias("far"))
        new = stored(near.join(own, near["near"] == own["at"], "left")
                     .select("node", "before", F.least("near", "far").alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("component <> before").isEmpty():
            return labels
