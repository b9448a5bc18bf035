"""Connected components of a link table, for graphs that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: ``(id, component)``.

    ``links`` holds pairs ``(a, b)`` of ids in any order; ids without a link do
    not appear in the result. Each round every id takes the smallest label among
    its neighbours' and its own label's labels, and the label of a neighbour is
    also offered to the id's present root, so trees hook onto each other and
    halve their depth (a distributed union-find). Labels are stored once per
    round. Hubs need no special care: offers are reduced with map-side minima,
    and the joins read stored tables, whose skewed keys Spark splits.
    """
    pairs = links.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u <> v")
    edges = stored(pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct(), "links")
    labels = stored(edges.groupBy(F.col("u").alias("id"))
                    .agg(F.least("id", F.min("v")).alias("component")), "labels")
    while True:
        label_u = labels.select(F.col("id").alias("u"), F.col("component").alias("root_u"))
        label_v = labels.select(F.col("id").alias("v"), F.col("component").alias("root_v"))
        reach = edges.unionAll(labels.select(F.col("component").alias("u"), F.col("id").alias("v")))
        offers = (reach.join(label_u, "u").join(label_v, "v").where("root_u < root_v")
                  .select(F.explode(F.array("v", "root_v")).alias("id"), F.col("root_u").alias("component"))
                  .groupBy("id").agg(F.min("component").alias("component")))
        offers = stored(offers, "offers")
        if offers.isEmpty():
            return labels
        better = offers.select("id", F.col("component").alias("offer"))
        labels = stored(labels.join(better, "id", "left")
                        .select("id", F.least("component", "offer").alias("component")), "labels")
