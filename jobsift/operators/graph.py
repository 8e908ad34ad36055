"""Connected components of a large graph of links, by repeated label lowering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (columns a, b), component being the smallest id reachable.

    In each round an id takes the smallest label among its own, its neighbours' and that of the id
    its label names. Labels only fall, so the loop ends; the jump through labels makes the number of
    rounds grow with the logarithm of the longest chain. Each round's labels are written to the shared
    folder, which cuts the lineage. An id that many links share is summed up before the shuffle.
    """
    spark = links.sparkSession
    both = materialize(spark, links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = materialize(spark, both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        owner = labels.select(F.col("id").alias("component"), F.col("component").alias("owner"))
        moved = labels.join(near, "id").join(owner, "component")
        moved = moved.select("id", F.least("component", "near", "owner").alias("component"), (F.least("near", "owner") < F.col("component")).alias("fell"))
        moved = materialize(spark, moved, "labels")
        labels = moved.select("id", "component")
        if moved.where("fell").isEmpty():
            return labels
