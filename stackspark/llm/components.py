"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackspark.operators.common import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b): the smallest id that can be reached.

    Each round takes the least label among neighbours, then the label of that label, so labels travel
    twice as far each time.  Rounds are written tables; only a count of changes reaches the driver.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, labels.id == near.a).select("id", "component", F.least("component", "near").alias("least"))
        jump = labels.select(F.col("id").alias("least"), F.col("component").alias("beyond"))
        moved = materialize(least.join(jump, "least").select("id", F.least("least", "beyond").alias("component"), (F.least("least", "beyond") != F.col("component")).alias("changed")))
        labels = moved.select("id", "component")
        if not moved.filter("changed").take(1):
            return labels
