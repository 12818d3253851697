"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.session import new_work_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the node's smallest neighbour (or the node itself).

    The minimum is aggregated before the shuffle, and a node with very many
    neighbours is an ordinary skewed join key, which Spark splits.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least")) \
        .select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
    joined = pairs.join(least, F.col("node") == F.col("of"))
    return joined.select(F.col("other").alias("node"), F.col("least").alias("other")) \
        .union(least.select("of", "least")).filter("node != other")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it can reach.

    Alternates between linking larger and smaller neighbours to the smallest
    one, which turns every component into a star in about as many rounds as
    the logarithm of its size.  Each round is written to the shared folder, so
    a lost executor costs no more than one round.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .filter("node != other").distinct(), "links")
    state = None
    for step in range(1000):
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).filter("node > other").distinct()
        edges = stored(_to_smallest(large).distinct(), str(step))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
