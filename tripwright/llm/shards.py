"""Documents dealt into shards small enough to be handled whole by one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 6_000_000


def identified_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` of every document that has an id.

    Other columns are dropped, so none of them can clash with a working column.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .filter(F.col("doc_id").isNotNull())


def shard_count(docs: DataFrame, shard_bytes: int = SHARD_BYTES, per_partition: int = 4) -> int:
    """How many shards ``docs`` fill.

    The number follows the size of the texts, so a shard stays near
    ``shard_bytes`` however large the corpus is; there are also
    ``per_partition`` shards for each shuffle partition, to fill them evenly.
    """
    size = identified_texts(docs).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(per_partition * partitions, -(-size // shard_bytes))


def into_shards(docs: DataFrame, shards: int | None = None, **more: Column) -> DataFrame:
    """``shard, doc_id, text`` and the columns ``more``, partitioned by shard.

    There are ``shards`` of them, or ``shard_count(docs)``.  The same DataFrame
    can be grouped several times in one job: Spark reuses its shuffle.
    """
    shards = shards or shard_count(docs)
    return identified_texts(docs).select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), "doc_id", "text",
        *[column.alias(name) for name, column in more.items()]).repartition("shard")
