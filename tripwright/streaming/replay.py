"""Topic sources for the streaming jobs.

In production the jobs read a Kafka topic (``kafka_source``).  A dump of
topic records -- such as the ``ride_messages`` table -- can be replayed
through a directory of Parquet files with the same columns
(``write_topic_log`` / ``file_source``); each append becomes one or more
micro-batches, in order.

A finite replay never ends by itself, so windows still open at the end of
the dump would never close.  ``write_end_marker`` appends one control event
per topic whose event time lies far in the future: it moves the watermark
past every real window, while its own window stays open and is never
emitted.  Only windowed jobs read a replay that carries the marker.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.streaming.codec import GREEN_TOPIC, MESSAGE_SCHEMA, RIDES_TOPIC

# 9000-01-01T00:00:00Z in epoch milliseconds: later than any real event.
END_MARKER_MS = 221845392000000
END_MARKER_TEXT = "9000-01-01 00:00:00"


def topic_segments(messages: DataFrame, segments: int) -> list[DataFrame]:
    """Split topic records into ``segments`` consecutive slices of publish
    time, per topic: the order in which a live consumer would have received
    them across all partitions."""
    records = messages.select(*[f.name for f in MESSAGE_SCHEMA.fields])
    if segments <= 1:
        return [records]
    micros = F.unix_micros(F.col("publish_time"))
    bounds = records.groupBy("topic").agg(F.min(micros).alias("_lo"), F.max(micros).alias("_hi"))
    span = F.col("_hi") - F.col("_lo") + F.lit(1)
    sliced = (records.join(F.broadcast(bounds), "topic")
              .withColumn("_seg", F.floor((micros - F.col("_lo")) * F.lit(segments) / span)))
    return [sliced.filter(F.col("_seg") == k).select(*records.columns) for k in range(segments)]


def write_topic_log(messages: DataFrame, path: str, segments: int = 1) -> None:
    """Append topic records to a file-based topic log in ``segments``
    successive appends ordered by publish time, so a stream reading the log
    with a file limit per trigger receives them as they were published."""
    for part in topic_segments(messages, segments):
        part.write.mode("append").parquet(path)


def write_end_marker(spark: SparkSession, path: str, topics=(RIDES_TOPIC, GREEN_TOPIC)) -> None:
    """Append the end-of-replay control event of each topic."""
    payloads = {RIDES_TOPIC: {"tpep_pickup_datetime": END_MARKER_MS},
                GREEN_TOPIC: {"lpep_pickup_datetime": END_MARKER_TEXT}}
    rows = [(t, -1, -1, None, None, bytearray(json.dumps(payloads[t]).encode())) for t in topics]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over a file-based topic log."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_source(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Streaming DataFrame over Kafka topics, with the topic-log columns."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets).load())
    return raw.select("topic", F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("msg_offset"), F.col("timestamp").alias("publish_time"),
                      F.col("key").alias("msg_key"), "value")


def publish(events: DataFrame, topic: str, path: str | None = None,
            bootstrap_servers: str | None = None) -> None:
    """Write one unkeyed message per row of ``events`` (columns ``key``,
    ``value``) to ``topic``: to Kafka when servers are given, else appended to
    the file-based topic log at ``path``."""
    if bootstrap_servers:
        (events.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if path is None:
        raise ValueError("give a topic log path or Kafka servers")
    (events.select(F.lit(topic).alias("topic"), F.spark_partition_id().alias("topic_partition"),
                   F.monotonically_increasing_id().alias("msg_offset"),
                   F.current_timestamp().alias("publish_time"),
                   F.col("key").alias("msg_key"), "value")
     .write.mode("append").parquet(path))
