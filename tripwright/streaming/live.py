"""Jobs over the live ride feed, in which events come late and some are sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.relational import is_small, join_lookup
from tripwright.session import new_work_dir, use_utc
from tripwright.sources.tables import read_table
from tripwright.streaming.codec import RIDES_TOPIC, decode_messages
from tripwright.streaming.jobs import QUARANTINE, REPLAY_TRIGGER, ZONE_COUNTS, _schema, run_batches, stream_windows, valid_events, zone_counts
from tripwright.streaming.replay import file_source, topic_segments, write_end_marker, write_topic_log
from tripwright.streaming.sinks import KeyedTable

LIVE_TRIPS = _schema("PULocationID int, pickup_borough string, pickup_zone string, DOLocationID int, dropoff_borough string, "
                     "dropoff_zone string, trip_distance double, total_amount double, pickup_datetime timestamp")


def feed_messages(events: DataFrame) -> DataFrame:
    """Events of the feed (``event_id, publish_time, value``) as records of the rides topic."""
    return events.select(F.lit(RIDES_TOPIC).alias("topic"), F.lit(0).alias("topic_partition"), F.col("event_id").alias("msg_offset"),
                         "publish_time", F.lit(None).cast("binary").alias("msg_key"), "value")


def stream_trips_once(source: DataFrame, zones: DataFrame, sink: KeyedTable, quarantine: KeyedTable,
                      checkpoint: str, trigger: dict | None = None):
    """Every ride into ``sink`` once, with the names of its zones; values that do not decode go to ``quarantine``.

    Events with equal values are copies of one ride.  They may be sent again at
    any time, so the stream remembers each value that it has seen: its SHA-256
    hash, in the state store, which grows by one hash for each ride.  Rides that
    are late, lack a time or name an unknown zone are stored like any other.
    """
    first = source.withColumn("_seen", F.unhex(F.sha2("value", 256))).dropDuplicates(["_seen"])
    decoded, small = decode_messages(first, keep=["value"]), is_small(zones)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        trips = batch.filter("is_valid").withColumnRenamed("event_time", "pickup_datetime")
        for end, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
            trips = join_lookup(trips, zones, key, "locationid", {f"{end}_borough": "borough", f"{end}_zone": "zone"}, small=small)
        sink.write(trips, batch_id)
        quarantine.write(batch.filter("not is_valid"), batch_id)
        batch.unpersist()

    return run_batches(decoded, handle, checkpoint, trigger)


def stream_live_trips_once_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips table after the whole feed has been read."""
    use_utc(spark)
    root = new_work_dir(spark, "live_trips")
    write_topic_log(feed_messages(read_table(spark, data_dir, "live_rides")), f"{root}/topic")
    sink = KeyedTable(f"{root}/trips", LIVE_TRIPS)
    stream_trips_once(file_source(spark, f"{root}/topic"), read_table(spark, data_dir, "zones"), sink,
                      KeyedTable(f"{root}/quarantine", QUARANTINE), f"{root}/checkpoint", REPLAY_TRIGGER)
    return sink.read(spark)


def late_trips_by_hour(counted: DataFrame, messages: DataFrame) -> DataFrame:
    """Trips that a watermarked hourly count holds, and those that came too late for it.

    ``counted`` is the table that the stream wrote, ``messages`` are the topic
    records that it read.  Both numbers add up to all valid events with a time.
    """
    hour = F.window("event_time", "1 hour").start
    sent = valid_events(messages, RIDES_TOPIC).filter("event_time is not null") \
        .groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("sent"))
    held = counted.groupBy("window_start").agg(F.sum("num_trips").alias("counted_trips"))
    return sent.join(held, "window_start", "left").na.fill(0, ["counted_trips"]) \
        .select("window_start", "counted_trips", (F.col("sent") - F.col("counted_trips")).alias("late_trips"))


def stream_late_trips_by_hour_query(spark: SparkSession, data_dir: str, lateness: str = "5 seconds", segments: int = 6) -> DataFrame:
    """Hourly counts of the live feed with a short watermark, and what each hour lost to it.

    The feed arrives in ``segments`` by publish time, one micro-batch each.
    """
    use_utc(spark)
    root = new_work_dir(spark, "late_trips")
    messages = feed_messages(read_table(spark, data_dir, "live_rides"))
    sink = KeyedTable(f"{root}/counts", ZONE_COUNTS, ["window_start", "PULocationID"])
    for part in [*topic_segments(messages, segments), None]:
        if part is None:
            write_end_marker(spark, f"{root}/topic", [RIDES_TOPIC])
        else:
            write_topic_log(part, f"{root}/topic")
        stream_windows(zone_counts(file_source(spark, f"{root}/topic"), lateness, "1 hour", RIDES_TOPIC), sink,
                       f"{root}/checkpoint", REPLAY_TRIGGER)
    return late_trips_by_hour(sink.read(spark), messages)
