"""Structured Streaming jobs over the ride topics.

Each job reads topic records, decodes them with ``codec.decode_messages`` and
writes through ``foreachBatch`` into idempotent ``KeyedTable`` sinks, with a
checkpoint so a restarted job resumes from its offsets and window state.

Windowed jobs run in append mode behind a watermark: a window is written
once, when the watermark passes its end, and its state is dropped.  The
allowed lateness is a parameter; events later than it are dropped, as any
watermarked stream does.  The "current best" jobs keep one row -- the best of
the stored winner and the windows closed in the batch -- which is exact
because closed windows never change.

The ``*_query(spark, data_dir)`` wrappers replay the ``ride_messages`` dump
through a file-based topic log and run the job until the dump is consumed
(``availableNow``), then return the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.relational import order_cols
from tripwright.session import new_work_dir, shared_dir, use_utc
from tripwright.sources.tables import read_table
from tripwright.streaming.codec import (
    GREEN_TOPIC, RIDES_TOPIC, decode_messages, encode_green_iso, encode_rides_epoch,
)
from tripwright.streaming.replay import (
    file_source, publish, topic_segments, write_end_marker, write_topic_log,
)
from tripwright.streaming.sinks import KeyedTable

PRODUCTION_TRIGGER = {"processingTime": "10 seconds"}
REPLAY_TRIGGER = {"availableNow": True}
# Lateness that the final (replayed) results tolerate: more than the worst
# disorder of the topics, so no event of a replay is dropped.
REPLAY_LATENESS = "2 hours"


_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
          "string": T.StringType(), "timestamp": T.TimestampType(), "binary": T.BinaryType()}


def _schema(spec: str) -> T.StructType:
    """A struct from ``"name type, ..."`` with simple types."""
    fields = [part.split() for part in spec.split(",")]
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in fields])


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None, output_mode: str = "append", name: str | None = None):
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint; with a
    finite trigger, wait until the available input is consumed.

    Window and session state lives in RocksDB (off the JVM heap, spilled to
    local disk and checkpointed incrementally) unless the session names a
    provider other than Spark's default."""
    spark = stream.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    trigger = trigger or PRODUCTION_TRIGGER
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def valid_events(source: DataFrame, topic: str) -> DataFrame:
    """Decoded valid messages of one topic."""
    decoded = decode_messages(source)
    return decoded.filter((F.col("topic") == F.lit(topic)) & F.col("is_valid"))


def _timed(source: DataFrame, topic: str, lateness: str) -> DataFrame:
    events = valid_events(source, topic).filter(F.col("event_time").isNotNull())
    return events.withWatermark("event_time", lateness)


# ---------------------------------------------------------------- pass-through

PASS_THROUGH = _schema("PULocationID int, DOLocationID int, trip_distance double, "
                       "total_amount double, pickup_datetime timestamp")
QUARANTINE = _schema("topic string, topic_partition int, msg_offset bigint, value binary")


def stream_pass_through(source: DataFrame, sink: KeyedTable, quarantine: KeyedTable,
                        checkpoint: str, trigger: dict | None = None):
    """Every valid ``rides`` event into ``sink`` with its pickup time; the
    messages that do not decode go to ``quarantine``."""
    decoded = decode_messages(source.filter(F.col("topic") == RIDES_TOPIC), keep=["value"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sink.write(batch.filter("is_valid").select(
            "PULocationID", "DOLocationID", "trip_distance", "total_amount",
            F.col("event_time").alias("pickup_datetime")), batch_id)
        quarantine.write(batch.filter(~F.col("is_valid")), batch_id)
        batch.unpersist()

    return run_batches(decoded, handle, checkpoint, trigger)


# ------------------------------------------------------------- validated load

VALIDATED = PASS_THROUGH
COUNTERS = _schema("batch_id_seen bigint, processed bigint, inserted bigint, failed bigint")


def stream_validated_load(source: DataFrame, sink: KeyedTable, counters: KeyedTable,
                          checkpoint: str, trigger: dict | None = None):
    """``green-trips`` events into ``sink``: an absent, null or empty time
    loads as NULL, an unparsable one is skipped; per-batch counts of
    processed, inserted and failed messages go to ``counters``."""
    decoded = decode_messages(source.filter(F.col("topic") == GREEN_TOPIC))
    blank = F.col("_time_text").isNull() | (F.col("_time_text") == F.lit(""))
    ok = F.col("is_valid") & (blank | F.col("event_time").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_ok", ok).persist()
        sink.write(batch.filter("_ok").select(
            "PULocationID", "DOLocationID", "trip_distance", "total_amount",
            F.col("event_time").alias("pickup_datetime")), batch_id)
        counts = batch.agg(F.count(F.lit(1)).alias("processed"),
                           F.count_if(F.col("_ok")).alias("inserted"))
        counters.write(counts.select(F.lit(batch_id).alias("batch_id_seen"), "processed", "inserted",
                                     (F.col("processed") - F.col("inserted")).alias("failed")),
                       batch_id)
        batch.unpersist()

    return run_batches(decoded, handle, checkpoint, trigger)


def load_counters(spark: SparkSession, counters: KeyedTable) -> DataFrame:
    return counters.read(spark).agg(*[F.sum(c).cast("bigint").alias(c)
                                      for c in ("processed", "inserted", "failed")])


# ------------------------------------------------------------ running count

RUNNING = _schema("long_trips bigint")


def stream_running_long_trips(source: DataFrame, sink: KeyedTable, checkpoint: str,
                              trigger: dict | None = None, miles: float = 5.0):
    """Running count of valid ``green-trips`` events longer than ``miles``
    (a missing distance counts as 0); one state row, complete mode."""
    events = valid_events(source, GREEN_TOPIC)
    counts = (events.filter(F.coalesce(F.col("trip_distance"), F.lit(0.0)) > F.lit(miles))
              .groupBy().agg(F.count(F.lit(1)).alias("long_trips")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch.withColumn("_k", F.lit(1)), batch_id)

    return run_batches(counts, handle, checkpoint, trigger, output_mode="complete")


# ------------------------------------------------------------- window jobs

ZONE_REVENUE = _schema("window_start timestamp, PULocationID int, num_trips bigint, "
                       "total_revenue double")
ZONE_COUNTS = _schema("window_start timestamp, PULocationID int, num_trips bigint")
HOURLY_TIPS = _schema("window_start timestamp, total_tip_amount double")
TOP_TIP = _schema("ranking_key int, window_start timestamp, total_tip_amount double")
SESSIONS = _schema("PULocationID int, session_start timestamp, session_end timestamp, "
                   "num_trips bigint")
TOP_SESSION = _schema("ranking_key int, PULocationID int, session_start timestamp, "
                      "session_end timestamp, num_trips bigint")


def hourly_zone_revenue(source: DataFrame, lateness: str) -> DataFrame:
    events = _timed(source, RIDES_TOPIC, lateness)
    return (events.groupBy(F.window("event_time", "1 hour"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"), F.sum("total_amount").alias("total_revenue"))
            .select(F.col("window.start").alias("window_start"), "PULocationID", "num_trips",
                    "total_revenue"))


def zone_counts(source: DataFrame, lateness: str, width: str = "5 minutes",
                topic: str = GREEN_TOPIC) -> DataFrame:
    events = _timed(source, topic, lateness)
    return (events.groupBy(F.window("event_time", width), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("window.start").alias("window_start"), "PULocationID", "num_trips"))


def hourly_tips(source: DataFrame, lateness: str) -> DataFrame:
    events = _timed(source, GREEN_TOPIC, lateness)
    return (events.groupBy(F.window("event_time", "1 hour"))
            .agg(F.sum("tip_amount").alias("total_tip_amount"))
            .select(F.col("window.start").alias("window_start"), "total_tip_amount"))


def sessions(source: DataFrame, lateness: str, gap: str = "5 minutes") -> DataFrame:
    """Session windows of pickups per zone.  Sessions are first merged inside
    each input partition, so a busy zone reaches the state store as session
    fragments rather than as all its events."""
    source.sparkSession.conf.set(
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    events = _timed(source, GREEN_TOPIC, lateness)
    return (events.groupBy(F.session_window("event_time", gap), "PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select("PULocationID", F.col("session_window.start").alias("session_start"),
                    F.col("session_window.end").alias("session_end"), "num_trips"))


def stream_windows(windows: DataFrame, sink: KeyedTable, checkpoint: str,
                   trigger: dict | None = None):
    """Write closed windows to a keyed sink."""
    return run_batches(windows, sink.write, checkpoint, trigger)


def best_of(rows: DataFrame, order: list[tuple[str | Column, str]]) -> DataFrame:
    return rows.orderBy(*order_cols(order)).limit(1)


TIP_ORDER = [("total_tip_amount", "desc"), ("window_start", "asc")]
SESSION_ORDER = [("num_trips", "desc"), ("session_end", "desc"), ("PULocationID", "asc")]


def stream_with_top(windows: DataFrame, detail: KeyedTable, top: KeyedTable,
                    order: list[tuple[str, str]], checkpoint: str, trigger: dict | None = None,
                    eligible: Column | None = None):
    """One job, two sinks: every closed window to ``detail`` and the best
    window so far (``ranking_key`` 1) to ``top``, replaced only when a better
    window closes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        detail.write(batch, batch_id)
        candidates = batch if eligible is None else batch.filter(eligible)
        stored = top.read_batches(spark).filter(F.col("batch_id") < batch_id) \
            .orderBy(F.col("batch_id").desc()).limit(1)
        fields = [f.name for f in top.schema.fields if f.name != "ranking_key"]
        pool = stored.select(*fields).unionByName(candidates.select(*fields))
        better = best_of(pool, order).subtract(stored.select(*fields))
        if not better.isEmpty():
            top.write(better.select(F.lit(1).alias("ranking_key"), *fields), batch_id)
        batch.unpersist()

    return run_batches(windows, handle, checkpoint, trigger)


# ------------------------------------------------------------------ replays

class Replay:
    """A work folder holding a topic log replayed from ``ride_messages``,
    checkpoints and sinks."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str, segments: int = 1,
                 end_marker: bool = False):
        use_utc(spark)
        shared_dir(spark)
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self.topic = f"{self.root}/topic"
        write_topic_log(read_table(spark, data_dir, "ride_messages"), self.topic, segments)
        if end_marker:
            write_end_marker(spark, self.topic)

    def source(self, max_files: int | None = None) -> DataFrame:
        return file_source(self.spark, self.topic, max_files)

    def table(self, name: str, schema: T.StructType, keys=None) -> KeyedTable:
        return KeyedTable(f"{self.root}/{name}", schema, keys)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def decode_ride_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch decode of every topic record."""
    use_utc(spark)
    return decode_messages(read_table(spark, data_dir, "ride_messages")).drop("_time_text")


def stream_pass_through_query(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir, "pass_through")
    sink = r.table("rides", PASS_THROUGH)
    stream_pass_through(r.source(), sink, r.table("quarantine", QUARANTINE), r.checkpoint("rides"),
                        REPLAY_TRIGGER)
    return sink.read(spark)


def stream_validated_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir, "validated_load")
    sink = r.table("green_trips", VALIDATED)
    stream_validated_load(r.source(), sink, r.table("counters", COUNTERS, ["batch_id_seen"]),
                          r.checkpoint("green"), REPLAY_TRIGGER)
    return sink.read(spark)


def stream_running_long_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir, "long_trips")
    sink = r.table("long_trips", _schema("long_trips bigint, _k int"), ["_k"])
    stream_running_long_trips(r.source(), sink, r.checkpoint("long_trips"), REPLAY_TRIGGER)
    return sink.read(spark).select("long_trips")


def stream_hourly_zone_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir, "zone_revenue", end_marker=True)
    sink = r.table("hourly_zone_revenue", ZONE_REVENUE, ["window_start", "PULocationID"])
    stream_windows(hourly_zone_revenue(r.source(), REPLAY_LATENESS), sink, r.checkpoint("rev"),
                   REPLAY_TRIGGER)
    return sink.read(spark)


def stream_zone_counts_5min_query(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Replay(spark, data_dir, "zone_counts", end_marker=True)
    sink = r.table("zone_counts", ZONE_COUNTS, ["window_start", "PULocationID"])
    stream_windows(zone_counts(r.source(), REPLAY_LATENESS), sink, r.checkpoint("counts"),
                   REPLAY_TRIGGER)
    return sink.read(spark)


def busiest_zone_windows(counts: DataFrame, k: int = 3) -> DataFrame:
    return (counts.orderBy(*order_cols([("num_trips", "desc"), ("window_start", "asc"),
                                        ("PULocationID", "asc")])).limit(k))


def busiest_zone_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_zone_windows(stream_zone_counts_5min_query(spark, data_dir))


def _tips_job(spark: SparkSession, data_dir: str) -> tuple[KeyedTable, KeyedTable]:
    r = Replay(spark, data_dir, "hourly_tips", end_marker=True)
    detail = r.table("hourly_tips", HOURLY_TIPS, ["window_start"])
    top = r.table("top_tip_hour", TOP_TIP, ["ranking_key"])
    stream_with_top(hourly_tips(r.source(), REPLAY_LATENESS), detail, top, TIP_ORDER,
                    r.checkpoint("tips"), REPLAY_TRIGGER,
                    eligible=F.col("total_tip_amount").isNotNull())
    return detail, top


def stream_hourly_tips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tips_job(spark, data_dir)[0].read(spark)


def stream_top_tip_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tips_job(spark, data_dir)[1].read(spark)


def _sessions_job(spark: SparkSession, data_dir: str) -> tuple[KeyedTable, KeyedTable]:
    r = Replay(spark, data_dir, "sessions", end_marker=True)
    detail = r.table("sessions", SESSIONS, ["PULocationID", "session_start"])
    top = r.table("longest_session", TOP_SESSION, ["ranking_key"])
    stream_with_top(sessions(r.source(), REPLAY_LATENESS), detail, top, SESSION_ORDER,
                    r.checkpoint("sessions"), REPLAY_TRIGGER)
    return detail, top


def stream_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sessions_job(spark, data_dir)[0].read(spark)


def stream_longest_session_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sessions_job(spark, data_dir)[1].read(spark)


def stream_restart_resume_query(spark: SparkSession, data_dir: str, segments: int = 4) -> DataFrame:
    """The session job stopped and restarted from its checkpoint while the
    topic grows segment by segment (by publish time), one micro-batch per
    segment; the result equals an uninterrupted run."""
    use_utc(spark)
    shared_dir(spark)
    root = new_work_dir(spark, "sessions_restart")
    topic = f"{root}/topic"
    parts = topic_segments(read_table(spark, data_dir, "ride_messages"), segments)
    detail = KeyedTable(f"{root}/sessions", SESSIONS, ["PULocationID", "session_start"])
    checkpoint = f"{root}/checkpoint"
    for k in range(segments + 1):
        if k < segments:
            write_topic_log(parts[k], topic)
        else:
            write_end_marker(spark, topic)
        run_batches(sessions(file_source(spark, topic), REPLAY_LATENESS), detail.write,
                    checkpoint, REPLAY_TRIGGER)
    return detail.read(spark)


def stream_late_event_drop_query(spark: SparkSession, data_dir: str, lateness: str = "5 seconds",
                                 segments: int = 8) -> DataFrame:
    """Live hourly trip counts per zone over the rides topic with a 5-second
    watermark: the topic arrives segment by segment (by publish time), one
    micro-batch each however many files it has, and an event arriving after
    the watermark passed its window is dropped."""
    use_utc(spark)
    shared_dir(spark)
    root = new_work_dir(spark, "late_events")
    topic = f"{root}/topic"
    sink = KeyedTable(f"{root}/hourly_counts", ZONE_COUNTS, ["window_start", "PULocationID"])
    parts = topic_segments(read_table(spark, data_dir, "ride_messages"), segments)
    for k in range(segments + 1):
        if k < segments:
            write_topic_log(parts[k], topic)
        else:
            write_end_marker(spark, topic)
        stream_windows(zone_counts(file_source(spark, topic), lateness, "1 hour", RIDES_TOPIC), sink,
                       f"{root}/checkpoint", REPLAY_TRIGGER)
    return sink.read(spark)


# ----------------------------------------------------------------- publish

def publish_rides_epoch_query(spark: SparkSession, data_dir: str, month: str = "2019-03") -> DataFrame:
    """Replay one yellow month onto the ``rides`` topic and decode it back."""
    use_utc(spark)
    trips = read_table(spark, data_dir, "yellow_trips").filter(
        F.col("source_file") == f"yellow_tripdata_{month}.csv")
    path = new_work_dir(spark, "publish_rides") + "/topic"
    publish(encode_rides_epoch(trips), RIDES_TOPIC, path)
    text = spark.read.parquet(path).select(F.col("value").cast("string").alias("v"))
    return text.select(F.from_json("v", "PULocationID int, DOLocationID int, trip_distance double, "
                                        "total_amount double, tpep_pickup_datetime bigint").alias("e")) \
        .select("e.*")


def publish_green_trips_iso_query(spark: SparkSession, data_dir: str, month: str = "2019-10") -> DataFrame:
    """Replay one green month onto the ``green-trips`` topic and decode it back."""
    use_utc(spark)
    trips = read_table(spark, data_dir, "green_trips").filter(
        F.col("source_file") == f"green_tripdata_{month}.csv")
    path = new_work_dir(spark, "publish_green") + "/topic"
    publish(encode_green_iso(trips), GREEN_TOPIC, path)
    text = spark.read.parquet(path).select(F.col("value").cast("string").alias("v"))
    return text.select(F.from_json(
        "v", "lpep_pickup_datetime string, lpep_dropoff_datetime string, PULocationID int, "
             "DOLocationID int, passenger_count int, trip_distance double, tip_amount double, "
             "total_amount double").alias("e")).select("e.*")
