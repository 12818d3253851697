"""Ride events as JSON messages: decoding topic records into typed fields and
encoding trip rows as events.

Both directions are column expressions (``from_json``/``to_json``), so
decoding runs inside the JVM for batch and streaming reads alike.  Messages
that are not UTF-8 text of one JSON object are flagged ``is_valid = false``
and keep only their topic coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions import epoch_millis, format_time, parse_event_time

GREEN_TOPIC = "green-trips"
RIDES_TOPIC = "rides"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Union of the fields of both event shapes.
EVENT_FIELDS = T.StructType([
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("tpep_pickup_datetime", T.LongType()),
    T.StructField("lpep_pickup_datetime", T.StringType()),
    T.StructField("lpep_dropoff_datetime", T.StringType()),
])

# Epoch milliseconds of the years 1 to 9999, the range of a timestamp.
EPOCH_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

DECODED = ["PULocationID", "DOLocationID", "passenger_count", "trip_distance", "tip_amount",
           "total_amount"]


def message_text(value: str | Column = "value") -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def is_json_object(text: Column) -> Column:
    """True for valid UTF-8 text holding exactly one JSON object."""
    # As the only element of an array, an object with anything after it is malformed or not alone.
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    # Text that closes the array itself doesn't close an object as well.
    value = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & alone & value, F.lit(False))


def event_time(topic: Column, fields: Column) -> Column:
    """Event time of a decoded message: epoch milliseconds on ``rides`` (and on
    replay control messages), a ``yyyy-MM-dd HH:mm:ss`` text otherwise.  NULL for an
    epoch outside the years 1 to 9999."""
    return (F.when(topic == F.lit(GREEN_TOPIC), parse_event_time(fields["lpep_pickup_datetime"]))
            .when(fields["tpep_pickup_datetime"].between(*EPOCH_RANGE),
                  F.timestamp_millis(fields["tpep_pickup_datetime"])))


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed ride fields of every message, with ``is_valid`` and ``event_time``.

    Absent fields and JSON nulls give NULL; extra fields are ignored; repeated
    payloads stay separate rows.  ``keep`` names extra input columns to carry.
    """
    text = message_text("value")
    valid = is_json_object(text)
    fields = F.from_json(text, EVENT_FIELDS)
    decoded = messages.select(
        "topic", "topic_partition", "msg_offset", *(keep or []),
        valid.alias("is_valid"),
        F.when(valid, fields).alias("_f"),
        F.when(valid, fields["lpep_pickup_datetime"]).alias("_time_text"))
    return decoded.select(
        "topic", "topic_partition", "msg_offset", *(keep or []), "is_valid",
        *[F.col(f"_f.{c}").alias(c) for c in DECODED],
        event_time(F.col("topic"), F.col("_f")).alias("event_time"),
        "_time_text")


def encode_rides_epoch(trips: DataFrame) -> DataFrame:
    """Five-field ``rides`` events from yellow trips: integer zones, distance,
    total and the pickup wall-clock time as UTC epoch milliseconds; NULLs are
    written as JSON null."""
    event = F.struct(
        F.col("PULocationID").try_cast("int").alias("PULocationID"),
        F.col("DOLocationID").try_cast("int").alias("DOLocationID"),
        F.col("trip_distance").alias("trip_distance"),
        F.col("total_amount").alias("total_amount"),
        epoch_millis("tpep_pickup_datetime").alias("tpep_pickup_datetime"))
    return trips.select(F.lit(None).cast("binary").alias("key"),
                        F.to_json(event, {"ignoreNullFields": "false"}).cast("binary").alias("value"))


def _zero_if_missing(c: str, dtype: str) -> Column:
    value = F.col(c).try_cast(dtype)
    if dtype == "double":
        value = F.when(F.isnan(value), F.lit(None)).otherwise(value)
    return F.coalesce(value, F.lit(0).cast(dtype))


def encode_green_iso(trips: DataFrame) -> DataFrame:
    """Eight-field ``green-trips`` events: ISO-8601 times (empty when
    missing), integers and numbers defaulting to 0."""
    event = F.struct(
        format_time("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
        format_time("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
        _zero_if_missing("PULocationID", "int").alias("PULocationID"),
        _zero_if_missing("DOLocationID", "int").alias("DOLocationID"),
        _zero_if_missing("passenger_count", "int").alias("passenger_count"),
        _zero_if_missing("trip_distance", "double").alias("trip_distance"),
        _zero_if_missing("tip_amount", "double").alias("tip_amount"),
        _zero_if_missing("total_amount", "double").alias("total_amount"))
    return trips.select(F.lit(None).cast("binary").alias("key"),
                        F.to_json(event).cast("binary").alias("value"))
