"""The live ride feed; all events are made up for these tests."""

import datetime as dt
from collections import Counter
from tripwright.sources.tables import read_table
from tripwright.streaming import live as L
from tripwright.streaming.jobs import QUARANTINE, REPLAY_TRIGGER
from tripwright.streaming.codec import decode_messages

EVENT = "event_id long, publish_time timestamp, value binary"


def events(spark, values, first=0):
    return spark.createDataFrame([(first + i, dt.datetime(2025, 11, 8, 9) + dt.timedelta(hours=i), bytearray(v))
                                  for i, v in enumerate(values)], EVENT)


def test_whole_feed_is_stored_once(spark, sf001):
    got = L.stream_live_trips_once_query(spark, sf001)
    feed = L.feed_messages(read_table(spark, sf001, "live_rides"))
    want = decode_messages(feed.dropDuplicates(["value"])).filter("is_valid")
    columns = ["PULocationID", "DOLocationID", "trip_distance", "total_amount"]
    assert Counter(map(tuple, got.select(*columns, "pickup_datetime").collect())) == \
        Counter(map(tuple, want.select(*columns, "event_time").collect()))
    assert got.count() < feed.count()


def test_counted_and_late_trips_are_all_trips(spark, sf001):
    rows = L.stream_late_trips_by_hour_query(spark, sf001, segments=4).collect()
    feed = decode_messages(L.feed_messages(read_table(spark, sf001, "live_rides")))
    assert sum(r.counted_trips + r.late_trips for r in rows) == feed.filter("is_valid and event_time is not null").count()
    assert all(r.late_trips >= 0 for r in rows) and any(r.late_trips for r in rows) and any(r.counted_trips for r in rows)
