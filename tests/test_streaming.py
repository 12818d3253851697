import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.oracle_compare import assert_same
from tripwright.streaming import jobs as J
from tripwright.streaming import jobs_sql as S

CASES = [
    (J.decode_ride_messages_query, S.DECODE_RIDE_MESSAGES_SQL, False),
    (J.stream_pass_through_query, S.STREAM_PASS_THROUGH_SQL, False),
    (J.stream_validated_load_query, S.STREAM_VALIDATED_LOAD_SQL, False),
    (J.stream_running_long_trips_query, S.STREAM_RUNNING_LONG_TRIPS_SQL, False),
    (J.stream_hourly_zone_revenue_query, S.STREAM_HOURLY_ZONE_REVENUE_SQL, False),
    (J.stream_zone_counts_5min_query, S.STREAM_ZONE_COUNTS_5MIN_SQL, False),
    (J.busiest_zone_windows_query, S.BUSIEST_ZONE_WINDOWS_SQL, True),
    (J.stream_hourly_tips_query, S.STREAM_HOURLY_TIPS_SQL, False),
    (J.stream_top_tip_hour_query, S.STREAM_TOP_TIP_HOUR_SQL, False),
    (J.stream_sessions_query, S.STREAM_SESSIONS_SQL, False),
    (J.stream_longest_session_query, S.STREAM_LONGEST_SESSION_SQL, False),
    (J.stream_restart_resume_query, S.STREAM_SESSIONS_SQL, False),
]


def forget_last_commit(spark, checkpoint):
    """Remove the newest commit marker of a stream checkpoint made by this test, as a
    crash between the sink write and the commit would leave it."""
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(commits):
        return None
    ids = [int(st.getPath().getName()) for st in fs.listStatus(commits)
           if st.getPath().getName().isdigit()]
    if not ids:
        return None
    last = max(ids)
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/{last}"), False)
    return last


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, sf001, query, sql, ordered):
    assert_same(query(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("query,sql", [
    (J.publish_rides_epoch_query, S.PUBLISH_RIDES_EPOCH_SQL),
    (J.publish_green_trips_iso_query, S.PUBLISH_GREEN_TRIPS_ISO_SQL),
], ids=["rides_epoch", "green_iso"])
def test_publish_round_trip(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


def test_published_rides_decode_as_valid_with_pickup_time(spark, sf0001):
    from tripwright.functions import epoch_millis
    from tripwright.sources.tables import read_table
    from tripwright.streaming.codec import decode_messages, encode_rides_epoch
    trips = read_table(spark, sf0001, "yellow_trips")
    msgs = encode_rides_epoch(trips).select(
        F.lit("rides").alias("topic"), F.lit(0).alias("topic_partition"),
        F.lit(0).cast("long").alias("msg_offset"), "value")
    decoded = decode_messages(msgs)
    assert decoded.filter(~F.col("is_valid")).count() == 0
    want = sorted(r[0] for r in trips.select(epoch_millis("tpep_pickup_datetime")).collect()
                  if r[0] is not None)
    got = sorted(r[0] for r in decoded.select(F.unix_millis("event_time")).collect() if r[0] is not None)
    assert got == want


def test_decoder_flags_bad_messages(spark):
    # Made-up payloads for the test: valid, truncated, not UTF-8, an array.
    rows = [("green-trips", 0, 0, bytearray(b'{"lpep_pickup_datetime":"2025-10-01T10:00:00.123456",'
                                               b'"PULocationID":7,"extra":"x"}')),
            ("green-trips", 0, 1, bytearray(b'{"PULocationID":7')),
            ("green-trips", 0, 2, bytearray(b'\xff\xfe{}')),
            ("rides", 0, 3, bytearray(b'[1, 2]')),
            ("green-trips", 0, 4, bytearray(b'{"lpep_pickup_datetime":"2025-13-01 10:00:00"}')),
            ("green-trips", 0, 5, bytearray(b'{"lpep_pickup_datetime":"10:15:00"}'))]
    from tripwright.streaming.codec import decode_messages
    df = spark.createDataFrame(rows, "topic string, topic_partition int, msg_offset long, value binary")
    got = {r.msg_offset: r for r in decode_messages(df).collect()}
    assert got[0].is_valid and got[0].PULocationID == 7
    assert str(got[0].event_time) == "2025-10-01 10:00:00.123000"
    assert [got[i].is_valid for i in (1, 2, 3)] == [False, False, False]
    assert got[4].is_valid and got[4].event_time is None and got[5].event_time is None


def test_validated_load_counters_add_up(spark, sf001):
    r = J.Replay(spark, sf001, "test_counters", segments=3)
    sink = r.table("green", J.VALIDATED)
    counters = r.table("counters", J.COUNTERS, ["batch_id_seen"])
    J.stream_validated_load(r.source(max_files=1), sink, counters, r.checkpoint("c"), J.REPLAY_TRIGGER)
    c = J.load_counters(spark, counters).first()
    green = spark.read.parquet(f"{sf001}/ride_messages.parquet").filter(F.col("topic") == "green-trips")
    assert c.processed == green.count()
    assert c.processed == c.inserted + c.failed
    assert c.inserted == sink.read(spark).count()


def test_late_events_do_not_depend_on_the_files_of_a_segment(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/ride_messages.parquet")
    counts = []
    for files in (1, 6):
        messages.repartition(files).write.parquet(f"{tmp_path}/{files}/ride_messages.parquet")
        # Small splits, so that every file is read, and written to the topic, by a task of its own.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
        try:
            counts.append(sorted(map(tuple, J.stream_late_event_drop_query(spark, f"{tmp_path}/{files}", segments=3).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert counts[0] and counts[0] == counts[1]


def test_processing_time_trigger_gives_the_replay_result(spark, sf0001):
    r = J.Replay(spark, sf0001, "test_trigger")
    live = r.table("live", J.PASS_THROUGH)
    query = J.stream_pass_through(r.source(), live, r.table("q1", J.QUARANTINE), r.checkpoint("live"),
                                  {"processingTime": "1 second"})
    query.processAllAvailable()
    query.stop()
    replayed = r.table("replayed", J.PASS_THROUGH)
    J.stream_pass_through(r.source(), replayed, r.table("q2", J.QUARANTINE), r.checkpoint("replayed"),
                          J.REPLAY_TRIGGER)
    assert sorted(map(tuple, live.read(spark).collect()), key=str) == \
        sorted(map(tuple, replayed.read(spark).collect()), key=str)


def test_forgotten_commit_is_run_again(spark, sf0001):
    import os
    from tripwright.session import local_path, new_work_dir
    from tripwright.streaming.replay import file_source, write_topic_log
    from tripwright.sources.tables import read_table
    root = new_work_dir(spark, "test_forget")
    topic = f"{root}/topic"
    write_topic_log(read_table(spark, sf0001, "ride_messages"), topic, segments=2)
    calls = []
    sink = J.KeyedTable(f"{root}/sink", J.PASS_THROUGH)

    def handler(batch, batch_id):
        calls.append(batch_id)
        sink.write(batch.filter("is_valid").select(
            "PULocationID", "DOLocationID", "trip_distance", "total_amount",
            batch.event_time.alias("pickup_datetime")), batch_id)

    stream = J.decode_messages(file_source(spark, topic, 1).filter("topic = 'rides'"))
    J.run_batches(stream, handler, f"{root}/ckpt", J.REPLAY_TRIGGER)
    before = sorted(map(tuple, sink.read(spark).collect()), key=str)
    last = forget_last_commit(spark, f"{root}/ckpt")
    J.run_batches(stream, handler, f"{root}/ckpt", J.REPLAY_TRIGGER)
    assert calls.count(last) == 2
    assert os.path.exists(local_path(f"{root}/ckpt/commits/{last}"))
    assert sorted(map(tuple, sink.read(spark).collect()), key=str) == before


def test_only_one_whole_object_is_a_valid_message(spark):
    from tripwright.streaming.codec import is_json_object
    texts = {'{"a":1}': True, ' {"a":[1,{"b":"]}"}]} ': True, "{}": True, '{"a":1}] x': False, '{"a":1}],[1': False,
             '{"a":1},"b":2': False, '{"a":1}} x': False, '{"a":1}{"b":2}': False, '{"a":': False, "[]": False, "1": False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", is_json_object(F.col("t")).alias("ok")).collect()} == texts
