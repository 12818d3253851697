import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle_compare import assert_same
from tripwright.plans import warehouse as W
from tripwright.plans import warehouse_sql as S
from tripwright.schemas import FACT_TRIPS

CASES = [
    (W.stage_green_query, S.STAGE_GREEN_SQL),
    (W.stage_yellow_query, S.STAGE_YELLOW_SQL),
    (W.stage_fhv_query, S.STAGE_FHV_SQL),
    (W.staging_dev_sample_query, S.STAGING_DEV_SAMPLE_SQL),
    (W.trips_unioned_query, S.TRIPS_UNIONED_SQL),
    (W.trips_clean_query, S.TRIPS_CLEAN_SQL),
    (W.monthly_zone_revenue_query, S.MONTHLY_ZONE_REVENUE_SQL),
    (W.dim_zones_query, S.DIM_ZONES_SQL),
    (W.dim_payment_query, S.DIM_PAYMENT_SQL),
    (W.dim_vendors_query, S.DIM_VENDORS_SQL),
    (W.fact_trips_basic_query, S.FACT_TRIPS_BASIC_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001) >= 0


def test_fact_names_both_ends_and_counts_minutes(spark):
    """Made-up trips: one between known zones, one whose ends are missing or unknown."""
    at = lambda text: dt.datetime.fromisoformat(f"2020-01-01 {text}")
    known = {"trip_id": "a", "pickup_location_id": 1, "dropoff_location_id": 2, "pickup_datetime": at("10:00:59"),
             "dropoff_datetime": at("10:31:01")}
    unknown = {"trip_id": "b", "dropoff_location_id": 300, "pickup_datetime": at("10:00:00")}
    schema = T.StructType([f for f in FACT_TRIPS.fields if f.name in W.CLEAN])
    clean = spark.createDataFrame([[t.get(f.name) for f in schema.fields] for t in (known, unknown)], schema)
    zones = spark.createDataFrame([(1, "North", "Pier"), (2, "South", None)], "locationid int, borough string, zone string")
    fact = W.fact_trips(clean, zones)
    assert fact.columns == FACT_TRIPS.names
    ends = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "trip_duration_minutes"]
    assert {r.trip_id: tuple(r[c] for c in ends) for r in fact.collect()} == {
        "a": ("North", "Pier", "South", None, 31), "b": (None, None, None, None, None)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_yellow_ids_must_be_integers(spark, sf0001, ansi):
    from tripwright.operators.merge import session_conf
    raw = W.TripWarehouse(spark, sf0001).raw("yellow_trips").limit(3)
    with session_conf(spark, "spark.sql.ansi.enabled", ansi):
        assert W.stage_yellow(raw.withColumn("VendorID", F.lit("2"))).count() == 3
        with pytest.raises(Exception, match="not a value of type int: 1.5"):
            W.stage_yellow(raw.withColumn("VendorID", F.lit("1.5"))).collect()


def test_mart_key_unique_and_not_null(spark, sf001):
    mart = W.monthly_zone_revenue_query(spark, sf001)
    keys = ["pickup_zone", "revenue_month", "service_type"]
    assert mart.groupBy(*keys).count().filter("count > 1").count() == 0
    assert mart.filter(F.col("pickup_zone").isNull() | F.col("revenue_month").isNull()).count() == 0


def test_trip_duration_counts_minute_boundaries(spark):
    from tripwright.functions import duration_minutes
    df = spark.sql("select timestamp_ntz'2020-01-01 10:00:59' a, timestamp_ntz'2020-01-01 10:01:01' b, "
                   "timestamp_ntz'2020-01-01 09:58:00' c")
    row = df.select(duration_minutes("a", "b").alias("m"), duration_minutes("a", "c").alias("n")).first()
    assert (row.m, row.n) == (1, -2)


def test_odd_rows_build(spark, data_root):
    import os
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(W.monthly_zone_revenue_query(spark, odd), S.MONTHLY_ZONE_REVENUE_SQL, odd)


def test_build_writes_every_model_and_is_repeatable(spark, sf0001):
    from tripwright.plans.build import build_warehouse
    first = build_warehouse(spark, sf0001)
    assert_same(first["monthly_zone_revenue"], S.MONTHLY_ZONE_REVENUE_SQL, sf0001)
    assert_same(first["fact_trips"].select(W.CLEAN), S.TRIPS_CLEAN_SQL, sf0001)
    assert first["data_test_results"].count() == 33
    second = build_warehouse(spark, sf0001)
    for name in ("fact_trips", "monthly_zone_revenue", "dim_vendors"):
        assert sorted(map(tuple, first[name].collect())) == sorted(map(tuple, second[name].collect()))


def test_build_sorts_trips_in_small_tasks(spark, sf0001, monkeypatch):
    from tripwright.plans import build

    class Reached(Exception):
        pass

    save, option = build._save, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(option)

    def stop_at_clean_trips(df, table):
        if table.endswith(".int_trips"):
            # The next step sorts whole trips, so this bounds the memory of its tasks.
            raise Reached(spark.conf.get(option))
        return save(df, table)

    monkeypatch.setattr(build, "_save", stop_at_clean_trips)
    with pytest.raises(Reached, match="^16m$"):
        build.build_warehouse(spark, sf0001)
    assert spark.conf.get(option) == before
