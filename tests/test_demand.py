"""Demand forecast; the trips of the small tests are made up."""

import datetime as dt

import numpy as np

from tripwright.plans import demand as D

TRIP = "pickup_location_id int, pickup_datetime timestamp_ntz"
MONTH = dt.date(2020, 2, 1)


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    got = D.forecast_zone_demand_query(spark, sf001).toPandas()
    assert len(got) == 265 * 31 * 24 and not got.duplicated(["location_id", "hour_start"]).any()
    assert np.isfinite(got.predicted_trips).all() and (got.predicted_trips >= 0).all()
    week = D.distinct_trips(D.TripWarehouse(spark, sf001).unioned()) \
        .filter("pickup_datetime >= timestamp_ntz'2019-11-24' and pickup_datetime < timestamp_ntz'2019-12-01'") \
        .selectExpr("pickup_location_id as location_id", "weekday(pickup_datetime) as day", "hour(pickup_datetime) as hour") \
        .groupBy("location_id", "day", "hour").count().toPandas()
    naive = got.assign(day=got.hour_start.dt.weekday, hour=got.hour_start.dt.hour) \
        .merge(week, how="left", on=["location_id", "day", "hour"])["count"].fillna(0)
    error = lambda forecast: ((forecast.to_numpy() - got.actual_trips.to_numpy()) ** 2).mean()
    assert error(got.predicted_trips) <= 0.75 * error(naive)
    assert abs(got.predicted_trips.sum() / got.actual_trips.sum() - 1) <= 0.25


def test_forecast_ignores_the_month_and_covers_quiet_zones(spark):
    before = [(1, dt.datetime(2020, 1, 31, 8, 30) - dt.timedelta(weeks=w)) for w in range(8)]
    later = [(2, dt.datetime(2020, 2, 7, 8)), (None, dt.datetime(2020, 1, 31, 8)), (1, None)]
    zones = spark.createDataFrame([(1,), (2,)], "locationid int")
    trips = spark.createDataFrame(before + later, TRIP)
    got = {(r.location_id, r.hour_start): r for r in D.compare_forecast(D.forecast_zone_demand(trips, zones, MONTH), trips).collect()}
    assert len(got) == 2 * 29 * 24
    friday = dt.datetime(2020, 2, 7, 8)
    assert got[1, friday].predicted_trips == 1 and got[1, friday].actual_trips == 0
    assert got[2, friday].predicted_trips == 0 and got[2, friday].actual_trips == 1
    assert sum(r.predicted_trips for r in got.values()) == 4  # four Fridays in the month
    none = D.forecast_zone_demand(spark.createDataFrame([], TRIP), zones, MONTH).collect()
    assert len(none) == len(got) and not any(r.predicted_trips for r in none)
