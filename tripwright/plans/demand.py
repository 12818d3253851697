"""Forecast of hourly pickups per zone, set against what happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.relational import filter_time_range, share_of_total
from tripwright.plans.warehouse import TripWarehouse, distinct_trips
from tripwright.session import new_work_dir

#: Weeks before the month that the forecast learns from.
WEEKS = 8
#: How many weeks of a zone's own counts weigh as much as its expected share of the city's week.
PRIOR_WEEKS = 8


def _hour_of_week(time: str) -> Column:
    return (F.weekday(time) * 24 + F.hour(time)).alias("slot")


def _next_month(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def forecast_zone_demand(trips: DataFrame, zones: DataFrame, month: dt.date, weeks: int = WEEKS,
                         prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """``location_id, hour_start, predicted_trips`` for every zone and hour of ``month``.

    Learns from the ``weeks`` before the month only.  Most zones have few trips
    in any one hour, so a zone's mean for an hour of the week is drawn towards
    the zone's total spread over the week like the trips of the whole city.
    A zone without recent trips is expected to have none.
    """
    recent = filter_time_range(trips, "pickup_datetime", month - dt.timedelta(weeks=weeks), month) \
        .groupBy(F.col("pickup_location_id").alias("zone_id"), _hour_of_week("pickup_datetime")) \
        .agg(F.count(F.lit(1)).alias("n"))
    of_zone = recent.groupBy("zone_id").agg(F.sum("n").alias("of_zone"))
    of_city = share_of_total(recent.groupBy("slot").agg(F.sum("n").alias("of_slot")), "of_slot", "slot_share")
    last_hour = dt.datetime.combine(_next_month(month), dt.time()) - dt.timedelta(hours=1)
    hours = F.sequence(F.lit(month.isoformat()).cast("timestamp_ntz"), F.lit(last_hour.isoformat()).cast("timestamp_ntz"),
                       F.expr("interval 1 hour"))
    expected = F.coalesce(F.col("of_zone") * F.col("slot_share"), F.lit(0.0)) / weeks
    return zones.select(F.col("locationid").alias("zone_id"), F.explode(hours).alias("hour_start")) \
        .withColumn("slot", _hour_of_week("hour_start")) \
        .join(of_zone, "zone_id", "left").join(of_city.select("slot", "slot_share"), "slot", "left") \
        .join(recent, ["zone_id", "slot"], "left") \
        .select(F.col("zone_id").alias("location_id"), "hour_start",
                ((F.coalesce("n", F.lit(0)) + prior_weeks * expected) / (weeks + prior_weeks)).alias("predicted_trips"))


def compare_forecast(forecast: DataFrame, trips: DataFrame) -> DataFrame:
    """``forecast`` with ``actual_trips``, the pickups of that zone and hour."""
    actual = trips.groupBy(F.col("pickup_location_id").alias("location_id"),
                           F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("actual_trips"))
    return forecast.join(actual, ["location_id", "hour_start"], "left").na.fill(0, ["actual_trips"])


def forecast_zone_demand_query(spark: SparkSession, data_dir: str, month: str = "2019-12") -> DataFrame:
    """Store the forecast of ``month`` (yyyy-MM), then compare it with the trips of the month."""
    wh, start = TripWarehouse(spark, data_dir), dt.date.fromisoformat(f"{month}-01")

    def trips(first: dt.date, end: dt.date) -> DataFrame:
        # Repeated trips have equal pickup times, so the range may be cut before they are dropped.
        return distinct_trips(filter_time_range(wh.unioned(), "pickup_datetime", first, end))

    path = new_work_dir(spark, "demand") + "/forecast"
    forecast_zone_demand(trips(start - dt.timedelta(weeks=WEEKS), start), wh.zones(), start).write.parquet(path)
    return compare_forecast(spark.read.parquet(path), trips(start, _next_month(start)))
