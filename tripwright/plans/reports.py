"""Analytical questions over raw trips and the revenue mart.

Each report is a function of DataFrames plus a ``*_query(spark, data_dir)``
wrapper that reads the inputs and applies the default parameters.  Date
filters are written as half-open ranges on the raw timestamp so that the
Parquet scan can skip row groups; top-k answers use a total order (NULLs last)
so the answer is repeatable, and Spark plans them as ``TakeOrderedAndProject``
without a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions import duration_hours, month_of_file
from tripwright.operators.relational import (
    filter_on_day, filter_time_range, is_small, join_lookup, order_cols, top_k,
)
from tripwright.plans.warehouse import TripWarehouse
from tripwright.session import use_utc
from tripwright.sources.tables import read_table


def _zone_name(trips: DataFrame, zones: DataFrame, id_col: str, name: str,
               small: bool | None = None) -> DataFrame:
    """Add the zone name of a text location id (matched by integer value)."""
    return join_lookup(trips, zones, F.col(id_col).try_cast("int"), "locationid", {name: "zone"},
                       small=small)


def short_trip_count(green: DataFrame, start, end, miles: float = 1.0) -> DataFrame:
    """Trips of at most ``miles`` picked up in ``[start, end)``."""
    rows = filter_time_range(green, "lpep_pickup_datetime", start, end)
    return rows.filter(F.col("trip_distance") <= F.lit(miles)).agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_day(green: DataFrame, cap: float = 100.0) -> DataFrame:
    """Pickup day and distance of the longest trip strictly shorter than ``cap``."""
    rows = green.filter((F.col("trip_distance") < F.lit(cap))
                        & F.col("lpep_pickup_datetime").isNotNull())
    rows = rows.select(F.to_date("lpep_pickup_datetime").alias("pickup_date"), "trip_distance")
    return top_k(rows, [("trip_distance", "desc"), ("pickup_date", "asc")], 1)


def top_revenue_zone_on_day(green: DataFrame, zones: DataFrame, day) -> DataFrame:
    """Pickup zone name with the largest total amount on one day."""
    rows = filter_on_day(green.select("lpep_pickup_datetime", "PULocationID", "total_amount"),
                         "lpep_pickup_datetime", day)
    named = _zone_name(rows, zones, "PULocationID", "zone")
    totals = named.groupBy("zone").agg(F.sum("total_amount").alias("total_amount"))
    return top_k(totals, [("total_amount", "desc"), ("zone", "asc")], 1)


def largest_tip_dropoff(green: DataFrame, zones: DataFrame, pickup_zone: str, start, end) -> DataFrame:
    """Dropoff zone of the largest single tip from one pickup zone in ``[start, end)``."""
    rows = filter_time_range(
        green.select("lpep_pickup_datetime", "PULocationID", "DOLocationID", "tip_amount"),
        "lpep_pickup_datetime", start, end)
    small = is_small(zones)
    rows = _zone_name(rows, zones, "PULocationID", "pickup_zone", small)
    rows = rows.filter((F.col("pickup_zone") == F.lit(pickup_zone)) & F.col("tip_amount").isNotNull())
    rows = _zone_name(rows, zones, "DOLocationID", "dropoff_zone", small)
    return top_k(rows.select("dropoff_zone", "tip_amount"),
                 [("tip_amount", "desc"), ("dropoff_zone", "asc")], 1)


def zero_fare_count(yellow: DataFrame) -> DataFrame:
    return yellow.filter(F.col("fare_amount") == F.lit(0.0)).agg(F.count(F.lit(1)).alias("trips"))


def vendors_in_dropoff_range(yellow: DataFrame, start, end) -> DataFrame:
    """Distinct vendor texts with a dropoff date in ``[start, end]``."""
    end_excl = dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)
    rows = filter_time_range(yellow.select("VendorID", "tpep_dropoff_datetime"),
                             "tpep_dropoff_datetime", start, end_excl)
    return rows.select("VendorID").distinct()


def top_zone_of_year(mart: DataFrame, service_type: str, year: int) -> DataFrame:
    """Zone with the highest revenue in one year for one service."""
    start = dt.date(year, 1, 1)
    rows = mart.filter((F.col("service_type") == F.lit(service_type))
                       & (F.col("revenue_month") >= F.lit(start))
                       & (F.col("revenue_month") < F.lit(dt.date(year + 1, 1, 1))))
    totals = rows.groupBy("pickup_zone").agg(
        F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("total_revenue"))
    return top_k(totals, [("total_revenue", "desc"), ("pickup_zone", "asc")], 1)


def trips_in_month(mart: DataFrame, service_type: str, month) -> DataFrame:
    month_start = dt.date.fromisoformat(str(month))
    rows = mart.filter((F.col("service_type") == F.lit(service_type))
                       & (F.col("revenue_month") == F.lit(month_start)))
    return rows.agg(F.sum("total_monthly_trips").cast("bigint").alias("trips"))


def trips_on_day(yellow: DataFrame, day) -> DataFrame:
    return (filter_on_day(yellow.select("tpep_pickup_datetime"), "tpep_pickup_datetime", day)
            .agg(F.count(F.lit(1)).alias("trips")))


def longest_trip_hours(yellow: DataFrame) -> DataFrame:
    hours = duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return yellow.agg(F.max(hours).alias("max_hours"))


def least_frequent_zones(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup counts per zone name, least frequent first."""
    named = _zone_name(yellow.select("PULocationID"), zones, "PULocationID", "pickup_zone")
    counts = named.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips"))
    return counts.orderBy(*order_cols([("trips", "asc"), ("pickup_zone", "asc")]))


def distinct_pickup_locations(yellow: DataFrame) -> DataFrame:
    return yellow.agg(F.count_distinct("PULocationID").alias("locations"))


def approx_distinct_pickup_locations(yellow: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate in one pass; memory per task is fixed by ``rsd``."""
    return yellow.agg(F.approx_count_distinct("PULocationID", rsd).cast("double").alias("locations"))


# ----------------------------------------------------------- query wrappers

def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def short_trip_count_query(spark, data_dir, start="2019-10-01", end="2019-11-01", miles=1.0):
    return short_trip_count(_t(spark, data_dir, "green_trips"), start, end, miles)


def longest_trip_day_query(spark, data_dir, cap=100.0):
    return longest_trip_day(_t(spark, data_dir, "green_trips"), cap)


def top_revenue_zone_on_day_query(spark, data_dir, day="2019-10-18"):
    return top_revenue_zone_on_day(_t(spark, data_dir, "green_trips"),
                                   _t(spark, data_dir, "zones"), day)


def largest_tip_dropoff_query(spark, data_dir, pickup_zone="New Elmsworth",
                              start="2019-10-01", end="2019-11-01"):
    return largest_tip_dropoff(_t(spark, data_dir, "green_trips"), _t(spark, data_dir, "zones"),
                               pickup_zone, start, end)


def zero_fare_count_query(spark, data_dir):
    return zero_fare_count(_t(spark, data_dir, "yellow_trips"))


def vendors_in_dropoff_range_query(spark, data_dir, start="2019-03-01", end="2019-03-15"):
    return vendors_in_dropoff_range(_t(spark, data_dir, "yellow_trips"), start, end)


def top_zone_of_year_query(spark, data_dir, service_type="Green", year=2020):
    mart = TripWarehouse(spark, data_dir).mart(dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
    return top_zone_of_year(mart, service_type, year)


def trips_in_month_query(spark, data_dir, service_type="Green", month="2019-10-01"):
    start = dt.date.fromisoformat(month)
    end = (start + dt.timedelta(days=31)).replace(day=1)
    return trips_in_month(TripWarehouse(spark, data_dir).mart(start, end), service_type, month)


def trips_on_day_query(spark, data_dir, day="2019-10-15"):
    return trips_on_day(_t(spark, data_dir, "yellow_trips"), day)


def longest_trip_hours_query(spark, data_dir):
    return longest_trip_hours(_t(spark, data_dir, "yellow_trips"))


def least_frequent_zones_query(spark, data_dir):
    return least_frequent_zones(_t(spark, data_dir, "yellow_trips"), _t(spark, data_dir, "zones"))


def distinct_pickup_locations_query(spark, data_dir):
    return distinct_pickup_locations(_t(spark, data_dir, "yellow_trips"))


def approx_distinct_pickup_locations_query(spark, data_dir):
    return approx_distinct_pickup_locations(_t(spark, data_dir, "yellow_trips"))


def fhv_monthly_base_trips(fhv: DataFrame) -> DataFrame:
    """For-hire trips per monthly file and dispatching base (as staged: case
    and padding kept), with the trips whose pickup zone is unknown.

    A base may hold a large share of all trips; the count combines map-side
    before the shuffle, so its rows never meet in one task.
    """
    staged = fhv.filter(F.col("dispatching_base_num").isNotNull())
    return (staged.groupBy(month_of_file("source_file").alias("period"), "dispatching_base_num")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("PUlocationID").isNull()).alias("unknown_pickup_zone_trips")))


def fhv_monthly_base_trips_query(spark, data_dir):
    return fhv_monthly_base_trips(_t(spark, data_dir, "fhv_trips"))
