"""Reports for running a fleet: travel times, trips under way, growth, and where trips went missing.

They read the trips of the fact without its lookups, and group before they
sort: a route or a day with very many trips reaches its task as one row for each
distinct length or second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.operators.relational import is_small, join_lookup
from tripwright.plans.warehouse import TripWarehouse, distinct_trips
from tripwright.schemas import DEC

ROUTE = ["service_type", "pickup_location_id", "dropoff_location_id"]
MONEY = "decimal(38,3)"


def _counted(trips: DataFrame) -> DataFrame:
    """Trips with both times that end after they begin."""
    return trips.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Row count and exact percentiles of a whole-number column for each group.

    With ``n`` values in order, numbered from 0, percentile ``p`` lies at
    ``p / 100 * (n - 1)``, linearly between its neighbours.  Values are
    counted first, so only distinct ones are sorted and none are held in memory.
    """
    group = Window.partitionBy(*keys)
    ranked = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumns({
        "_upto": F.sum("_n").over(group.orderBy(value)), "_all": F.sum("_n").over(group)})

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_upto") > place, F.col(value)))

    hundredths = {name: (F.col("_all") - 1) * p for name, p in percents.items()}
    found = ranked.groupBy(*keys).agg(
        F.max("_all").alias("trips"),
        *[F.max(h % 100).alias(f"_part_{name}") for name, h in hundredths.items()],
        *[at(F.floor(h / 100)).alias(f"_low_{name}") for name, h in hundredths.items()],
        *[at(F.ceil(h / 100)).alias(f"_high_{name}") for name, h in hundredths.items()])
    return found.select(*keys, "trips", *[
        (F.col(f"_low_{n}") + (F.col(f"_high_{n}") - F.col(f"_low_{n}")) * F.col(f"_part_{n}") / 100).alias(n) for n in percents])


def route_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Median and 90th percentile of the minutes between every pair of zones, for each service."""
    timed = _counted(trips).dropna(subset=ROUTE[1:]) \
        .select(*ROUTE, F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime").alias("length"))
    found = exact_percentiles(timed, ROUTE, "length", {"median": 50, "p90": 90})
    small = is_small(zones)
    for end in ("pickup", "dropoff"):
        found = join_lookup(found, zones, f"{end}_location_id", "locationid", {f"{end}_zone": "zone"}, small=small)
    return found.select(*ROUTE, "pickup_zone", "dropoff_zone", "trips",
                        *[(F.col(n) / 6e7).alias(f"{n}_minutes") for n in ("median", "p90")])


def route_travel_times_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel times of yellow, green and for-hire trips."""
    wh = TripWarehouse(spark, data_dir)
    columns = [*ROUTE, "pickup_datetime", "dropoff_datetime"]
    trips = distinct_trips(wh.unioned()).select(*columns) \
        .unionByName(wh.stg_fhv().withColumn("service_type", F.lit("FHV")).select(*columns))
    return route_travel_times(trips, wh.zones())


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """The largest number of trips under way at one moment of each day, and the first such moment.

    Every trip adds one at its pickup and takes one away at its dropoff.  The
    balance of all earlier days opens a day, so days are summed side by side.
    """
    counted = _counted(trips)
    changes = counted.select("service_type", F.expr(
        "stack(2, pickup_datetime, 1, dropoff_datetime, -1) as (moment, change)")) \
        .groupBy("service_type", "moment").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started")) \
        .withColumn("trip_day", F.to_date("moment"))
    # One row for each day and service; midnight has a row of its own, also when nothing happens then.
    days = changes.groupBy("service_type", "trip_day").agg(F.sum("change").alias("of_day"), F.sum("started").alias("trips_started"))
    earlier = Window.partitionBy("service_type").orderBy("trip_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("service_type", "trip_day", F.col("trip_day").cast("timestamp_ntz").alias("moment"),
                          F.coalesce(F.sum("of_day").over(earlier), F.lit(0)).alias("change"), F.lit(0).alias("started"))
    moments = changes.unionByName(opening).groupBy("service_type", "trip_day", "moment") \
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    upto = Window.partitionBy("service_type", "trip_day").orderBy("moment")
    return moments.withColumn("under_way", F.sum("change").over(upto)).groupBy("service_type", "trip_day").agg(
        F.sum("started").cast("long").alias("trips_started"),
        F.min(F.struct((-F.col("under_way")).alias("n"), "moment")).alias("peak")) \
        .filter("trips_started > 0") \
        .select("service_type", "trip_day", "trips_started", (-F.col("peak.n")).alias("peak_trips"), F.col("peak.moment").alias("peak_time"))


def peak_trips_under_way_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_trips_under_way(distinct_trips(TripWarehouse(spark, data_dir).unioned()))


def quarterly_revenue_growth(mart: DataFrame) -> DataFrame:
    """Revenue and trips of each service and quarter, and growth over the same quarter a year before.

    Growth is NULL without that quarter, and where its revenue is not above zero.
    """
    quarters = mart.filter("revenue_month is not null") \
        .groupBy("service_type", F.trunc("revenue_month", "quarter").alias("quarter_start")) \
        .agg(F.sum("revenue_monthly_total_amount").cast(MONEY).alias("revenue"), F.sum("total_monthly_trips").alias("trips"))
    # Numbered quarters make a year four steps, whichever quarters have rows.
    number = F.year("quarter_start") * 4 + F.quarter("quarter_start")
    before = F.sum("revenue").over(Window.partitionBy("service_type").orderBy(number).rangeBetween(-4, -4))
    return quarters.withColumn("_before", before).select(
        "service_type", "quarter_start", "revenue", "trips",
        F.when(F.col("_before") > 0, (F.col("revenue") - F.col("_before")).cast("double") / F.col("_before").cast("double"))
        .alias("revenue_growth"))


def quarterly_revenue_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_revenue_growth(TripWarehouse(spark, data_dir).mart())


def reconcile_trip_months(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Where the raw trips and revenue of each service and month went: no vendor, repeated, or kept.

    ``raw`` has ``service_type, pickup_datetime, VendorID, total_amount`` for
    every delivered row, ``trips`` are those of the fact.
    """
    keys = ["service_type", "pickup_month"]
    month, amount = F.to_date(F.date_trunc("month", "pickup_datetime")).alias("pickup_month"), F.col("total_amount").cast(DEC)

    def revenue(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name)

    no_vendor = F.col("VendorID").isNull()
    delivered = raw.groupBy("service_type", month).agg(
        F.count(F.lit(1)).alias("raw_trips"), F.count_if(no_vendor).alias("no_vendor_trips"),
        revenue(amount, "raw_revenue"), revenue(F.when(no_vendor, amount), "no_vendor_revenue"))
    kept = trips.groupBy("service_type", month).agg(F.count(F.lit(1)).alias("kept_trips"), revenue(amount, "kept_revenue"))
    kept = kept.select(*[F.col(k).alias(f"_{k}") for k in keys], "kept_trips", "kept_revenue")
    both = delivered.join(kept, F.col("service_type").eqNullSafe(F.col("_service_type"))
                          & F.col("pickup_month").eqNullSafe(F.col("_pickup_month")), "left") \
        .na.fill(0, ["kept_trips"]).withColumn("kept_revenue", F.coalesce("kept_revenue", F.lit(0)).cast(MONEY))
    return both.select(
        *keys, "raw_trips", "no_vendor_trips",
        (F.col("raw_trips") - F.col("no_vendor_trips") - F.col("kept_trips")).alias("repeated_trips"), "kept_trips",
        "raw_revenue", "no_vendor_revenue",
        (F.col("raw_revenue") - F.col("no_vendor_revenue") - F.col("kept_revenue")).cast(MONEY).alias("repeated_revenue"), "kept_revenue")


def reconcile_trip_months_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = TripWarehouse(spark, data_dir)
    green, yellow = (wh.raw(f"{service}_trips").select(
        F.lit(service.title()).alias("service_type"), F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
        "VendorID", "total_amount") for service, prefix in (("green", "lpep"), ("yellow", "tpep")))
    return reconcile_trip_months(green.unionByName(yellow), distinct_trips(wh.unioned()))
