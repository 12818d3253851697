"""The trip warehouse: staging, union, cleaning, dimensions, fact and the
monthly revenue mart.

Each model is a plain function from DataFrames to a DataFrame, so a whole
build is one lazy plan that Catalyst optimises end to end.  The plan has two
shuffles that grow with the data -- the deduplication of trips on their
natural key and the mart aggregation (which combines map-side first) -- and
broadcasts only the two lookups, whose size is checked before broadcasting.

Decimal amounts use ``DECIMAL(18,3)`` so that cents survive, sums are kept in
decimal, and means are computed as ``double(sum) / count``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions import (
    VENDOR_NAMES, duration_minutes, map_codes, month_of_file, safe_cast, strict_cast, surrogate_key,
)
from tripwright.operators.relational import dedup_keep_first, filter_time_range, is_small, join_lookup
from tripwright.schemas import DEC, GREEN_AMOUNTS, YELLOW_AMOUNTS
from tripwright.sources.tables import read_table
from tripwright.session import use_utc

# Default development window: trips picked up in January 2019.
DEV_WINDOW = (dt.date(2019, 1, 1), dt.date(2019, 2, 1))

GREEN_STAGED = ["vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
                "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
                "trip_distance", "trip_type", *GREEN_AMOUNTS, "payment_type"]
YELLOW_STAGED = [c for c in GREEN_STAGED if c not in ("trip_type", "ehail_fee")]
UNIONED = [*GREEN_STAGED, "service_type"]
CLEAN = ["trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
         "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
         "passenger_count", "trip_distance", "trip_type", *GREEN_AMOUNTS, "payment_type",
         "payment_type_description"]
FACT = ["trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id",
        "pickup_borough", "pickup_zone", "dropoff_location_id", "dropoff_borough",
        "dropoff_zone", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
        "passenger_count", "trip_distance", "trip_type", "trip_duration_minutes",
        *GREEN_AMOUNTS, "payment_type", "payment_type_description"]
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# Deduplication order: earliest dropoff, then the smallest amounts; the
# remaining columns only make the choice among full ties repeatable.
DEDUP_ORDER = [(c, "asc") for c in (
    "dropoff_datetime", "total_amount", "fare_amount", "trip_distance", "tip_amount",
    "extra", "mta_tax", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "passenger_count", "rate_code_id", "dropoff_location_id", "payment_type", "trip_type",
    "store_and_fwd_flag")]


# --------------------------------------------------------------------- staging

def dev_sample(df: DataFrame, target: str, start=DEV_WINDOW[0], end=DEV_WINDOW[1],
               ts: str = "pickup_datetime") -> DataFrame:
    """Keep only pickups in ``[start, end)`` when building for target ``dev``."""
    if target != "dev":
        return df
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    return df.filter((F.col(ts) >= lo) & (F.col(ts) < hi))


def _amounts(names: list[str]) -> list:
    return [F.col(c).cast(DEC).alias(c) for c in names]


def stage_green(raw: DataFrame, target: str = "prod", window=DEV_WINDOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """Green staging: drop NULL vendors, snake-case names, integer ids
    (rate code safely cast), three-place decimal amounts, and the raw columns ``keep``."""
    staged = raw.filter(F.col("VendorID").isNotNull()).select(
        strict_cast("VendorID", "int").alias("vendor_id"),
        safe_cast("RatecodeID", "int").alias("rate_code_id"),
        strict_cast("PULocationID", "int").alias("pickup_location_id"),
        strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        "store_and_fwd_flag", "passenger_count",
        F.col("trip_distance").cast(DEC).alias("trip_distance"),
        "trip_type", *_amounts(GREEN_AMOUNTS), "payment_type", *keep,
    )
    return dev_sample(staged, target, *window)


def stage_yellow(raw: DataFrame, target: str = "prod", window=DEV_WINDOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """Yellow staging: as green, with strict casts and no trip type or e-hail fee."""
    staged = raw.filter(F.col("VendorID").isNotNull()).select(
        strict_cast("VendorID", "int").alias("vendor_id"),
        strict_cast("RatecodeID", "int").alias("rate_code_id"),
        strict_cast("PULocationID", "int").alias("pickup_location_id"),
        strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        "store_and_fwd_flag", "passenger_count",
        F.col("trip_distance").cast(DEC).alias("trip_distance"),
        *_amounts(YELLOW_AMOUNTS), "payment_type", *keep,
    )
    return dev_sample(staged, target, *window)


def stage_fhv(raw: DataFrame, target: str = "prod", window=DEV_WINDOW) -> DataFrame:
    """For-hire staging: drop rows without a dispatching base, rename seven columns."""
    staged = raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num",
        F.col("Affiliated_base_number").alias("affiliated_base_num"),
        F.col("PUlocationID").cast("int").alias("pickup_location_id"),
        F.col("DOlocationID").cast("int").alias("dropoff_location_id"),
        F.col("pickup_datetime").alias("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag").alias("sr_flag"),
    )
    return dev_sample(staged, target, *window)


# ---------------------------------------------------------------- intermediate

def trips_unioned(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Both services in one shape; yellow gets trip type 1 and a zero e-hail fee."""
    g = green.select(*GREEN_STAGED).withColumn("service_type", F.lit("Green"))
    y = (yellow.withColumn("trip_type", F.lit(1).cast("int"))
         .withColumn("ehail_fee", F.lit(0).cast(DEC))
         .withColumn("service_type", F.lit("Yellow"))
         .select(*UNIONED))
    return g.unionByName(y)


def distinct_trips(unioned: DataFrame) -> DataFrame:
    """The trips of the fact, one per natural key, with their staged columns only."""
    return dedup_keep_first(unioned, TRIP_KEY, DEDUP_ORDER)


def trips_clean(unioned: DataFrame, payment_types: DataFrame) -> DataFrame:
    """One trip per natural key with a surrogate ``trip_id`` and payment text."""
    kept = distinct_trips(unioned)
    kept = kept.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    with_desc = join_lookup(kept, payment_types, "payment_type", "payment_type",
                            {"payment_type_description": "description"})
    return (with_desc
            .withColumn("payment_type_description",
                        F.coalesce(F.col("payment_type_description"), F.lit("Unknown")))
            .withColumn("trip_id", surrogate_key(
                ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"],
                kept.schema))
            .select(*CLEAN))


# ----------------------------------------------------------------------- marts

def dim_zones(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("locationid").cast("int").alias("location_id"),
                        "borough", "zone", "service_zone")


def dim_payment(payment_types: DataFrame) -> DataFrame:
    return payment_types.select(F.col("payment_type").cast("int").alias("payment_type"),
                                F.col("description").alias("payment_type_detail"))


def fact_trips(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips with borough and zone of both ends and the duration in minutes."""
    z = zones.select("locationid", "borough", "zone")
    small = is_small(z)
    out = join_lookup(clean, z, "pickup_location_id", "locationid",
                      {"pickup_borough": "borough", "pickup_zone": "zone"}, small=small)
    out = join_lookup(out, z, "dropoff_location_id", "locationid",
                      {"dropoff_borough": "borough", "dropoff_zone": "zone"}, small=small)
    out = out.withColumn("trip_duration_minutes",
                         duration_minutes("pickup_datetime", "dropoff_datetime"))
    return out.select(*FACT)


def dim_vendors(fact: DataFrame, names=VENDOR_NAMES) -> DataFrame:
    """Distinct vendors seen in the fact, with company names."""
    return (fact.select("vendor_id").distinct()
            .withColumn("vendor_name", map_codes("vendor_id", names)))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month and service.

    Groups on the zone name first and relabels a NULL name afterwards, so
    ids that share a name form one group.
    """
    sums = [F.sum(c).cast("decimal(38,3)").alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}")
            for c in GREEN_AMOUNTS]
    agg = (fact.groupBy("pickup_zone",
                        F.trunc(F.to_date("pickup_datetime"), "month").alias("revenue_month"),
                        "service_type")
           .agg(*sums,
                F.count(F.lit(1)).alias("total_monthly_trips"),
                F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                F.try_divide(F.sum("trip_distance").cast("double"),
                             F.count("trip_distance")).alias("avg_monthly_trip_distance")))
    return agg.withColumn("pickup_zone", F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")))


def fact_trips_basic(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Simplified fact: shared columns, ``taxi_type`` GREEN/YELLOW, surrogate id,
    deduplicated, no lookups."""
    shared = [c for c in YELLOW_STAGED]
    unioned = (green.select(*shared).withColumn("taxi_type", F.lit("GREEN"))
               .unionByName(yellow.select(*shared).withColumn("taxi_type", F.lit("YELLOW"))))
    order = [(c, d) for c, d in DEDUP_ORDER if c in shared]
    kept = dedup_keep_first(unioned, ["vendor_id", "pickup_datetime", "pickup_location_id",
                                      "taxi_type"], order)
    kept = kept.withColumn("trip_id", surrogate_key(
        ["vendor_id", "pickup_datetime", "pickup_location_id", "taxi_type"], unioned.schema))
    return kept.select("trip_id", *shared, "taxi_type")


# ------------------------------------------------------------- whole pipeline

class TripWarehouse:
    """Lazily built models over one data folder.

    ``target`` selects the development sample (``dev``) or everything.
    Nothing runs until an action is called on a model.
    """

    def __init__(self, spark: SparkSession, data_dir: str, target: str = "prod",
                 window=DEV_WINDOW, files_upto: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.target = target
        self.window = window
        self.files_upto = files_upto

    def raw(self, name: str) -> DataFrame:
        """A raw table; trip tables keep only files up to ``files_upto`` (yyyy-MM)."""
        df = read_table(self.spark, self.data_dir, name)
        if self.files_upto and "source_file" in df.columns:
            df = df.filter(month_of_file("source_file") <= F.lit(self.files_upto))
        return df

    def zones(self) -> DataFrame:
        return self.raw("zones")

    def payment_types(self) -> DataFrame:
        return self.raw("payment_types")

    def stg_green(self) -> DataFrame:
        return stage_green(self.raw("green_trips"), self.target, self.window)

    def stg_yellow(self) -> DataFrame:
        return stage_yellow(self.raw("yellow_trips"), self.target, self.window)

    def stg_fhv(self) -> DataFrame:
        return stage_fhv(self.raw("fhv_trips"), self.target, self.window)

    def unioned(self) -> DataFrame:
        return trips_unioned(self.stg_green(), self.stg_yellow())

    def clean(self) -> DataFrame:
        return trips_clean(self.unioned(), self.payment_types())

    def fact(self) -> DataFrame:
        return fact_trips(self.clean(), self.zones())

    def mart(self, start=None, end=None) -> DataFrame:
        """The revenue mart, of pickups in ``[start, end)`` only when both are given.

        The range is checked while the raw trips are read, so the rest of them is never sorted.
        """
        trips = self.unioned()
        if start and end:
            trips = filter_time_range(trips, "pickup_datetime", start, end)
        # The mart needs no other lookup than the pickup zone.
        return monthly_zone_revenue(join_lookup(
            distinct_trips(trips), self.zones().select("locationid", "zone"), "pickup_location_id", "locationid",
            {"pickup_zone": "zone"}))


def monthly_zone_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue mart over all raw green and yellow trips."""
    return TripWarehouse(spark, data_dir).mart()


def stage_green_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWarehouse(spark, data_dir).stg_green()


def stage_yellow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWarehouse(spark, data_dir).stg_yellow()


def stage_fhv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWarehouse(spark, data_dir).stg_fhv()


def staging_dev_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green staging as built for the ``dev`` target (January 2019 pickups)."""
    return TripWarehouse(spark, data_dir, target="dev").stg_green()


def trips_unioned_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWarehouse(spark, data_dir).unioned()


def trips_clean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWarehouse(spark, data_dir).clean()


def fact_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripWarehouse(spark, data_dir).fact()


def dim_zones_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_zones(TripWarehouse(spark, data_dir).zones())


def dim_payment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_payment(TripWarehouse(spark, data_dir).payment_types())


def dim_vendors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_vendors(TripWarehouse(spark, data_dir).fact())


def fact_trips_basic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = TripWarehouse(spark, data_dir)
    return fact_trips_basic(wh.stg_green(), wh.stg_yellow())
