"""Declared schemas of the raw inputs and of the warehouse models."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 3)
NTZ = T.TimestampNTZType()


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


# Raw yellow monthly file, 18 columns in file order.
YELLOW_RAW = _struct([
    ("VendorID", T.StringType()), ("tpep_pickup_datetime", NTZ), ("tpep_dropoff_datetime", NTZ),
    ("passenger_count", T.IntegerType()), ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.StringType()), ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.StringType()), ("DOLocationID", T.StringType()),
    ("payment_type", T.IntegerType()), ("fare_amount", T.DoubleType()), ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()), ("tip_amount", T.DoubleType()), ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()), ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
])

# Raw green monthly file, 20 columns in file order.
GREEN_RAW = _struct([
    ("VendorID", T.StringType()), ("lpep_pickup_datetime", NTZ), ("lpep_dropoff_datetime", NTZ),
    ("store_and_fwd_flag", T.StringType()), ("RatecodeID", T.StringType()),
    ("PULocationID", T.StringType()), ("DOLocationID", T.StringType()),
    ("passenger_count", T.IntegerType()), ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()), ("extra", T.DoubleType()), ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()), ("tolls_amount", T.DoubleType()), ("ehail_fee", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()), ("total_amount", T.DoubleType()),
    ("payment_type", T.IntegerType()), ("trip_type", T.IntegerType()),
    ("congestion_surcharge", T.DoubleType()),
])

# Raw for-hire file, 7 columns.
FHV_RAW = _struct([
    ("dispatching_base_num", T.StringType()), ("pickup_datetime", NTZ), ("dropOff_datetime", NTZ),
    ("PUlocationID", T.IntegerType()), ("DOlocationID", T.IntegerType()),
    ("SR_Flag", T.StringType()), ("Affiliated_base_number", T.StringType()),
])

ZONES = _struct([
    ("locationid", T.IntegerType()), ("borough", T.StringType()),
    ("zone", T.StringType()), ("service_zone", T.StringType()),
])

PAYMENT_TYPES = _struct([("payment_type", T.IntegerType()), ("description", T.StringType())])

# The trip fact's declared contract: 27 columns and their types.
FACT_TRIPS = _struct([
    ("trip_id", T.StringType()), ("vendor_id", T.IntegerType()), ("service_type", T.StringType()),
    ("rate_code_id", T.IntegerType()), ("pickup_location_id", T.IntegerType()),
    ("pickup_borough", T.StringType()), ("pickup_zone", T.StringType()),
    ("dropoff_location_id", T.IntegerType()), ("dropoff_borough", T.StringType()),
    ("dropoff_zone", T.StringType()), ("pickup_datetime", NTZ), ("dropoff_datetime", NTZ),
    ("store_and_fwd_flag", T.StringType()), ("passenger_count", T.IntegerType()),
    ("trip_distance", DEC), ("trip_type", T.IntegerType()),
    ("trip_duration_minutes", T.LongType()), ("fare_amount", DEC), ("extra", DEC),
    ("mta_tax", DEC), ("tip_amount", DEC), ("tolls_amount", DEC), ("ehail_fee", DEC),
    ("improvement_surcharge", DEC), ("total_amount", DEC), ("payment_type", T.IntegerType()),
    ("payment_type_description", T.StringType()),
])

# Money columns shared by every trip model, in model order.
GREEN_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]
YELLOW_AMOUNTS = [c for c in GREEN_AMOUNTS if c != "ehail_fee"]
