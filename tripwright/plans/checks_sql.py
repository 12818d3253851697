"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from tripwright.plans.warehouse_sql import with_models

NULL_VENDOR_ROWS_SQL = """
select 'green' as service_type, source_file, lpep_pickup_datetime as pickup_datetime,
       PULocationID, total_amount
from green_trips where VendorID is null
union all
select 'yellow', source_file, tpep_pickup_datetime, PULocationID, total_amount
from yellow_trips where VendorID is null
"""

REPEATED_TRIP_KEYS_SQL = with_models("stg_green", "stg_yellow", "unioned") + """
select service_type, vendor_id, pickup_datetime, pickup_location_id, count(*) as rows
from unioned group by all having count(*) > 1
"""

UNKNOWN_PAYMENT_CODES_SQL = """
with codes as (select payment_type from payment_types where payment_type is not null)
select 'green' as service_type, source_file, payment_type from green_trips
where payment_type is not null and payment_type not in (select payment_type from codes)
union all
select 'yellow', source_file, payment_type from yellow_trips
where payment_type is not null and payment_type not in (select payment_type from codes)
"""

ORPHAN_ZONE_TRIPS_SQL = with_models("stg_green", "stg_yellow", "unioned", "clean") + """,
ids as (select locationid from zones where locationid is not null)
select trip_id, 'pickup' as trip_end, pickup_location_id as location_id from clean
where pickup_location_id is not null and pickup_location_id not in (select locationid from ids)
union all
select trip_id, 'dropoff', dropoff_location_id from clean
where dropoff_location_id is not null and dropoff_location_id not in (select locationid from ids)
"""


def _freshness(source: str, table: str, ts: str, now: str) -> str:
    age = f"date_diff('second', max({ts}), timestamp '{now}')"
    return f"""
select '{source}' as source, max({ts}) as max_loaded_at,
       case when max({ts}) is null then 'error' when {age} <= 86400 then 'pass'
            when {age} <= 172800 then 'warn' else 'error' end as status
from {table}"""


SOURCE_FRESHNESS_SQL = "\nunion all\n".join([
    _freshness("green_tripdata", "green_trips", "lpep_pickup_datetime", "2021-01-01 00:00:00"),
    _freshness("yellow_tripdata", "yellow_trips", "tpep_pickup_datetime", "2021-01-01 00:00:00"),
    _freshness("fhv_tripdata", "fhv_trips", "pickup_datetime", "2021-01-01 00:00:00"),
])


def _nn(model: str, rel: str, col: str) -> str:
    return (f"select '{model}' as model, 'not_null' as test, '{col}' as column_name, "
            f"count(*) filter (where {col} is null) as failures from {rel}")


def _uq(model: str, rel: str, col: str) -> str:
    return (f"select '{model}', 'unique', '{col}', count(*) from "
            f"(select {col} from {rel} where {col} is not null group by 1 having count(*) > 1)")


def _av(model: str, rel: str, col: str) -> str:
    return (f"select '{model}', 'accepted_values', '{col}', count(distinct {col}) from {rel} "
            f"where {col} is not null and {col} not in ('Green', 'Yellow')")


def _rel(model: str, rel: str, col: str) -> str:
    return (f"select '{model}', 'relationships', '{col}', count(*) from {rel} "
            f"where {col} is not null and {col} not in (select location_id from dim_zones)")


_TESTS = [
    _nn("stage_green_trips", "stg_green", "vendor_id"),
    _nn("stage_green_trips", "stg_green", "pickup_datetime"),
    _nn("stage_yellow_trips", "stg_yellow", "vendor_id"),
    _nn("stage_yellow_trips", "stg_yellow", "pickup_datetime"),
    _uq("trips_clean", "clean", "trip_id"),
    *[_nn("trips_clean", "clean", c) for c in
      ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")],
    _av("trips_clean", "clean", "service_type"),
    _uq("dim_zones", "dim_zones", "location_id"),
    _nn("dim_zones", "dim_zones", "location_id"),
    _uq("dim_vendors", "dim_vendors", "vendor_id"),
    _nn("dim_vendors", "dim_vendors", "vendor_id"),
    _uq("fact_trips", "clean", "trip_id"),
    *[_nn("fact_trips", "clean", c) for c in
      ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")],
    _av("fact_trips", "clean", "service_type"),
    _rel("fact_trips", "clean", "pickup_location_id"),
    _rel("fact_trips", "clean", "dropoff_location_id"),
    ("select 'monthly_zone_revenue', 'unique_combination', 'pickup_zone,revenue_month,service_type', "
     "count(*) from (select 1 from mart group by pickup_zone, revenue_month, service_type "
     "having count(*) > 1)"),
    *[_nn("monthly_zone_revenue", "mart", c) for c in
      ("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
       "total_monthly_trips")],
    _av("monthly_zone_revenue", "mart", "service_type"),
    _uq("zones", "zones", "locationid"),
    _nn("zones", "zones", "locationid"),
]

WAREHOUSE_DATA_TESTS_SQL = (
    with_models("stg_green", "stg_yellow", "unioned", "clean", "mart")
    + """, dim_zones as (select locationid as location_id from zones),
dim_vendors as (select distinct vendor_id from clean)
select model, test, column_name, cast(failures as bigint) as failures from (
""" + "\nunion all\n".join(_TESTS) + "\n)")
