"""Reference SQL (DuckDB dialect) for the warehouse models.

Each constant states in plain SQL what one model returns, over the raw tables
registered as views under their own names.  The test suite runs these in
DuckDB and compares the result with the Spark models.
"""

_STG_GREEN = """
    select
        cast(VendorID as integer) as vendor_id,
        case when regexp_full_match(trim(RatecodeID), '[+-]?[0-9]+')
             then try_cast(trim(RatecodeID) as integer) end as rate_code_id,
        cast(PULocationID as integer) as pickup_location_id,
        cast(DOLocationID as integer) as dropoff_location_id,
        lpep_pickup_datetime as pickup_datetime,
        lpep_dropoff_datetime as dropoff_datetime,
        store_and_fwd_flag, passenger_count,
        cast(trip_distance as decimal(18,3)) as trip_distance,
        trip_type,
        cast(fare_amount as decimal(18,3)) as fare_amount,
        cast(extra as decimal(18,3)) as extra,
        cast(mta_tax as decimal(18,3)) as mta_tax,
        cast(tip_amount as decimal(18,3)) as tip_amount,
        cast(tolls_amount as decimal(18,3)) as tolls_amount,
        cast(ehail_fee as decimal(18,3)) as ehail_fee,
        cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
        cast(total_amount as decimal(18,3)) as total_amount,
        payment_type
    from green_trips
    where VendorID is not null
"""

_STG_YELLOW = """
    select
        cast(VendorID as integer) as vendor_id,
        cast(RatecodeID as integer) as rate_code_id,
        cast(PULocationID as integer) as pickup_location_id,
        cast(DOLocationID as integer) as dropoff_location_id,
        tpep_pickup_datetime as pickup_datetime,
        tpep_dropoff_datetime as dropoff_datetime,
        store_and_fwd_flag, passenger_count,
        cast(trip_distance as decimal(18,3)) as trip_distance,
        cast(fare_amount as decimal(18,3)) as fare_amount,
        cast(extra as decimal(18,3)) as extra,
        cast(mta_tax as decimal(18,3)) as mta_tax,
        cast(tip_amount as decimal(18,3)) as tip_amount,
        cast(tolls_amount as decimal(18,3)) as tolls_amount,
        cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
        cast(total_amount as decimal(18,3)) as total_amount,
        payment_type
    from yellow_trips
    where VendorID is not null
"""

_UNIONED = """
    select *, 'Green' as service_type from stg_green
    union all
    select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
           dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
           1 as trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           cast(0 as decimal(18,3)) as ehail_fee, improvement_surcharge, total_amount,
           payment_type, 'Yellow' as service_type
    from stg_yellow
"""

# One trip per vendor, pickup second, zone and service, chosen before any lookup.
_CLEAN = """
    with placed as (
        select *, row_number() over (
            partition by service_type, vendor_id, pickup_location_id, pickup_datetime
            order by dropoff_datetime nulls last, total_amount nulls last, fare_amount nulls last,
                     trip_distance nulls last, tip_amount nulls last, extra nulls last, mta_tax nulls last,
                     tolls_amount nulls last, ehail_fee nulls last, improvement_surcharge nulls last,
                     passenger_count nulls last, rate_code_id nulls last, dropoff_location_id nulls last,
                     payment_type nulls last, trip_type nulls last, store_and_fwd_flag nulls last) as place
        from unioned
    ), keyed as (
        select *, coalesce(payment_type, 0) as code,
               coalesce(cast(vendor_id as varchar), '_dbt_utils_surrogate_key_null_') as key_vendor,
               coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_') as key_time,
               coalesce(cast(pickup_location_id as varchar), '_dbt_utils_surrogate_key_null_') as key_zone
        from placed where place = 1
    ), methods as (
        select payment_type as code, description from payment_types
    )
    select md5(key_vendor || '-' || key_time || '-' || key_zone || '-' || service_type) as trip_id,
           vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
           dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
           code as payment_type, coalesce(description, 'Unknown') as payment_type_description
    from keyed left join methods using (code)
"""

_MART = """
    select
        coalesce(pickup_zone, 'Unknown Zone') as pickup_zone, revenue_month, service_type,
        revenue_monthly_fare, revenue_monthly_extra, revenue_monthly_mta_tax,
        revenue_monthly_tip_amount, revenue_monthly_tolls_amount, revenue_monthly_ehail_fee,
        revenue_monthly_improvement_surcharge, revenue_monthly_total_amount,
        total_monthly_trips, avg_monthly_passenger_count, avg_monthly_trip_distance
    from (
        select pickup_zone, cast(date_trunc('month', pickup_datetime) as date) as revenue_month,
               service_type,
               cast(sum(fare_amount) as decimal(38,3)) as revenue_monthly_fare,
               cast(sum(extra) as decimal(38,3)) as revenue_monthly_extra,
               cast(sum(mta_tax) as decimal(38,3)) as revenue_monthly_mta_tax,
               cast(sum(tip_amount) as decimal(38,3)) as revenue_monthly_tip_amount,
               cast(sum(tolls_amount) as decimal(38,3)) as revenue_monthly_tolls_amount,
               cast(sum(ehail_fee) as decimal(38,3)) as revenue_monthly_ehail_fee,
               cast(sum(improvement_surcharge) as decimal(38,3)) as revenue_monthly_improvement_surcharge,
               cast(sum(total_amount) as decimal(38,3)) as revenue_monthly_total_amount,
               count(trip_id) as total_monthly_trips,
               avg(passenger_count) as avg_monthly_passenger_count,
               cast(sum(trip_distance) as double) / nullif(count(trip_distance), 0)
                   as avg_monthly_trip_distance
        from clean left join (select locationid as pickup_location_id, zone as pickup_zone from zones)
            using (pickup_location_id)
        group by 1, 2, 3
    )
"""


def with_models(*names: str) -> str:
    parts = {"stg_green": _STG_GREEN, "stg_yellow": _STG_YELLOW, "unioned": _UNIONED,
             "clean": _CLEAN, "mart": _MART}
    return "with " + ",\n".join(f"{n} as ({parts[n]})" for n in names) + "\n"


STAGE_GREEN_SQL = with_models("stg_green") + "select * from stg_green"
STAGE_YELLOW_SQL = with_models("stg_yellow") + "select * from stg_yellow"
STAGE_FHV_SQL = """
select dispatching_base_num, Affiliated_base_number as affiliated_base_num,
       cast(PUlocationID as integer) as pickup_location_id,
       cast(DOlocationID as integer) as dropoff_location_id,
       pickup_datetime, dropOff_datetime as dropoff_datetime, SR_Flag as sr_flag
from fhv_trips where dispatching_base_num is not null
"""
STAGING_DEV_SAMPLE_SQL = (with_models("stg_green") + "select * from stg_green where pickup_datetime >= "
                          "timestamp '2019-01-01' and pickup_datetime < timestamp '2019-02-01'")
TRIPS_UNIONED_SQL = with_models("stg_green", "stg_yellow", "unioned") + "select * from unioned"
TRIPS_CLEAN_SQL = with_models("stg_green", "stg_yellow", "unioned", "clean") + "select * from clean"
MONTHLY_ZONE_REVENUE_SQL = (with_models("stg_green", "stg_yellow", "unioned", "clean", "mart")
                            + "select * from mart")
DIM_ZONES_SQL = "select locationid as location_id, borough, zone, service_zone from zones"
DIM_PAYMENT_SQL = "select payment_type, description as payment_type_detail from payment_types"
DIM_VENDORS_SQL = (with_models("stg_green", "stg_yellow", "unioned", "clean")
                   + """select distinct vendor_id,
       case vendor_id when 1 then 'Creative Mobile Technologies' when 2 then 'VeriFone Inc.'
                      when 4 then 'Unknown/Other' end as vendor_name
from clean""")
FACT_TRIPS_BASIC_SQL = with_models("stg_green", "stg_yellow") + """,
shared as (
    select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
           dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, fare_amount,
           extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           payment_type, 'GREEN' as taxi_type from stg_green
    union all
    select *, 'YELLOW' as taxi_type from stg_yellow
)
select md5(concat_ws('-',
           coalesce(cast(vendor_id as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(pickup_location_id as varchar), '_dbt_utils_surrogate_key_null_'),
           taxi_type)) as trip_id,
       *
from shared
qualify row_number() over (
    partition by vendor_id, pickup_datetime, pickup_location_id, taxi_type
    order by dropoff_datetime asc nulls last, total_amount asc nulls last,
             fare_amount asc nulls last, trip_distance asc nulls last, tip_amount asc nulls last,
             extra asc nulls last, mta_tax asc nulls last, tolls_amount asc nulls last,
             improvement_surcharge asc nulls last, passenger_count asc nulls last,
             rate_code_id asc nulls last, dropoff_location_id asc nulls last,
             payment_type asc nulls last, store_and_fwd_flag asc nulls last) = 1
"""


def models_as(prefix: str, files_upto: str | None = None,
              names: tuple[str, ...] = ("stg_green", "stg_yellow", "unioned", "clean")) -> str:
    """CTE definitions of the models renamed ``{prefix}{model}``, optionally
    built only from raw files up to ``files_upto`` (``yyyy-MM``)."""
    import re
    parts = {"stg_green": _STG_GREEN, "stg_yellow": _STG_YELLOW, "unioned": _UNIONED,
             "clean": _CLEAN, "mart": _MART}
    out = []
    for n in names:
        body = re.sub(r"\b(stg_green|stg_yellow|unioned|clean)\b", prefix + r"\1", parts[n])
        if files_upto:
            for raw in ("green_trips", "yellow_trips"):
                body = body.replace(
                    f"from {raw}",
                    f"from (select * from {raw} where regexp_extract(source_file, "
                    f"'(\\d{{4}}-\\d{{2}})', 1) <= '{files_upto}') {raw}")
        out.append(f"{prefix}{n} as ({body})")
    return ",\n".join(out)
