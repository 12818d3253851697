"""Reference SQL (DuckDB dialect) for the reports in ``operations``."""

from tripwright.plans.warehouse_sql import MONTHLY_ZONE_REVENUE_SQL, with_models

_TRIPS = with_models("stg_green", "stg_yellow", "unioned", "clean")

ROUTE_TRAVEL_TIMES_SQL = _TRIPS + """, timed as (
    select service_type, pickup_location_id, dropoff_location_id, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) as length
    from clean
    union all
    select 'FHV', cast(PUlocationID as integer), cast(DOlocationID as integer), epoch_us(dropOff_datetime) - epoch_us(pickup_datetime)
    from fhv_trips where dispatching_base_num is not null
), routes as (
    select service_type, pickup_location_id, dropoff_location_id, count(*) as trips,
           quantile_cont(cast(length as double), 0.5) / 6e7 as median_minutes,
           quantile_cont(cast(length as double), 0.9) / 6e7 as p90_minutes
    from timed where length > 0 and pickup_location_id is not null and dropoff_location_id is not null
    group by 1, 2, 3
)
select service_type, pickup_location_id, dropoff_location_id, a.zone as pickup_zone, b.zone as dropoff_zone,
       trips, median_minutes, p90_minutes
from routes left join zones a on a.locationid = pickup_location_id left join zones b on b.locationid = dropoff_location_id
"""

QUARTERLY_REVENUE_GROWTH_SQL = f"""
with quarters as (
    select service_type, cast(date_trunc('quarter', revenue_month) as date) as quarter_start,
           cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as revenue, cast(sum(total_monthly_trips) as bigint) as trips
    from ({MONTHLY_ZONE_REVENUE_SQL}) where revenue_month is not null group by 1, 2
)
select q.service_type, q.quarter_start, q.revenue, q.trips,
       case when b.revenue > 0 then cast(q.revenue - b.revenue as double) / cast(b.revenue as double) end as revenue_growth
from quarters q left join quarters b
  on b.service_type = q.service_type and b.quarter_start = cast(q.quarter_start - interval 1 year as date)
"""

RECONCILE_TRIP_MONTHS_SQL = _TRIPS + """, delivered as (
    select 'Green' as service_type, lpep_pickup_datetime as pickup, VendorID, cast(total_amount as decimal(18,3)) as amount from green_trips
    union all
    select 'Yellow', tpep_pickup_datetime, VendorID, cast(total_amount as decimal(18,3)) from yellow_trips
), fates as (
    select service_type, pickup, amount, 1 as raw, cast(VendorID is null as integer) as no_vendor, 0 as kept from delivered
    union all
    select service_type, pickup_datetime, total_amount, 0, 0, 1 from clean
), summed as (
    select service_type, cast(date_trunc('month', pickup) as date) as pickup_month,
           sum(raw) as raw_trips, sum(no_vendor) as no_vendor_trips, sum(kept) as kept_trips,
           coalesce(sum(amount * raw), 0) as raw_revenue, coalesce(sum(amount * no_vendor), 0) as no_vendor_revenue,
           coalesce(sum(amount * kept), 0) as kept_revenue
    from fates group by 1, 2
)
select service_type, pickup_month, raw_trips, no_vendor_trips, raw_trips - no_vendor_trips - kept_trips as repeated_trips,
       kept_trips, raw_revenue, no_vendor_revenue, raw_revenue - no_vendor_revenue - kept_revenue as repeated_revenue, kept_revenue
from summed
"""
