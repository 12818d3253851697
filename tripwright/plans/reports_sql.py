"""Reference SQL (DuckDB dialect) for the analytical reports, with the same
default parameters as the ``*_query`` wrappers in ``reports``."""

from tripwright.plans.warehouse_sql import MONTHLY_ZONE_REVENUE_SQL

SHORT_TRIP_COUNT_SQL = """
select count(*) as trips from green_trips
where lpep_pickup_datetime >= timestamp '2019-10-01' and lpep_pickup_datetime < timestamp '2019-11-01'
  and trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
select cast(lpep_pickup_datetime as date) as pickup_date, trip_distance from green_trips
where trip_distance < 100 and lpep_pickup_datetime is not null
order by trip_distance desc, pickup_date asc limit 1
"""

TOP_REVENUE_ZONE_ON_DAY_SQL = """
select z.zone, sum(g.total_amount) as total_amount
from green_trips g left join zones z on try_cast(g.PULocationID as integer) = z.locationid
where cast(g.lpep_pickup_datetime as date) = date '2019-10-18'
group by z.zone
order by total_amount desc nulls last, z.zone asc nulls last limit 1
"""

LARGEST_TIP_DROPOFF_SQL = """
select dz.zone as dropoff_zone, g.tip_amount
from green_trips g
left join zones pz on try_cast(g.PULocationID as integer) = pz.locationid
left join zones dz on try_cast(g.DOLocationID as integer) = dz.locationid
where pz.zone = 'New Elmsworth' and g.tip_amount is not null
  and g.lpep_pickup_datetime >= timestamp '2019-10-01'
  and g.lpep_pickup_datetime < timestamp '2019-11-01'
order by g.tip_amount desc, dropoff_zone asc nulls last limit 1
"""

ZERO_FARE_COUNT_SQL = "select count(*) as trips from yellow_trips where fare_amount = 0"

VENDORS_IN_DROPOFF_RANGE_SQL = """
select distinct VendorID from yellow_trips
where cast(tpep_dropoff_datetime as date) between date '2019-03-01' and date '2019-03-15'
"""

TOP_ZONE_OF_YEAR_SQL = f"""
with mart as ({MONTHLY_ZONE_REVENUE_SQL})
select pickup_zone, cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as total_revenue
from mart where service_type = 'Green' and year(revenue_month) = 2020
group by pickup_zone order by total_revenue desc, pickup_zone asc limit 1
"""

TRIPS_IN_MONTH_SQL = f"""
with mart as ({MONTHLY_ZONE_REVENUE_SQL})
select cast(sum(total_monthly_trips) as bigint) as trips
from mart where service_type = 'Green' and revenue_month = date '2019-10-01'
"""

TRIPS_ON_DAY_SQL = """
select count(*) as trips from yellow_trips
where cast(tpep_pickup_datetime as date) = date '2019-10-15'
"""

LONGEST_TRIP_HOURS_SQL = """
select max((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 / 3600.0)
       as max_hours
from yellow_trips
"""

LEAST_FREQUENT_ZONES_SQL = """
select z.zone as pickup_zone, count(*) as trips
from yellow_trips y left join zones z on try_cast(y.PULocationID as integer) = z.locationid
group by z.zone order by trips asc, pickup_zone asc nulls last
"""

DISTINCT_PICKUP_LOCATIONS_SQL = "select count(distinct PULocationID) as locations from yellow_trips"

FHV_MONTHLY_BASE_TRIPS_SQL = r"""
select regexp_extract(source_file, '(\d{4}-\d{2})', 1) as period, dispatching_base_num,
       count(*) as trips, count(*) filter (where PUlocationID is null) as unknown_pickup_zone_trips
from fhv_trips where dispatching_base_num is not null
group by 1, 2
"""
