"""Reference SQL (DuckDB dialect) for the stored-fact maintenance jobs, with
the default parameters of ``fact_loads``.

It states which trips the fact holds, with the columns of the cleaned trips;
zone names and durations follow from those.
"""

from tripwright.plans.warehouse_sql import TRIPS_CLEAN_SQL, models_as

TRIP_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "total_amount", "payment_type", "payment_type_description"]
_COLS = ", ".join(TRIP_COLUMNS)


def _both(month: str) -> str:
    """Trips of the files up to ``month`` (``a_clean``) and of all files (``b_clean``)."""
    return "with " + models_as("a_", month) + ",\n" + models_as("b_") + "\n"


_NEW = """new_rows as (
    select * from b_clean
    where (select max(pickup_datetime) from a_clean) is null
       or pickup_datetime > (select max(pickup_datetime) from a_clean)
)"""

FACT_TRIPS_INCREMENTAL_SQL = _both("2019-08") + f""", {_NEW}
select {_COLS} from a_clean where trip_id not in (select trip_id from new_rows)
union all
select {_COLS} from new_rows
"""

_OLD_COLS = _COLS.replace("payment_type_description", "cast(null as varchar) as payment_type_description")

FACT_TRIPS_ADD_COLUMNS_SQL = _both("2019-08") + f""", {_NEW}
select {_OLD_COLS} from a_clean where trip_id not in (select trip_id from new_rows)
union all
select {_COLS} from new_rows
"""

FACT_TRIPS_FULL_REFRESH_SQL = TRIPS_CLEAN_SQL

REPLACE_TRIPS_IN_INTERVAL_SQL = _both("2019-12") + f"""
select {_COLS} from a_clean
where pickup_datetime is null or pickup_datetime < timestamp '2019-12-15 00:00:00'
   or pickup_datetime >= timestamp '2020-01-15 00:00:00'
union all
select {_COLS} from b_clean
where pickup_datetime >= timestamp '2019-12-15 00:00:00'
  and pickup_datetime < timestamp '2020-01-15 00:00:00'
"""
