"""Reference SQL (DuckDB dialect) for the loading jobs, with the same default
parameters as the ``*_query`` wrappers in ``landing``.

Row hashes hash the Spark text of each value.  DuckDB prints doubles of at
least 1e7 in plain notation where Spark uses ``1.0E7``, so ``_num_text``
spells those in Spark's scientific form.
"""


def _num_text(col: str) -> str:
    exp = f"cast(floor(log10(abs({col}))) as integer)"
    return (f"case when abs({col}) >= 1e7 then cast(round({col} / pow(10, {exp}), 12) as varchar)"
            f" || 'E' || cast({exp} as varchar) else cast({col} as varchar) end")


def _time_text(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"


def _hash_parts(prefix: str, binary: bool) -> str:
    parts = ["VendorID", _time_text(f"{prefix}_pickup_datetime"),
             _time_text(f"{prefix}_dropoff_datetime"), "PULocationID", "DOLocationID"]
    if not binary:
        parts += [_num_text("fare_amount"), _num_text("trip_distance")]
    return "concat_ws('', " + ", ".join(f"coalesce({p}, '')" for p in parts) + ")"


YELLOW_COLS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
               "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
               "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
               "improvement_surcharge, total_amount, congestion_surcharge")
GREEN_COLS = ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, "
              "RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, "
              "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
              "improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge")


def _landed(service: str, cols: str, prefix: str, file_filter: str = "true") -> str:
    return f"""
select * from (
    select md5({_hash_parts(prefix, False)}) as unique_row_id, source_file as filename, {cols}
    from {service}_trips where {file_filter}
)
qualify min(filename) over (partition by unique_row_id) = filename
"""


LAND_YELLOW_MONTH_SQL = _landed("yellow", YELLOW_COLS, "tpep")
LAND_GREEN_MONTH_SQL = _landed("green", GREEN_COLS, "lpep")
BACKFILL_YELLOW_MONTHS_SQL = _landed(
    "yellow", YELLOW_COLS, "tpep",
    "source_file >= 'yellow_tripdata_2019-01.csv' and source_file <= 'yellow_tripdata_2020-12.csv'")
ROWS_BY_SOURCE_FILE_SQL = (f"select count(*) as rows from ({BACKFILL_YELLOW_MONTHS_SQL}) "
                           "where filename like 'yellow_tripdata_2020%'")

_DEC = "decimal(38,9)"
LAND_YELLOW_MONTH_BINARY_KEY_SQL = f"""
select * from (
    select unhex(md5({_hash_parts('tpep', True)})) as unique_row_id, source_file as filename,
           VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
           cast(trip_distance as {_DEC}) as trip_distance, RatecodeID, store_and_fwd_flag,
           PULocationID, DOLocationID, payment_type,
           cast(fare_amount as {_DEC}) as fare_amount, cast(extra as {_DEC}) as extra,
           cast(mta_tax as {_DEC}) as mta_tax, cast(tip_amount as {_DEC}) as tip_amount,
           cast(tolls_amount as {_DEC}) as tolls_amount,
           cast(improvement_surcharge as {_DEC}) as improvement_surcharge,
           cast(total_amount as {_DEC}) as total_amount,
           cast(congestion_surcharge as {_DEC}) as congestion_surcharge
    from yellow_trips
)
qualify min(filename) over (partition by unique_row_id) = filename
"""

CONVERT_FHV_YEAR_TO_PARQUET_SQL = """
select dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID,
       SR_Flag, Affiliated_base_number, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) as period
from fhv_trips
"""

LOAD_TRIP_YEARS_WITH_COUNTS_SQL = """
select service_type, period, count(*) as file_rows,
       cast(sum(count(*)) over (partition by service_type order by period) as bigint) as running_rows
from (
    select 'green' as service_type, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) as period
    from green_trips
    union all
    select 'yellow', regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) from yellow_trips
)
group by service_type, period
"""

LOAD_LOOKUP_SEEDS_SQL = "select locationid, borough, zone, service_zone from zones"

EXTERNAL_AND_NATIVE_TABLES_SQL = """
select 'external' as table_kind, count(*) as rows,
       count(distinct PULocationID) as distinct_pickup_locations from yellow_trips
union all
select 'native', count(*), count(distinct PULocationID) from yellow_trips
"""

PARTITION_TRIPS_BY_DROPOFF_DAY_SQL = f"""
select {YELLOW_COLS}, source_file, cast(tpep_dropoff_datetime as date) as dropoff_date
from yellow_trips
"""

REPARTITION_TRIPS_PARQUET_SQL = f"""
select {YELLOW_COLS} from yellow_trips where source_file = 'yellow_tripdata_2019-03.csv'
"""
