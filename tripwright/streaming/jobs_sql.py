"""Reference SQL (DuckDB dialect) for the decoded topics and the streaming
jobs' final results (every window closed, no event dropped)."""

_DECODED = r"""
msgs as (select topic, topic_partition, msg_offset, try(decode(value)) as txt from ride_messages),
checked as (
    select *, coalesce(case when json_valid(txt) then json_type(txt) = 'OBJECT' end, false)
              as is_valid
    from msgs
),
fields as (
    select topic, topic_partition, msg_offset, is_valid,
           case when is_valid then json_extract_string(txt, '$.lpep_pickup_datetime') end as time_text,
           case when is_valid then json_extract_string(txt, '$.tpep_pickup_datetime') end as epoch_text,
           case when is_valid then try_cast(json_extract_string(txt, '$.PULocationID') as integer) end
               as PULocationID,
           case when is_valid then try_cast(json_extract_string(txt, '$.DOLocationID') as integer) end
               as DOLocationID,
           case when is_valid then try_cast(json_extract_string(txt, '$.passenger_count') as integer) end
               as passenger_count,
           case when is_valid then try_cast(json_extract_string(txt, '$.trip_distance') as double) end
               as trip_distance,
           case when is_valid then try_cast(json_extract_string(txt, '$.tip_amount') as double) end
               as tip_amount,
           case when is_valid then try_cast(json_extract_string(txt, '$.total_amount') as double) end
               as total_amount
    from checked
),
decoded as (
    select *,
           case when topic = 'green-trips' then
                    case when regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                         then date_trunc('millisecond', try_strptime(replace(time_text, 'T', ' '),
                              ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) end
                else epoch_ms(try_cast(epoch_text as bigint)) end as event_time
    from fields
)"""

_W = "with " + _DECODED

DECODE_RIDE_MESSAGES_SQL = _W + """
select topic, topic_partition, msg_offset, is_valid, PULocationID, DOLocationID, passenger_count,
       trip_distance, tip_amount, total_amount, event_time
from decoded
"""

STREAM_PASS_THROUGH_SQL = _W + """
select PULocationID, DOLocationID, trip_distance, total_amount, event_time as pickup_datetime
from decoded where topic = 'rides' and is_valid
"""

STREAM_VALIDATED_LOAD_SQL = _W + """
select PULocationID, DOLocationID, trip_distance, total_amount, event_time as pickup_datetime
from decoded
where topic = 'green-trips' and is_valid
  and (time_text is null or time_text = '' or event_time is not null)
"""

STREAM_RUNNING_LONG_TRIPS_SQL = _W + """
select count(*) as long_trips from decoded
where topic = 'green-trips' and is_valid and coalesce(trip_distance, 0) > 5
"""

STREAM_HOURLY_ZONE_REVENUE_SQL = _W + """
select date_trunc('hour', event_time) as window_start, PULocationID, count(*) as num_trips,
       sum(total_amount) as total_revenue
from decoded where topic = 'rides' and is_valid and event_time is not null
group by 1, 2
"""

_COUNTS = """,
counts as (
    select make_timestamp(cast(floor(epoch_us(event_time) / 300000000) as bigint) * 300000000)
               as window_start,
           PULocationID, count(*) as num_trips
    from decoded where topic = 'green-trips' and is_valid and event_time is not null
    group by 1, 2
)"""

STREAM_ZONE_COUNTS_5MIN_SQL = _W + _COUNTS + "\nselect * from counts"

BUSIEST_ZONE_WINDOWS_SQL = _W + _COUNTS + """
select * from counts order by num_trips desc, window_start asc, PULocationID asc nulls last limit 3
"""

_TIPS = """,
tips as (
    select date_trunc('hour', event_time) as window_start, sum(tip_amount) as total_tip_amount
    from decoded where topic = 'green-trips' and is_valid and event_time is not null
    group by 1
)"""

STREAM_HOURLY_TIPS_SQL = _W + _TIPS + "\nselect * from tips"

STREAM_TOP_TIP_HOUR_SQL = _W + _TIPS + """
select 1 as ranking_key, window_start, total_tip_amount from tips
where total_tip_amount is not null
order by total_tip_amount desc, window_start asc limit 1
"""

_SESSIONS = """,
ev as (
    select PULocationID, event_time from decoded
    where topic = 'green-trips' and is_valid and event_time is not null
),
marked as (
    select *, case when event_time - lag(event_time) over (partition by PULocationID order by event_time)
                        > interval 5 minutes then 1 else 0 end as starts_new
    from ev
),
numbered as (
    select *, sum(starts_new) over (partition by PULocationID order by event_time
                                    rows between unbounded preceding and current row) as session_no
    from marked
),
sessions as (
    select PULocationID, min(event_time) as session_start,
           max(event_time) + interval 5 minutes as session_end, count(*) as num_trips
    from numbered group by PULocationID, session_no
)"""

STREAM_SESSIONS_SQL = _W + _SESSIONS + "\nselect * from sessions"

STREAM_LONGEST_SESSION_SQL = _W + _SESSIONS + """
select 1 as ranking_key, PULocationID, session_start, session_end, num_trips from sessions
order by num_trips desc, session_end desc, PULocationID asc nulls last limit 1
"""

PUBLISH_RIDES_EPOCH_SQL = """
select try_cast(PULocationID as integer) as PULocationID,
       try_cast(DOLocationID as integer) as DOLocationID,
       trip_distance, total_amount, epoch_ms(tpep_pickup_datetime) as tpep_pickup_datetime
from yellow_trips where source_file = 'yellow_tripdata_2019-03.csv'
"""


def _zero(col: str, dtype: str) -> str:
    if dtype == "double":
        return f"coalesce(case when isnan({col}) then null else {col} end, 0.0)"
    return f"coalesce(try_cast({col} as integer), 0)"


PUBLISH_GREEN_TRIPS_ISO_SQL = f"""
select coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%dT%H:%M:%S'), '') as lpep_pickup_datetime,
       coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%dT%H:%M:%S'), '') as lpep_dropoff_datetime,
       {_zero('PULocationID', 'int')} as PULocationID, {_zero('DOLocationID', 'int')} as DOLocationID,
       {_zero('passenger_count', 'int')} as passenger_count,
       {_zero('trip_distance', 'double')} as trip_distance,
       {_zero('tip_amount', 'double')} as tip_amount, {_zero('total_amount', 'double')} as total_amount
from green_trips where source_file = 'green_tripdata_2019-10.csv'
"""
