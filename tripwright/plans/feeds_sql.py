"""Reference SQL (DuckDB dialect) for the paged feeds and nested documents."""

_RECORD_TYPE = ('[{"vendor_name": "VARCHAR", "trip_pickup_datetime": "VARCHAR", '
                '"trip_dropoff_datetime": "VARCHAR", "passenger_count": "BIGINT", '
                '"trip_distance": "DOUBLE", "start_lon": "DOUBLE", "start_lat": "DOUBLE", '
                '"end_lon": "DOUBLE", "end_lat": "DOUBLE", "payment_type": "VARCHAR", '
                '"fare_amt": "DOUBLE", "surcharge": "DOUBLE", "mta_tax": "DOUBLE", '
                '"tip_amt": "DOUBLE", "tolls_amt": "DOUBLE", "total_amt": "DOUBLE"}]')

_RECORDS = f"""
ok as (
    select * from api_pages where http_status = 200 and page >= 1
    qualify row_number() over (partition by crawl_id, page order by fetched_at desc) = 1
),
parsed as (
    select crawl_id, page, from_json(body, '{_RECORD_TYPE}') as recs,
           row_number() over (partition by crawl_id order by page) as seq
    from ok
),
stopped as (
    select *, min(least(case when len(recs) = 0 then page end,
                        case when page <> seq then seq end))
              over (partition by crawl_id) as stop_page
    from parsed
),
exploded as (
    select crawl_id, page, cast(generate_subscripts(recs, 1) - 1 as integer) as record_index,
           unnest(recs) as r
    from stopped where stop_page is null or page < stop_page
),
records as (
    select crawl_id, page, record_index, r.vendor_name,
           try_strptime(r.trip_pickup_datetime, '%Y-%m-%d %H:%M:%S') as trip_pickup_datetime,
           try_strptime(r.trip_dropoff_datetime, '%Y-%m-%d %H:%M:%S') as trip_dropoff_datetime,
           r.passenger_count, r.trip_distance, r.start_lon, r.start_lat, r.end_lon, r.end_lat,
           r.payment_type, r.fare_amt, r.surcharge, r.mta_tax, r.tip_amt, r.tolls_amt, r.total_amt
    from exploded
)"""

LOAD_TAXI_API_FEED_SQL = f"with {_RECORDS}\nselect * from records"

PAYMENT_SHARE_SQL = f"""with {_RECORDS}
select payment_type as method, count(*) as trips,
       count(*) / sum(count(*)) over () as share,
       round_even(100.0 * count(*) / sum(count(*)) over (), 2) as share_pct
from records where payment_type is not null and payment_type <> ''
group by payment_type order by trips desc, method asc
"""

DATASET_SPAN_AND_TIPS_SQL = f"""with {_RECORDS}
select cast(min(trip_dropoff_datetime) as date) as first_dropoff_date,
       cast(max(trip_dropoff_datetime) as date) as last_dropoff_date,
       sum(tip_amt) as total_tips
from records
"""

_AUTHORS = """
firsts as (select crawl_id, ceil(num_found / 100) as last_page from book_pages where page = 1),
taken as (select b.* from book_pages b join firsts f using (crawl_id)
          where b.page >= 1 and b.page <= f.last_page),
works as (select crawl_id, page, cast(generate_subscripts(docs, 1) - 1 as integer) as position,
                 unnest(docs) as w from taken),
authors as (select crawl_id, page, position,
                   cast(generate_subscripts(w.author_name, 1) - 1 as integer) as list_idx,
                   unnest(w.author_name) as value from works)"""

LOAD_BOOK_SEARCH_SQL = f"with {_AUTHORS}\nselect crawl_id, page, position, list_idx, value from authors"

TOP_AUTHORS_SQL = f"""with {_AUTHORS}
select value as author, count(distinct concat_ws('|', crawl_id, page, position)) as book_count
from authors group by value order by book_count desc, author asc limit 10
"""

_PRODUCTS = """
products as (
    select product_id,
           case when list_contains(json_keys(body), 'brand')
                then json_extract_string(body, '$.brand') else 'N/A' end as brand,
           try_cast(json_extract_string(body, '$.price') as double) as price
    from product_docs
)"""

PRODUCT_COLUMNS_WITH_DEFAULT_SQL = f"with {_PRODUCTS}\nselect * from products"

AVG_PRICE_BY_BRAND_SQL = f"""with {_PRODUCTS}
select brand, cast(round(cast(avg(price) as decimal(38,10)), 2) as double) as avg_price
from products group by brand order by avg_price desc nulls last
"""
