"""Paged web feeds and nested documents: the taxi trip feed, book search
results and product records.

Raw pages are kept as fetched (``crawl_id``, ``page``, ``fetched_at``,
``http_status``, ``body``) so that a retry sees exactly the same data; the
feed's records are derived from that log with joins and windows only.  The
log can be filled by ``sources.paged`` from a live endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.merge import create_database
from tripwright.operators.nested import normalize_nested
from tripwright.operators.relational import bounded_broadcast, order_cols, share_of_total, top_k
from tripwright.session import new_work_dir, use_utc
from tripwright.sources.paged import Fetch, crawl_ends, fetch_crawls, is_complete
from tripwright.sources.tables import read_table

TRIP_RECORD = T.StructType([
    T.StructField("vendor_name", T.StringType()),
    T.StructField("trip_pickup_datetime", T.StringType()),
    T.StructField("trip_dropoff_datetime", T.StringType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("fare_amt", T.DoubleType()),
    T.StructField("surcharge", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amt", T.DoubleType()),
    T.StructField("tolls_amt", T.DoubleType()),
    T.StructField("total_amt", T.DoubleType()),
])
FEED_TIME = "yyyy-MM-dd HH:mm:ss"


def taken_pages(pages: DataFrame) -> DataFrame:
    """Per crawl, the pages 1, 2, ... before the first empty or missing page.

    Only successful fetches count, the latest one per page.  A successful
    body that is not a JSON array fails the load.  The stop page of each
    crawl comes from aggregates (first empty page; first page whose
    predecessor has no fetch), so no task ever holds a whole crawl.
    """
    ok = pages.filter((F.col("http_status") == 200) & (F.col("page") >= 1))
    latest = Window.partitionBy("crawl_id", "page").orderBy(F.col("fetched_at").desc())
    ok = ok.withColumn("_rn", F.row_number().over(latest)).filter("_rn = 1").drop("_rn")
    records = F.from_json("body", T.ArrayType(TRIP_RECORD))
    not_array = records.isNull() | ~F.col("body").rlike(r"^\s*\[")
    ok = ok.withColumn("records", F.when(not_array, F.raise_error(
        F.concat(F.lit("page body is not a JSON array: crawl "), F.col("crawl_id").cast("string"),
                 F.lit(" page "), F.col("page").cast("string")))).otherwise(records))
    present = ok.select("crawl_id", "page")
    successors = present.select("crawl_id", (F.col("page") + 1).alias("page"))
    gaps = (successors.join(present, ["crawl_id", "page"], "left_anti")
            .unionByName(present.groupBy("crawl_id").agg(F.lit(1).alias("page"))
                         .join(present, ["crawl_id", "page"], "left_anti")))
    empties = ok.filter(F.size("records") == 0).select("crawl_id", "page")
    stops = (gaps.unionByName(empties).groupBy("crawl_id").agg(F.min("page").alias("_stop")))
    return (ok.join(bounded_broadcast(stops), "crawl_id", "left")
            .filter(F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
            .select("crawl_id", "page", "records"))


def feed_records(pages: DataFrame) -> DataFrame:
    """One row per record of the taken pages, repeats across pages kept."""
    exploded = taken_pages(pages).select(
        "crawl_id", "page", F.posexplode("records").alias("record_index", "r"))
    return exploded.select(
        "crawl_id", "page", "record_index", F.col("r.vendor_name").alias("vendor_name"),
        F.try_to_timestamp("r.trip_pickup_datetime", F.lit(FEED_TIME)).cast("timestamp_ntz")
        .alias("trip_pickup_datetime"),
        F.try_to_timestamp("r.trip_dropoff_datetime", F.lit(FEED_TIME)).cast("timestamp_ntz")
        .alias("trip_dropoff_datetime"),
        *[F.col(f"r.{f.name}").alias(f.name) for f in TRIP_RECORD.fields[3:]])


def write_dataset(df: DataFrame, table: str, refresh: bool = False) -> DataFrame:
    """Store a loaded table: append by default, replace on refresh."""
    df.write.mode("overwrite" if refresh else "append").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def load_taxi_api_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    db = create_database(spark, "taxi_feed")
    records = feed_records(read_table(spark, data_dir, "api_pages"))
    return write_dataset(records, f"{db}.rides")


def crawl_trip_feed(spark: SparkSession, fetch: Fetch, crawl_ids: list[int], table: str, **options) -> DataFrame:
    """Request every crawl from a live feed and append the records of the complete ones to ``table``.

    Records are stored in one write after all requests, and only those of
    crawls without a gap, so a broken crawl stores nothing and doesn't stop the
    others.  Returns ``crawl_id, complete, pages, records``.  ``options`` are
    those of ``fetch_crawls``.
    """
    log = fetch_crawls(spark, fetch, crawl_ids, new_work_dir(spark, "crawl") + "/pages", **options)
    ends = crawl_ends(log).withColumn("complete", is_complete()).checkpoint()
    wanted = log.join(bounded_broadcast(ends.filter("complete")), "crawl_id").filter(F.col("page") <= F.col("end_page"))
    records = feed_records(wanted.select(log.columns)).checkpoint()
    write_dataset(records, table)
    stored = records.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("records"))
    return ends.join(stored, "crawl_id", "left").select(
        "crawl_id", "complete", F.when(F.col("complete"), F.col("end_page") - 1).otherwise(0).cast("long").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def payment_share(records: DataFrame) -> DataFrame:
    """Trips and share per non-empty payment method, most used first."""
    kept = records.filter(F.col("payment_type").isNotNull() & (F.col("payment_type") != ""))
    counts = kept.groupBy(F.col("payment_type").alias("method")).agg(F.count(F.lit(1)).alias("trips"))
    shares = share_of_total(counts, "trips")
    return (shares.withColumn("share_pct", F.bround(F.col("share") * 100, 2))
            .orderBy(*order_cols([("trips", "desc"), ("method", "asc")])))


def payment_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return payment_share(feed_records(read_table(spark, data_dir, "api_pages")))


def dataset_span_and_tips(records: DataFrame) -> DataFrame:
    return records.agg(F.to_date(F.min("trip_dropoff_datetime")).alias("first_dropoff_date"),
                       F.to_date(F.max("trip_dropoff_datetime")).alias("last_dropoff_date"),
                       F.sum("tip_amt").alias("total_tips"))


def dataset_span_and_tips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return dataset_span_and_tips(feed_records(read_table(spark, data_dir, "api_pages")))


# ------------------------------------------------------------ book search

PAGE_SIZE = 100


def book_works(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per listed work of the pages each crawl takes: pages 1 to
    ceil(num_found / page_size), ``num_found`` read from page 1."""
    first = (pages.filter(F.col("page") == 1)
             .groupBy("crawl_id").agg(F.max(F.ceil(F.col("num_found") / F.lit(page_size))).alias("_last")))
    taken = (pages.join(bounded_broadcast(first), "crawl_id")
             .filter((F.col("page") >= 1) & (F.col("page") <= F.col("_last")))
             .dropDuplicates(["crawl_id", "page"]))
    return taken.select("crawl_id", "query", "page",
                        F.posexplode("docs").alias("position", "work"))


def load_book_search(spark: SparkSession, pages: DataFrame, database: str,
                     refresh: bool = True) -> dict[str, DataFrame]:
    """Write the works table and one child table per list field."""
    tables = normalize_nested(book_works(pages), ["crawl_id", "page", "position"], "work", "works")
    return {name: write_dataset(df, f"{database}.{name}", refresh) for name, df in tables.items()}


def load_book_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    db = create_database(spark, "book_search")
    tables = load_book_search(spark, read_table(spark, data_dir, "book_pages"), db)
    return tables["works__author_name"].select("crawl_id", "page", "position", "list_idx", "value")


def top_authors(authors: DataFrame, k: int = 10) -> DataFrame:
    """Authors by number of distinct listing works, then by name."""
    counts = authors.groupBy(F.col("value").alias("author")).agg(
        F.count_distinct("crawl_id", "page", "position").alias("book_count"))
    return top_k(counts, [("book_count", "desc"), ("author", "asc")], k)


def top_authors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_authors(load_book_search_query(spark, data_dir))


# -------------------------------------------------------------- products

def project_with_default(df: DataFrame, json_col: str, fields: dict[str, str],
                         default: str = "N/A") -> DataFrame:
    """Keep a run-time list of JSON fields.

    A text field whose key is absent gets ``default``; an explicit JSON null
    stays NULL; other types are NULL when absent or null.
    """
    keys = F.json_object_keys(F.col(json_col))
    cols = []
    for name, dtype in fields.items():
        value = F.get_json_object(F.col(json_col), f"$.{name}")
        if dtype == "string":
            cols.append(F.when(F.array_contains(keys, name), value).otherwise(F.lit(default)).alias(name))
        else:
            cols.append(value.try_cast(dtype).alias(name))
    return df.select(*[c for c in df.columns if c != json_col], *cols)


PRODUCT_FIELDS = {"brand": "string", "price": "double"}


def product_columns_with_default_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept product fields, written as JSON records and read back."""
    kept = project_with_default(read_table(spark, data_dir, "product_docs"), "body", PRODUCT_FIELDS)
    path = new_work_dir(spark, "products") + "/products_json"
    kept.write.mode("overwrite").json(path)
    return spark.read.schema(kept.schema).json(path)


def avg_price_by_brand(products: DataFrame) -> DataFrame:
    return (products.groupBy("brand").agg(F.round(F.avg("price"), 2).alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_last()))


def avg_price_by_brand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = project_with_default(read_table(spark, data_dir, "product_docs"), "body", PRODUCT_FIELDS)
    return avg_price_by_brand(kept)
