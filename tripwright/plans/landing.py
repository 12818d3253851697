"""Loading jobs: monthly landings with row hashes, backfills, format
conversion, raw-table builds, lookups, external and partitioned tables.

A *monthly file* is the set of raw rows whose ``source_file`` names it
(``{service}_tripdata_{yyyy}-{MM}.csv``).  Reading a file is a filter on
``source_file``, which the Parquet scan evaluates with row-group statistics;
on raw CSV drops the same jobs take ``sources.files.scan_csv_typed``.

Landed tables are partitioned by ``filename`` so that counts per file or per
year's files read only the matching partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions import month_of_file, row_hash_bytes, row_hash_hex
from tripwright.operators.merge import create_database, create_table, merge_insert_only
from tripwright.operators.quality import check_not_null, check_unique
from tripwright.operators.relational import bounded_broadcast
from tripwright.schemas import FHV_RAW, GREEN_RAW, PAYMENT_TYPES, YELLOW_RAW, ZONES
from tripwright.session import new_work_dir, path_exists, shared_dir, use_utc
from tripwright.sources.tables import read_table, table_path

RAW = {"yellow": YELLOW_RAW, "green": GREEN_RAW, "fhv": FHV_RAW}
PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime", "fhv": "dropOff_datetime"}

# What the loading jobs and reports use these columns for; kept on landed tables.
LANDED_COMMENTS = {
    "unique_row_id": "Content hash; a later load skips rows whose hash is stored",
    "filename": "Partition column: the month's file, without its folder",
    "VendorID": "First part of the natural trip key; staging drops rows without it",
    "PULocationID": "Zone id as text; joins the zone lookup after staging casts it",
    "payment_type": "Code of the payment lookup; missing codes become 0",
    "total_amount": "Summed by the monthly revenue mart; negative for refunds",
}


# Hash buckets of landed tables on ``unique_row_id``.  0 leaves them out, and the number of
# write tasks follows the data; a fixed number fixes the tasks too.
LANDED_BUCKETS = 0


def file_name(service: str, month: str) -> str:
    """Name of the monthly file of ``service`` for ``yyyy-MM``."""
    return f"{service}_tripdata_{month}.csv"


def months(first: str, last: str) -> list[str]:
    """``yyyy-MM`` labels from ``first`` to ``last`` inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_month_files(raw: DataFrame, service: str, month_list: list[str]) -> DataFrame:
    """The raw rows of the listed monthly files, with the declared raw schema."""
    names = [file_name(service, m) for m in month_list]
    schema = RAW[service]
    rows = raw.filter(F.col("source_file").isin(names))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                       "source_file")


def hash_columns(service: str, binary: bool = False) -> list[str]:
    cols = ["VendorID", PICKUP[service], DROPOFF[service], "PULocationID", "DOLocationID"]
    return cols if binary else cols + ["fare_amount", "trip_distance"]


def tag_rows(rows: DataFrame, service: str, binary: bool = False) -> DataFrame:
    """Prefix ``unique_row_id`` (row hash) and ``filename`` to the raw columns."""
    schema = RAW[service]
    if binary:
        key = row_hash_bytes(hash_columns(service, True), rows.schema)
    else:
        key = row_hash_hex(hash_columns(service), rows.schema)
    return rows.select(key.alias("unique_row_id"), F.col("source_file").alias("filename"),
                       *[f.name for f in schema.fields])


def landed_schema(service: str, binary: bool = False) -> T.StructType:
    key_type = T.BinaryType() if binary else T.StringType()
    fields = [T.StructField("unique_row_id", key_type), T.StructField("filename", T.StringType())]
    for f in RAW[service].fields:
        dtype = T.DecimalType(38, 9) if (binary and isinstance(f.dataType, T.DoubleType)) else f.dataType
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


def create_landed_table(spark: SparkSession, table: str, service: str, binary: bool = False,
                        buckets: int = 0) -> None:
    """Create the landed table if absent, partitioned by file.  With
    ``buckets`` the rows are also bucketed by ``unique_row_id``, so that the
    merge of a batch too large to broadcast shuffles only the batch."""
    create_table(spark, table, landed_schema(service, binary), partition_by=["filename"],
                 comments=LANDED_COMMENTS, bucket_by="unique_row_id" if buckets else None,
                 buckets=buckets)


def land_month(spark: SparkSession, raw: DataFrame, service: str, month: str, table: str,
               buckets: int = 0) -> None:
    """Load one monthly file: tag rows and insert those whose hash is new."""
    create_landed_table(spark, table, service, buckets=buckets)
    tagged = tag_rows(read_month_files(raw, service, [month]), service)
    merge_insert_only(spark, tagged, table, "unique_row_id")


def first_holders(tagged: DataFrame) -> DataFrame:
    """Rows of the earliest file holding each ``unique_row_id``.

    File names sort by month, so the earliest file is the smallest name.
    Nearly all ids occur in one file only.  Those that may not are found by
    shuffling two numbers per row; for these the earliest file is worked out,
    and the rows that later files repeat are left out.  Whole rows are shuffled
    only where the repeats are too many to broadcast.  Repeats inside the
    earliest file all stay.
    """
    shared_dir(tagged.sparkSession)
    code, file_code = F.xxhash64("unique_row_id").alias("code"), F.xxhash64("filename")
    several = tagged.groupBy(code).agg(F.min(file_code).alias("low"), F.max(file_code).alias("high")) \
        .filter("low != high").select("code").checkpoint()
    holders = tagged.select(code, "unique_row_id", "filename").join(bounded_broadcast(several), "code", "left_semi") \
        .select("unique_row_id", "filename").distinct().checkpoint()
    firsts = holders.groupBy("unique_row_id").agg(F.min("filename").alias("first"))
    later = holders.join(firsts, "unique_row_id").filter("filename != first").select("unique_row_id", "filename").checkpoint()
    return tagged.join(bounded_broadcast(later), ["unique_row_id", "filename"], "left_anti")


def backfill_months(spark: SparkSession, raw: DataFrame, service: str, first: str, last: str,
                    table: str, buckets: int = 0) -> None:
    """Land every monthly file from ``first`` to ``last`` in one job.

    Equivalent to landing the months one by one in order: within the range
    the earliest file holding an id wins, and ids already in the target are
    skipped by the insert-only merge, so reruns add nothing.
    """
    create_landed_table(spark, table, service, buckets=buckets)
    tagged = tag_rows(read_month_files(raw, service, months(first, last)), service)
    merge_insert_only(spark, first_holders(tagged), table, "unique_row_id")


def read_landed(spark: SparkSession, table: str, service: str, binary: bool = False) -> DataFrame:
    return spark.table(table).select(*[f.name for f in landed_schema(service, binary).fields])


def _service_months(raw: DataFrame) -> list[str]:
    return sorted(r[0] for r in raw.select(month_of_file("source_file")).distinct().collect())


# ------------------------------------------------------------------ queries

def land_month_query(spark: SparkSession, data_dir: str, service: str, month: str | None = None,
                     buckets: int = LANDED_BUCKETS) -> DataFrame:
    """Landed table after loading ``month`` (default: the last month), every
    earlier month having been loaded before it."""
    use_utc(spark)
    raw = read_table(spark, data_dir, f"{service}_trips")
    all_months = _service_months(raw)
    month = month or all_months[-1]
    db = create_database(spark, f"landing_{service}")
    table = f"{db}.{service}_tripdata"
    earlier = [m for m in all_months if m < month]
    if earlier:
        backfill_months(spark, raw, service, earlier[0], earlier[-1], table, buckets)
    land_month(spark, raw, service, month, table, buckets)
    return read_landed(spark, table, service)


def land_yellow_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_month_query(spark, data_dir, "yellow")


def land_green_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_month_query(spark, data_dir, "green")


def backfill_query(spark: SparkSession, data_dir: str, service: str = "yellow",
                   first: str = "2019-01", last: str = "2020-12",
                   buckets: int = LANDED_BUCKETS) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, data_dir, f"{service}_trips")
    db = create_database(spark, f"backfill_{service}")
    table = f"{db}.{service}_tripdata"
    backfill_months(spark, raw, service, first, last, table, buckets)
    return read_landed(spark, table, service)


def backfill_yellow_months_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_query(spark, data_dir, "yellow")


def rows_by_source_file(landed: DataFrame, pattern: str) -> DataFrame:
    """Landed rows whose file name matches a ``LIKE`` pattern (case-sensitive)."""
    return landed.filter(F.col("filename").like(pattern)).agg(F.count(F.lit(1)).alias("rows"))


def rows_by_source_file_query(spark: SparkSession, data_dir: str, service: str = "yellow",
                              pattern: str = "yellow_tripdata_2020%") -> DataFrame:
    return rows_by_source_file(backfill_query(spark, data_dir, service), pattern)


# ------------------------------------------------------- binary-key variant

def land_month_binary_key(spark: SparkSession, raw_path: str, month: str, table: str,
                          db: str) -> None:
    """Cloud-style monthly load: an external table over the files in place, a
    monthly table with a binary five-column hash and decimal amounts
    (replaced on rerun), then an insert-only merge into the landed table."""
    service = "yellow"
    ext = f"{db}.yellow_external"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ext} USING parquet LOCATION '{raw_path}'")
    rows = read_month_files(spark.table(ext), service, [month])
    tagged = tag_rows(rows, service, binary=True)
    schema = landed_schema(service, binary=True)
    monthly = f"{db}.yellow_tripdata_{month.replace('-', '_')}_ext"
    (tagged.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
     .write.mode("overwrite").format("parquet").saveAsTable(monthly))
    create_landed_table(spark, table, service, binary=True)
    merge_insert_only(spark, spark.table(monthly), table, "unique_row_id")


def land_yellow_month_binary_key_query(spark: SparkSession, data_dir: str,
                                       month: str | None = None) -> DataFrame:
    use_utc(spark)
    raw_path = table_path(data_dir, "yellow_trips")
    all_months = _service_months(spark.read.parquet(raw_path))
    month = month or all_months[-1]
    db = create_database(spark, "landing_cloud")
    table = f"{db}.yellow_tripdata"
    earlier = [x for x in all_months if x < month]
    if earlier:
        create_landed_table(spark, table, "yellow", binary=True)
        rows = read_month_files(spark.read.parquet(raw_path), "yellow", earlier)
        schema = landed_schema("yellow", binary=True)
        tagged = first_holders(tag_rows(rows, "yellow", binary=True))
        merge_insert_only(spark, tagged.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]),
                          table, "unique_row_id")
    land_month_binary_key(spark, raw_path, month, table, db)
    return read_landed(spark, table, "yellow", binary=True)


# ------------------------------------------------------------ conversions

def convert_to_parquet(spark: SparkSession, raw: DataFrame, service: str, dataset: str) -> DataFrame:
    """Write the raw files as Parquet partitioned by ``period``, converting
    only periods the dataset does not hold yet.  Returns the dataset."""
    periods = [r[0] for r in raw.select(month_of_file("source_file").alias("p")).distinct().collect()]
    present = set()
    if path_exists(spark, dataset):
        present = {r[0] for r in spark.read.parquet(dataset).select("period").distinct().collect()}
    missing = sorted(set(periods) - present)
    if missing:
        # Each input split writes its own files into the periods it holds, so
        # a large month is written by many tasks rather than one.
        rows = read_month_files(raw, service, missing).withColumn("period", month_of_file("source_file"))
        rows.drop("source_file").write.mode("append").partitionBy("period").parquet(dataset)
    return spark.read.parquet(dataset)


def convert_fhv_year_to_parquet_query(spark: SparkSession, data_dir: str,
                                      already: tuple[str, ...] = ("2019-01", "2019-02", "2019-03")) -> DataFrame:
    """Convert the for-hire files; the periods in ``already`` were converted by
    an earlier run and are left untouched."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "fhv_trips")
    dataset = new_work_dir(spark, "fhv_parquet") + "/fhv_tripdata"
    if already:
        earlier = raw.filter(month_of_file("source_file").isin(list(already)))
        convert_to_parquet(spark, earlier, "fhv", dataset)
    out = convert_to_parquet(spark, raw, "fhv", dataset)
    return out.select(*[f.name for f in FHV_RAW.fields], F.col("period").cast("string"))


def build_raw_tables(spark: SparkSession, raw: DataFrame, service: str, table: str) -> DataFrame:
    """Create the raw table from the first month, append the later months cast
    to that schema, and report rows per file with running totals."""
    all_months = _service_months(raw)
    rows = read_month_files(raw, service, all_months).withColumn("period", month_of_file("source_file"))
    first = rows.filter(F.col("period") == all_months[0]).drop("source_file")
    first.write.mode("overwrite").partitionBy("period").saveAsTable(table)
    schema = spark.table(table).schema
    later = rows.filter(F.col("period") != all_months[0]).drop("source_file")
    later.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
        .write.insertInto(table)
    counts = spark.table(table).groupBy("period").agg(F.count(F.lit(1)).alias("file_rows"))
    # Running totals over one row per monthly file: a handful of rows, so a
    # window without partitioning is fine here.
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("running_rows", F.sum("file_rows").over(w))
            .select(F.lit(service).alias("service_type"), "period", "file_rows",
                    F.col("running_rows").cast("bigint")))


def load_trip_years_with_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    db = create_database(spark, "raw_trips")
    out = None
    for service in ("green", "yellow"):
        raw = read_table(spark, data_dir, f"{service}_trips")
        part = build_raw_tables(spark, raw, service, f"{db}.{service}_tripdata")
        out = part if out is None else out.unionByName(part)
    return out


def load_lookup_seeds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed zone and payment tables; fail when a zone id is NULL or repeated."""
    db = create_database(spark, "seeds")
    zones = read_table(spark, data_dir, "zones")
    zones.select(*[F.col(f.name).cast(f.dataType) for f in ZONES.fields]) \
        .write.mode("overwrite").saveAsTable(f"{db}.taxi_zone_lookup")
    read_table(spark, data_dir, "payment_types") \
        .select(*[F.col(f.name).cast(f.dataType) for f in PAYMENT_TYPES.fields]) \
        .write.mode("overwrite").saveAsTable(f"{db}.payment_type_lookup")
    stored = spark.table(f"{db}.taxi_zone_lookup")
    nulls = check_not_null(stored, "locationid").count()
    repeats = check_unique(stored, "locationid").count()
    if nulls or repeats:
        raise ValueError(f"zone lookup failed its tests: {nulls} NULL ids, {repeats} repeated ids")
    return stored


def external_and_native_tables_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """External table over the yellow files in place, a native copy, and both
    tables' row counts and distinct pickup zones."""
    db = create_database(spark, "yellow_tables")
    spark.sql(f"CREATE TABLE {db}.yellow_external USING parquet "
              f"LOCATION '{table_path(data_dir, 'yellow_trips')}'")
    spark.sql(f"CREATE TABLE {db}.yellow_native USING parquet AS SELECT * FROM {db}.yellow_external")

    def stats(kind: str, name: str) -> DataFrame:
        return spark.table(name).agg(
            F.lit(kind).alias("table_kind"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct("PULocationID").alias("distinct_pickup_locations"))

    return stats("external", f"{db}.yellow_external").unionByName(stats("native", f"{db}.yellow_native"))


def write_partitioned_clustered(df: DataFrame, path: str, ts: str, date_col: str,
                                cluster: list[str], target_rows_per_file: int = 2_000_000) -> None:
    """Write partitioned by the date of ``ts`` and sorted by ``cluster`` inside.

    A range repartition on (date, cluster, row hash) spreads a large day --
    even a single hot (day, vendor) pair -- over several tasks instead of
    one; the row hash is deterministic, so a retried task gets the same
    rows.  Each task writes files already sorted by the cluster columns, so
    row-group statistics prune vendor filters.
    """
    with_date = df.withColumn(date_col, F.to_date(ts))
    salt = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_spread")
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (with_date.select("*", salt).repartitionByRange(n, date_col, *cluster, "_spread")
     .drop("_spread")
     .sortWithinPartitions(date_col, *cluster)
     .write.mode("overwrite").option("maxRecordsPerFile", target_rows_per_file)
     .partitionBy(date_col).parquet(path))


def partition_trips_by_dropoff_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    path = new_work_dir(spark, "yellow_by_dropoff") + "/yellow_tripdata_partitioned"
    yellow = read_table(spark, data_dir, "yellow_trips")
    write_partitioned_clustered(yellow, path, "tpep_dropoff_datetime", "dropoff_date", ["VendorID"])
    stored = spark.read.parquet(path)
    return stored.select(*[f.name for f in YELLOW_RAW.fields], "source_file", "dropoff_date")


def vendors_in_range_partitioned(stored: DataFrame, start, end) -> DataFrame:
    """Distinct vendors over a dropoff-date range of the partitioned table;
    the filter on the partition column prunes whole folders."""
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    return stored.filter(F.col("dropoff_date").between(F.lit(s), F.lit(e))).select("VendorID").distinct()


def repartition_trips_parquet_query(spark: SparkSession, data_dir: str, month: str = "2019-03",
                                    files: int = 4) -> DataFrame:
    """Rewrite one yellow month as exactly ``files`` Parquet files and read it back."""
    use_utc(spark)
    rows = read_month_files(read_table(spark, data_dir, "yellow_trips"), "yellow", [month])
    path = new_work_dir(spark, "yellow_month") + f"/yellow_{month}"
    rows.drop("source_file").repartition(files).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*[f.name for f in YELLOW_RAW.fields])
