"""The monthly production run: land a month's files and bring the warehouse up to date.

Trips are stored by pickup month.  A trip's natural key contains its pickup
time, so a new trip can only replace trips of its own month: the run works out
which months the new rows fall into, rebuilds those in every model and leaves
all other partitions as they are.  The result equals a full build.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.merge import create_database, create_table, in_partitions, insert_into, small_tasks, values_of
from tripwright.plans import warehouse as W
from tripwright.plans.checks import run_data_tests
from tripwright.plans.fact_loads import PARTITION, with_partition
from tripwright.plans.landing import backfill_months, file_name, land_month, months
from tripwright.session import use_utc
from tripwright.sources.tables import raw_trips, read_table

STAGE = {"green": W.stage_green, "yellow": W.stage_yellow}


def _replace_partitions(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str]) -> DataFrame:
    """Write the partitions that ``df`` falls into, keep all others, and return the whole table."""
    create_table(spark, table, df.schema, partition_by=partition_by)
    insert_into(spark, df, table, overwrite=True)
    return spark.table(table)


def refresh_warehouse(spark: SparkSession, db: str, landed: Mapping[str, str], new_files: list[str],
                      zones: DataFrame, payment_types: DataFrame) -> dict[str, DataFrame]:
    """Bring every model in ``db`` up to date with the landed rows of ``new_files``.

    ``landed`` names the landed table of each service.  Running the same files
    again writes the same rows.  Failed data tests are stored with their counts
    and don't stop the run.
    """
    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.{name}")
        return spark.table(f"{db}.{name}")

    zones, payment_types = save(zones, "taxi_zone_lookup"), save(payment_types, "payment_type_lookup")
    staged, touched = {}, set()
    for service, table in landed.items():
        new = with_partition(STAGE[service](spark.table(table).filter(F.col("filename").isin(new_files)), keep=("filename",)))
        touched.update(values_of(new, PARTITION))
        with small_tasks(spark):
            staged[service] = _replace_partitions(spark, new, f"{db}.stg_{service}_tripdata", [PARTITION, "filename"])

    def of_touched(df: DataFrame) -> DataFrame:
        return df.filter(in_partitions(PARTITION, sorted(touched, key=str)))

    with small_tasks(spark):  # whole trips are sorted to find those with the same key
        clean = _replace_partitions(spark, with_partition(W.trips_clean(
            W.trips_unioned(of_touched(staged["green"]), of_touched(staged["yellow"])), payment_types)), f"{db}.int_trips", [PARTITION])
    fact = _replace_partitions(spark, with_partition(W.fact_trips(of_touched(clean), zones)), f"{db}.fct_trips", [PARTITION])
    mart = _replace_partitions(
        spark, W.monthly_zone_revenue(of_touched(fact)).withColumn(PARTITION, F.date_format("revenue_month", "yyyy-MM")),
        f"{db}.fct_monthly_zone_revenue", [PARTITION])
    models = {
        "zones": zones, "payment_types": payment_types,
        "stage_green_trips": staged["green"].drop("filename", PARTITION),
        "stage_yellow_trips": staged["yellow"].drop("filename", PARTITION),
        "trips_clean": clean.drop(PARTITION), "fact_trips": fact.drop(PARTITION),
        "dim_zones": save(W.dim_zones(zones), "dim_zones"),
        "dim_payment": save(W.dim_payment(payment_types), "dim_payment"),
        "dim_vendors": save(W.dim_vendors(fact), "dim_vendors"),
        "monthly_zone_revenue": mart.drop(PARTITION),
    }
    models["data_test_results"] = save(run_data_tests(models), "data_test_results")
    return models


def run_month(spark: SparkSession, raw: Mapping[str, DataFrame], month: str, db: str, landed: Mapping[str, str],
              zones: DataFrame, payment_types: DataFrame) -> dict[str, DataFrame]:
    """Land the files of ``month`` of every service in ``raw`` and refresh the warehouse with what is new."""
    for service, rows in raw.items():
        land_month(spark, rows, service, month, landed[service])
    return refresh_warehouse(spark, db, landed, [file_name(s, month) for s in raw], zones, payment_types)


def load_month_and_refresh_mart_query(spark: SparkSession, data_dir: str, month: str = "2020-01",
                                      first: str = "2019-01") -> DataFrame:
    """The revenue mart after the run of ``month``; the warehouse holds all earlier files before it."""
    use_utc(spark)
    db = create_database(spark, "monthly_run")
    raw = {s: raw_trips(spark, data_dir, s) for s in STAGE}
    lookups = [read_table(spark, data_dir, t) for t in ("zones", "payment_types")]
    landed = {s: f"{db}.{s}_tripdata" for s in STAGE}
    if earlier := months(first, month)[:-1]:
        for service, rows in raw.items():
            backfill_months(spark, rows, service, earlier[0], earlier[-1], landed[service])
        refresh_warehouse(spark, db, landed, [file_name(s, m) for s in STAGE for m in earlier], *lookups)
    return run_month(spark, raw, month, db, landed, *lookups)["monthly_zone_revenue"]
