"""Full warehouse build: every model written as a table, then the data tests.

Each model is written to a catalog table and the next model reads the stored
table, so every stage starts from materialised data (no lineage spanning the
whole build) and a lost executor only repeats the current stage.  Failed data
tests are recorded with their counts and do not stop the build; the fact is
checked against its declared contract before it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.merge import create_database, open_files, small_tasks
from tripwright.operators.quality import enforce_contract
from tripwright.plans import warehouse as W
from tripwright.plans.checks import run_data_tests
from tripwright.plans.fact_loads import PARTITION, with_partition
from tripwright.schemas import FACT_TRIPS, PAYMENT_TYPES, ZONES
from tripwright.session import use_utc
from tripwright.sources.tables import read_table


def _save(df: DataFrame, table: str) -> DataFrame:
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def build_warehouse(spark: SparkSession, data_dir: str, database: str | None = None,
                    target: str = "prod") -> dict[str, DataFrame]:
    """Build every model into ``database`` (created when not given) and return
    the stored tables, including ``data_test_results``."""
    use_utc(spark)
    db = database or create_database(spark, "trip_warehouse")
    zones = _save(read_table(spark, data_dir, "zones")
                  .select(*[F.col(f.name).cast(f.dataType) for f in ZONES.fields]),
                  f"{db}.taxi_zone_lookup")
    payments = _save(read_table(spark, data_dir, "payment_types")
                     .select(*[F.col(f.name).cast(f.dataType) for f in PAYMENT_TYPES.fields]),
                     f"{db}.payment_type_lookup")
    green = _save(W.stage_green(read_table(spark, data_dir, "green_trips"), target),
                  f"{db}.stg_green_tripdata")
    yellow = _save(W.stage_yellow(read_table(spark, data_dir, "yellow_trips"), target),
                   f"{db}.stg_yellow_tripdata")
    with small_tasks(spark):  # whole trips are sorted to find those with the same key
        unioned = _save(W.trips_unioned(green, yellow), f"{db}.int_trips_unioned")
        clean = _save(W.trips_clean(unioned, payments), f"{db}.int_trips")
    dim_zones = _save(W.dim_zones(zones), f"{db}.dim_zones")
    dim_payment = _save(W.dim_payment(payments), f"{db}.dim_payment")
    fact = enforce_contract(spark, W.fact_trips(clean, zones), FACT_TRIPS)
    # Partitioned by pickup month so date-bounded reads of the fact prune folders.
    with open_files(spark):
        with_partition(fact).write.mode("overwrite").format("parquet") \
            .partitionBy(PARTITION).saveAsTable(f"{db}.fct_trips")
    fact = spark.table(f"{db}.fct_trips").select(*W.FACT)
    dim_vendors = _save(W.dim_vendors(fact), f"{db}.dim_vendors")
    mart = _save(W.monthly_zone_revenue(fact), f"{db}.fct_monthly_zone_revenue")
    models = {
        "zones": zones, "payment_types": payments, "stage_green_trips": green,
        "stage_yellow_trips": yellow, "trips_unioned": unioned, "trips_clean": clean,
        "dim_zones": dim_zones, "dim_payment": dim_payment, "dim_vendors": dim_vendors,
        "fact_trips": fact, "monthly_zone_revenue": mart,
    }
    models["data_test_results"] = _save(run_data_tests(models), f"{db}.data_test_results")
    return models


def build_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole warehouse and return the stored revenue mart."""
    return build_warehouse(spark, data_dir)["monthly_zone_revenue"]
