"""Data-quality reports over the raw trips and the warehouse models.

``warehouse_data_tests`` runs the warehouse's declared tests; the other
reports list the raw or modelled rows that those tests, or the staging
filters, act on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.quality import (
    DataTest, check_contract, check_freshness, failure_counts,
)
from tripwright.operators.relational import bounded_broadcast, union_tagged
from tripwright.plans import warehouse as W
from tripwright.schemas import FACT_TRIPS
from tripwright.session import shared_dir, use_utc
from tripwright.sources.tables import read_table

SERVICE_TYPES = ["Green", "Yellow"]


def declared_tests(models: dict[str, DataFrame]) -> list[tuple[str, DataFrame, list[DataTest]]]:
    """The warehouse's 33 declared tests, grouped by model."""
    zones = models["dim_zones"]

    def nn(*cols: str) -> list[DataTest]:
        return [DataTest("not_null", c) for c in cols]

    return [
        ("stage_green_trips", models["stage_green_trips"], nn("vendor_id", "pickup_datetime")),
        ("stage_yellow_trips", models["stage_yellow_trips"], nn("vendor_id", "pickup_datetime")),
        ("trips_clean", models["trips_clean"], [
            DataTest("unique", "trip_id"),
            *nn("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"),
            DataTest("accepted_values", "service_type", SERVICE_TYPES)]),
        ("dim_zones", zones, [DataTest("unique", "location_id"), *nn("location_id")]),
        ("dim_vendors", models["dim_vendors"], [DataTest("unique", "vendor_id"), *nn("vendor_id")]),
        ("fact_trips", models["fact_trips"], [
            DataTest("unique", "trip_id"),
            *nn("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"),
            DataTest("accepted_values", "service_type", SERVICE_TYPES),
            DataTest("relationships", "pickup_location_id", parent=zones, parent_field="location_id"),
            DataTest("relationships", "dropoff_location_id", parent=zones, parent_field="location_id")]),
        ("monthly_zone_revenue", models["monthly_zone_revenue"], [
            DataTest("unique_combination", "pickup_zone,revenue_month,service_type"),
            *nn("pickup_zone", "revenue_month", "service_type", "revenue_monthly_total_amount",
                "total_monthly_trips"),
            DataTest("accepted_values", "service_type", SERVICE_TYPES)]),
        ("zones", models["zones"], [DataTest("unique", "locationid"), *nn("locationid")]),
    ]


def run_data_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Failure count of every declared test, one row per (model, test, column)."""
    out = None
    for model, df, tests in declared_tests(models):
        part = failure_counts(model, df, tests)
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_models(spark: SparkSession, data_dir: str, materialize: bool = True) -> dict[str, DataFrame]:
    """All warehouse models of a data folder.

    With ``materialize`` the cleaned trips are checkpointed to the shared
    checkpoint folder, so the fact, the mart and the tests reuse one
    deduplication instead of repeating it.
    """
    wh = W.TripWarehouse(spark, data_dir)
    clean = wh.clean()
    if materialize:
        shared_dir(spark)
        clean = clean.checkpoint(eager=True)
    fact = W.fact_trips(clean, wh.zones())
    return {
        "zones": wh.zones(),
        "stage_green_trips": wh.stg_green(),
        "stage_yellow_trips": wh.stg_yellow(),
        "trips_clean": clean,
        "dim_zones": W.dim_zones(wh.zones()),
        "dim_payment": W.dim_payment(wh.payment_types()),
        "dim_vendors": W.dim_vendors(fact),
        "fact_trips": fact,
        "monthly_zone_revenue": W.monthly_zone_revenue(fact),
    }


def warehouse_data_tests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_data_tests(warehouse_models(spark, data_dir))


def source_freshness(sources: dict[str, tuple[DataFrame, str]], now,
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    out = None
    for name, (df, ts) in sources.items():
        part = check_freshness(df.select(ts), ts, now, warn_hours, error_hours, source=name)
        out = part if out is None else out.unionByName(part)
    return out


def source_freshness_query(spark: SparkSession, data_dir: str, now="2021-01-01 00:00:00") -> DataFrame:
    use_utc(spark)

    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return source_freshness({
        "green_tripdata": (t("green_trips"), "lpep_pickup_datetime"),
        "yellow_tripdata": (t("yellow_trips"), "tpep_pickup_datetime"),
        "fhv_tripdata": (t("fhv_trips"), "pickup_datetime"),
    }, now)


def fact_schema_contract_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract check of the cleaned trips as if about to be written as the fact."""
    clean = W.TripWarehouse(spark, data_dir).clean()
    return check_contract(spark, clean, FACT_TRIPS)


def _raw_pair(spark: SparkSession, data_dir: str, columns: dict[str, dict[str, str]]) -> DataFrame:
    """Green and yellow raw rows with service-specific columns renamed alike."""
    frames = {}
    for service, mapping in columns.items():
        raw = read_table(spark, data_dir, f"{service}_trips")
        frames[service] = raw.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])
    return union_tagged(frames, "service_type")


def null_vendor_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    cols = {s: {"VendorID": "VendorID", "source_file": "source_file",
                "pickup_datetime": f"{p}_pickup_datetime", "PULocationID": "PULocationID",
                "total_amount": "total_amount"}
            for s, p in (("green", "lpep"), ("yellow", "tpep"))}
    rows = _raw_pair(spark, data_dir, cols).filter(F.col("VendorID").isNull())
    return rows.select("service_type", "source_file", "pickup_datetime", "PULocationID", "total_amount")


def repeated_trip_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    unioned = W.TripWarehouse(spark, data_dir).unioned()
    keys = ["service_type", "vendor_id", "pickup_datetime", "pickup_location_id"]
    return (unioned.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def unknown_payment_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    cols = {s: {"source_file": "source_file", "payment_type": "payment_type"}
            for s in ("green", "yellow")}
    rows = _raw_pair(spark, data_dir, cols).filter(F.col("payment_type").isNotNull())
    codes = bounded_broadcast(read_table(spark, data_dir, "payment_types")
                              .select(F.col("payment_type").alias("_code")).distinct())
    return (rows.join(codes, F.col("payment_type") == F.col("_code"), "left_anti")
            .select("service_type", "source_file", "payment_type"))


def orphan_zone_trips(fact: DataFrame, zones: DataFrame) -> DataFrame:
    ends = fact.select("trip_id", F.expr(
        "stack(2, 'pickup', pickup_location_id, 'dropoff', dropoff_location_id) "
        "as (trip_end, location_id)"))
    ids = bounded_broadcast(zones.select(F.col("locationid").alias("_zone")).distinct())
    return (ends.filter(F.col("location_id").isNotNull())
            .join(ids, F.col("location_id") == F.col("_zone"), "left_anti"))


def orphan_zone_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = W.TripWarehouse(spark, data_dir)
    return orphan_zone_trips(wh.fact(), wh.zones())
