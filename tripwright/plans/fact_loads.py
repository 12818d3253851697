"""Stored-fact maintenance: incremental loads, schema growth, full refresh and
interval replacement.

The stored fact is a Parquet catalog table partitioned by pickup month
(``pickup_month``, ``yyyy-MM``).  Incremental loads only add trips after the
stored high-water mark, so they rewrite the newest partitions only; interval
replacement rewrites the months the interval touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.merge import (
    append_new_columns, create_database, create_table, empty_partitions, in_partitions, insert_into,
    merge_incremental, replace_time_interval,
)
from tripwright.operators.quality import enforce_contract
from tripwright.plans.warehouse import FACT, TripWarehouse
from tripwright.schemas import FACT_TRIPS
from tripwright.session import new_work_dir, shared_dir

PARTITION = "pickup_month"


def with_partition(fact: DataFrame) -> DataFrame:
    return fact.withColumn(PARTITION, F.date_format("pickup_datetime", "yyyy-MM"))


def months_touched(start, end) -> list[str]:
    """``yyyy-MM`` partitions that ``[start, end)`` overlaps."""
    s = dt.datetime.fromisoformat(str(start))
    e = dt.datetime.fromisoformat(str(end))
    out, y, m = [], s.year, s.month
    while dt.datetime(y, m, 1) < e:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def create_fact_table(spark: SparkSession, table: str, schema: T.StructType = FACT_TRIPS) -> None:
    full = T.StructType(list(schema.fields) + [T.StructField(PARTITION, T.StringType())])
    create_table(spark, table, full, partition_by=[PARTITION])


def write_fact(spark: SparkSession, fact: DataFrame, table: str) -> None:
    """Create the fact table if absent and append ``fact`` (contract enforced)."""
    enforce_contract(spark, fact, FACT_TRIPS)
    create_fact_table(spark, table)
    insert_into(spark, with_partition(fact), table)


def load_incremental(spark: SparkSession, candidates: DataFrame, table: str) -> None:
    """Upsert by trip id the candidates picked up strictly after the stored mark."""
    merge_incremental(spark, with_partition(candidates), table, "trip_id", "pickup_datetime")


def read_fact(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*FACT)


def fact_trips_incremental_query(spark: SparkSession, data_dir: str, month: str = "2019-08") -> DataFrame:
    """First run over files up to ``month``, second run over all files."""
    db = create_database(spark, "fact_incremental")
    table = f"{db}.fct_trips"
    write_fact(spark, TripWarehouse(spark, data_dir, files_upto=month).fact(), table)
    load_incremental(spark, TripWarehouse(spark, data_dir).fact(), table)
    return read_fact(spark, table)


def fact_trips_add_columns_query(spark: SparkSession, data_dir: str, month: str = "2019-08",
                                 new_columns: tuple[str, ...] = ("trip_duration_minutes",
                                                                 "payment_type_description")) -> DataFrame:
    """The stored fact lacks ``new_columns``; the incremental step adds them."""
    db = create_database(spark, "fact_add_columns")
    table = f"{db}.fct_trips"
    old_schema = T.StructType([f for f in FACT_TRIPS.fields if f.name not in new_columns])
    create_fact_table(spark, table, old_schema)
    first = TripWarehouse(spark, data_dir, files_upto=month).fact().drop(*new_columns)
    insert_into(spark, with_partition(first), table)
    candidates = TripWarehouse(spark, data_dir).fact()
    append_new_columns(spark, table, candidates)
    load_incremental(spark, candidates, table)
    return read_fact(spark, table)


def full_refresh(spark: SparkSession, fact: DataFrame, table: str) -> None:
    """Drop the stored fact, whatever it held, and write ``fact`` afresh."""
    enforce_contract(spark, fact, FACT_TRIPS)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    write_fact(spark, fact, table)


def fact_trips_full_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    db = create_database(spark, "fact_full_refresh")
    table = f"{db}.fct_trips"
    # An earlier definition of the fact: other columns, other partitioning.
    legacy = TripWarehouse(spark, data_dir, files_upto="2019-06").clean() \
        .withColumn("legacy_flag", F.lit(True))
    legacy.write.mode("overwrite").saveAsTable(table)
    full_refresh(spark, TripWarehouse(spark, data_dir).fact(), table)
    return read_fact(spark, table)


def replace_trips_in_interval_query(spark: SparkSession, data_dir: str, month: str = "2019-12",
                                    start: str = "2019-12-15 00:00:00",
                                    end: str = "2020-01-15 00:00:00") -> DataFrame:
    """Stored fact from files up to ``month``; the interval is rebuilt from all files."""
    db = create_database(spark, "fact_interval")
    table = f"{db}.fct_trips"
    write_fact(spark, TripWarehouse(spark, data_dir, files_upto=month).fact(), table)
    fresh = with_partition(TripWarehouse(spark, data_dir).fact())
    replace_time_interval(spark, fresh, table, "pickup_datetime", start, end, months_touched)
    return read_fact(spark, table)


# A trip counts as corrected when one of these differs.
COMPARED = ["dropoff_datetime", "total_amount", "fare_amount", "trip_distance", "tip_amount"]


def _month_digests(fact: DataFrame) -> DataFrame:
    """Rows of each service and month, and a number that changes when any value of them does.

    NULLs don't enter a hash, so which columns are NULL is hashed as well.
    """
    row = F.xxhash64(*FACT, *[F.col(c).isNull() for c in FACT]).cast("decimal(38,0)")
    return fact.groupBy("service_type", PARTITION).agg(F.count(F.lit(1)).alias("trips"), F.sum(row).alias("digest"))


def repair_fact(spark: SparkSession, fresh: DataFrame, table: str) -> DataFrame:
    """Make the stored fact equal ``fresh``, and report what was wrong with it.

    Months whose digests agree are neither compared trip by trip nor written.
    Returns ``service_type, pickup_month, trips, added, corrected`` for every
    service and month of ``fresh``: trips that were missing, and trips stored
    with another value in one of ``COMPARED``.
    """
    shared_dir(spark)
    fresh, stored = with_partition(fresh), spark.table(table)
    alike = ["service_type", PARTITION]
    new, old = _month_digests(fresh), _month_digests(stored)
    same = F.lit(True)
    for c in alike:
        same = same & new[c].eqNullSafe(old[c])
    months = new.join(old, same, "full_outer").select(
        *[F.coalesce(new[c], old[c]).alias(c) for c in alike], new["trips"], new["digest"].eqNullSafe(old["digest"]).alias("equal")) \
        .checkpoint()
    differing = sorted({r[PARTITION] for r in months.filter(~F.col("equal")).collect()}, key=str)
    inside = in_partitions(PARTITION, differing)

    now = fresh.filter(inside).select("trip_id", *alike, F.struct(*COMPARED).alias("now"))
    before = stored.filter(inside).select("trip_id", F.struct(*COMPARED).alias("before"))
    changes = now.join(before, "trip_id", "left").groupBy(*alike).agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).alias("corrected"))
    same = F.lit(True)
    for c in alike:
        same = same & months[c].eqNullSafe(changes[c])
    report = months.join(changes, same, "left").filter(months["trips"].isNotNull()).select(
        months["service_type"], F.to_date(F.concat(months[PARTITION], F.lit("-01"))).alias("pickup_month"), months["trips"],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "corrected")]).checkpoint()

    if differing:
        insert_into(spark, fresh.filter(inside), table, overwrite=True)
        kept = {r[PARTITION] for r in months.filter("trips is not null").select(PARTITION).distinct().collect()}
        empty_partitions(spark, table, PARTITION, [m for m in differing if m not in kept])
    return report


def repair_incremental_fact_query(spark: SparkSession, data_dir: str, month: str = "2019-08") -> DataFrame:
    """What incremental loads missed after a first run over the files up to ``month``."""
    table = f"{create_database(spark, 'fact_repair')}.fct_trips"
    # Stored, because the load and the repair read it several times.
    path = f"{new_work_dir(spark, 'fresh_fact')}/trips"
    TripWarehouse(spark, data_dir).fact().write.parquet(path)
    fresh = spark.read.parquet(path)
    write_fact(spark, TripWarehouse(spark, data_dir, files_upto=month).fact(), table)
    load_incremental(spark, fresh, table)
    return repair_fact(spark, fresh, table)
