"""Access to the raw input tables of a data folder.

Every input is one Parquet dataset named ``{name}.parquet`` below a data
folder.  Readers return lazy DataFrames, so column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one input table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def raw_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Raw monthly trip rows of ``yellow``, ``green`` or ``fhv``, with ``source_file``."""
    if service not in ("yellow", "green", "fhv"):
        raise ValueError(f"unknown service {service!r}")
    return read_table(spark, data_dir, f"{service}_trips")
