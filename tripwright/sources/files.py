"""File and database readers and writers.

Monthly trip files arrive as gzip CSV; gzip is not splittable, so a large
file is read by one task.  Convert them once to Parquet
(``plans.landing.convert_to_parquet``) and run every later job on Parquet,
where scans split, prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions import strict_cast


# Stands for a missing field while a file is read, so that a quoted empty text stays a text.
_NO_FIELD = "\u0001"


def file_name() -> Column:
    """Name of the file that a row was read from, without ``.gz``."""
    return F.regexp_replace("_metadata.file_name", r"\.gz$", "")


def scan_csv_text(spark: SparkSession, paths: str | list[str], columns: list[str], pattern: str = "*",
                  multi_line: bool = False, file_column: str | None = None) -> DataFrame:
    """CSV with a header, every column as text; an empty field is NULL, a quoted empty one is text.

    Quotes inside a field are doubled.  With ``multi_line`` a field may hold
    line breaks, and a file is read by one task, as gzip files always are.
    ``pattern`` chooses files of a folder; ``file_column`` adds the name of each
    row's file, without ``.gz``.
    """
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
           .option("nullValue", _NO_FIELD).option("emptyValue", "").option("multiLine", multi_line)
           .option("lineSep", "\n").option("pathGlobFilter", pattern)
           .schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(paths))
    return raw.select("*", file_name().alias(file_column)) if file_column else raw


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """CSV with a header read with a declared schema.

    Fields are read as text permissively (surplus fields are ignored) and
    then cast strictly, so a value that does not fit its type fails the job
    instead of silently becoming NULL.  ``NA``-like texts stay text.
    ``options`` are those of ``scan_csv_text``.
    """
    text = scan_csv_text(spark, path, schema.names, **options)
    more = [c for c in text.columns if c not in schema.names]
    return text.select(*[
        F.col(f.name) if isinstance(f.dataType, T.StringType)
        else strict_cast(F.nullif(F.col(f.name), F.lit("")), f.dataType).alias(f.name) for f in schema.fields], *more)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``filename`` of every file of ``folder`` that matches ``pattern``, without ``.gz``; no file is opened."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder) \
        .select(file_name().alias("filename")).distinct()


def scan_parquet(spark: SparkSession, paths: list[str] | str, columns: list[str] | None = None) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else paths
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def scan_json(spark: SparkSession, path: str, selector: str | None = None) -> DataFrame:
    """A multi-line JSON document holding an array of records, or an object
    whose ``selector`` key holds that array; one row per record."""
    doc = spark.read.option("multiLine", True).json(path)
    if selector:
        return doc.select(F.inline(F.col(selector)))
    return doc


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None, options: dict | None = None) -> DataFrame:
    """A catalog table over files left in place."""
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **(options or {}))
    return spark.table(name)


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> None:
    """Write Parquet, optionally rebalanced into exactly ``files`` files."""
    (df.repartition(files) if files else df).write.mode(mode).parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write records as JSON Lines (one object per line)."""
    df.write.mode(mode).json(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 100_000, properties: dict | None = None) -> None:
    """Replace (or append to) a database table from the frame's schema,
    inserting in batches of ``batch_size`` rows from every partition."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
