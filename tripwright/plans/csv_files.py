"""Monthly trip files as they are delivered: gzip CSV, one file for each service and month.

``land_csv_files`` loads them into the landed tables with their declared
schemas.  ``convert_csv_inferred`` turns files of unknown types into Parquet
and records which types each file holds, so that disagreeing months show.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.merge import merge_insert_only, session_conf
from tripwright.plans.landing import RAW, create_landed_table, first_holders, tag_rows
from tripwright.session import new_work_dir, path_exists, use_utc
from tripwright.sources.files import list_files, scan_csv_text, scan_csv_typed


def _rows_by_file(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("filename").agg(F.count(F.lit(1)).alias(name))


def land_csv_files(spark: SparkSession, folder: str, tables: Mapping[str, str]) -> DataFrame:
    """Land all files of ``folder`` into the table named for each service, and report on every file.

    Files are read once into shared storage and merged together, as if they had
    been landed in order of month: a row goes to the earliest file that holds its
    hash, and hashes that the table holds already are skipped.  Returns
    ``service_type, filename, file_rows, landed_rows``, also for files without rows.
    """
    use_utc(spark)
    reports = []
    for service, table in tables.items():
        pattern = f"{service}_tripdata_*.csv.gz"
        rows = scan_csv_typed(spark, folder, RAW[service], pattern=pattern, multi_line=True, file_column="source_file")
        read = f"{new_work_dir(spark, 'csv_rows')}/{service}"
        tag_rows(rows, service).write.parquet(read)
        tagged = spark.read.parquet(read)
        create_landed_table(spark, table, service)
        # The table is partitioned by file, so these counts read no column.
        before = _rows_by_file(spark.table(table), "rows_before").checkpoint()
        merge_insert_only(spark, first_holders(tagged), table, "unique_row_id")
        counted = list_files(spark, folder, pattern).join(_rows_by_file(tagged, "file_rows"), "filename", "left") \
            .join(_rows_by_file(spark.table(table), "rows_after"), "filename", "left").join(before, "filename", "left") \
            .na.fill(0)
        reports.append(counted.select(F.lit(service).alias("service_type"), "filename", "file_rows",
                                      (F.col("rows_after") - F.col("rows_before")).alias("landed_rows")))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report.checkpoint()


# From narrow to wide: how the text of a value looks, and what it must convert to.
VALUE_SHAPES = {
    "bigint": (r"^[+-]?\d+$", "bigint"),
    "double": (r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", "double"),
    "timestamp": (r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$", "timestamp_ntz"),
}


def narrowest_type(text: Column) -> Column:
    """Aggregate: the first type of ``VALUE_SHAPES`` that fits every non-empty text, else ``string``."""
    value, found = F.nullif(text, F.lit("")), F
    for name, (shape, dtype) in VALUE_SHAPES.items():
        found = found.when(F.bool_and(value.rlike(shape) & (value.try_cast(dtype).isNotNull() | value.isNull())), name)
    return found.otherwise("string")


def column_types(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``filename, column_name, data_type`` for every file and column, in one pass over text rows."""
    return rows.groupBy("filename").agg(*[narrowest_type(F.col(f"`{c}`")).alias(c) for c in columns]) \
        .unpivot("filename", [F.col(f"`{c}`") for c in columns], "column_name", "data_type")


def convert_csv_inferred(spark: SparkSession, folder: str, target: str, pattern: str = "*.csv.gz") -> DataFrame:
    """Convert every CSV file of ``folder`` to ``{target}/files/filename={name}``, typed by all its rows.

    Returns ``filename, column_name, data_type`` for all files converted so far.
    That report is kept below ``{target}/types`` and written last: files it names
    are left as they are, and a file whose conversion broke off is written anew.
    Files that agree in columns and types are converted together.
    """
    use_utc(spark)
    types = f"{target}/types"
    names = {r.filename for r in list_files(spark, folder, pattern).collect()}
    if path_exists(spark, types):
        names -= {r.filename for r in spark.read.parquet(types).select("filename").distinct().collect()}

    def path(name: str) -> str:
        return f"{folder}/{name}.gz" if pattern.endswith(".gz") else f"{folder}/{name}"

    by_header = defaultdict(list)
    for name in sorted(names):  # reads the first lines of each file only
        by_header[tuple(spark.read.option("header", True).option("multiLine", True).csv(path(name)).columns)].append(name)
    for columns, files in by_header.items():
        def read(chosen: list[str]) -> DataFrame:
            return scan_csv_text(spark, [path(n) for n in chosen], list(columns), multi_line=True, file_column="filename")

        found = column_types(read(files), list(columns)).collect()
        by_types = defaultdict(list)
        for name in files:
            have = {r.column_name: r.data_type for r in found if r.filename == name}
            by_types[tuple(have.get(c, "string") for c in columns)].append(name)
        for dtypes, alike in by_types.items():
            typed = [F.col(f"`{c}`") if t == "string" else F.nullif(F.col(f"`{c}`"), F.lit("")).cast(
                "timestamp_ntz" if t == "timestamp" else t).alias(c) for c, t in zip(columns, dtypes)]
            # A task reads one large file or a few small ones; with a writer for each, it needn't sort their rows.
            with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), \
                    session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"):
                read(alike).select(*typed, "filename").write.mode("overwrite").partitionBy("filename").parquet(f"{target}/files")
            spark.createDataFrame([(n, c, t) for n in alike for c, t in zip(columns, dtypes)],
                                  "filename string, column_name string, data_type string").coalesce(1) \
                .write.mode("append").parquet(types)
    return spark.read.parquet(types)
